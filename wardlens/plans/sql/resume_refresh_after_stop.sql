SELECT 'raw' AS stage, 1 AS finished_in_run,
       (SELECT count(*) FROM core_person) + (SELECT count(*) FROM core_patient) + (SELECT count(*) FROM core_staff)
       + (SELECT count(*) FROM core_location) + (SELECT count(*) FROM f_incident) + (SELECT count(*) FROM f_action_item)
           AS item_count
UNION ALL SELECT 'patients', 1, count(*) FROM patients
UNION ALL SELECT 'incidents', 1, count(*) FROM incidents
UNION ALL SELECT 'actions', 2, count(*) FROM actions
UNION ALL SELECT 'duplicates', 2, count(*) FROM pointers
UNION ALL SELECT 'reports', 2, 29
