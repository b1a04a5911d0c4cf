WITH judged_patients AS (
    SELECT patient_id AS row_id,
           if(person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM core_person), 'person_id', '') AS broken
    FROM patients
),
judged_incidents AS (
    SELECT incident_id AS row_id, concat_ws(',',
        if(location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM core_location), 'location_id', NULL),
        if(patient_id IS NOT NULL AND patient_id NOT IN (SELECT row_id FROM judged_patients WHERE broken = ''),
            'patient_id', NULL),
        if(staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM core_staff), 'staff_id', NULL)) AS broken
    FROM incidents
),
judged_actions AS (
    SELECT action_id AS row_id, concat_ws(',',
        if(incident_id IS NOT NULL AND incident_id NOT IN (SELECT row_id FROM judged_incidents WHERE broken = ''),
            'incident_id', NULL),
        if(staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM core_staff), 'staff_id', NULL)) AS broken
    FROM actions
)
SELECT record_type, row_id, broken = '' AS accepted, nullif(broken, '') AS broken_columns
FROM (SELECT 'patient' AS record_type, * FROM judged_patients
      UNION ALL SELECT 'incident', * FROM judged_incidents
      UNION ALL SELECT 'action', * FROM judged_actions)
