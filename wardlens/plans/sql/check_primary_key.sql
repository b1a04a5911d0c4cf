WITH keys (check_name, key_value) AS (
    SELECT 'core_person', person_id FROM core_person
    UNION ALL SELECT 'core_patient', patient_id FROM core_patient
    UNION ALL SELECT 'core_staff', staff_id FROM core_staff
    UNION ALL SELECT 'core_location', location_id FROM core_location
    UNION ALL SELECT unnest(['f_incident', 'incident_append']), incident_id FROM f_incident
    UNION ALL SELECT unnest(['f_action_item', 'action_append']), action_id FROM f_action_item
    UNION ALL SELECT 'incident_append', incident_id FROM incident_feed
    UNION ALL SELECT 'action_append', action_id FROM action_feed
)
SELECT check_name, key_value, count(*) AS row_count FROM keys GROUP BY ALL HAVING row_count > 1 OR key_value IS NULL
