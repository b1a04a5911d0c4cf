WITH unmatched (check_name, row_id, missing_id) AS (
    SELECT 'patient_person', patient_id, person_id FROM patients ANTI JOIN core_person USING (person_id)
    UNION ALL SELECT 'incident_patient', incident_id, patient_id
        FROM incidents ANTI JOIN core_patient USING (patient_id)
    UNION ALL SELECT 'incident_location', incident_id, location_id
        FROM incidents ANTI JOIN core_location USING (location_id)
    UNION ALL SELECT 'incident_staff', incident_id, staff_id FROM incidents ANTI JOIN core_staff USING (staff_id)
    UNION ALL SELECT 'action_incident', action_id, incident_id FROM actions ANTI JOIN incidents USING (incident_id)
    UNION ALL SELECT 'action_staff', action_id, staff_id FROM actions ANTI JOIN core_staff USING (staff_id)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
