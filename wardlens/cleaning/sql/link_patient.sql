SELECT incident_id, i.patient_id,
       CASE WHEN i.patient_id IS NULL THEN 'none' WHEN f.patient_id IS NULL THEN 'filled' ELSE 'given' END
           AS link_source
FROM incidents i JOIN f_incident f USING (incident_id)
