SELECT incident_id, i.location_id,
       CASE WHEN i.location_id IS NULL THEN 'none' WHEN f.location_id IS NULL THEN 'filled' ELSE 'given' END
           AS link_source
FROM incidents i JOIN f_incident f USING (incident_id)
