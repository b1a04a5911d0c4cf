WITH keyed AS (
    SELECT *, if(contains(patient_key_raw, 'O'), NULL, regexp_replace(patient_key_raw, '\D', '', 'g')) AS key_digits
    FROM f_incident
),
relinked (incident_id, column_name, given_id, holders) AS (
    SELECT incident_id, 'patient_id', k.patient_id, list(p.patient_id)
    FROM keyed k JOIN patients p ON mrn_v2 = repeat('0', 6 - length(key_digits)) || key_digits
    WHERE key_digits <> '' GROUP BY ALL
    UNION ALL
    SELECT incident_id, 'location_id', k.location_id, list(l.location_id)
    FROM keyed k JOIN core_location l ON location_code = location_raw
    WHERE trim(location_raw, ' ') <> '' GROUP BY ALL
)
SELECT incident_id, column_name, given_id, list_min(holders) AS typed_id
FROM relinked WHERE given_id IS NOT NULL AND NOT list_contains(holders, given_id)
