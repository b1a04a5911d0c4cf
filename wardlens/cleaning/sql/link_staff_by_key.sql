WITH records AS (
    SELECT 'incident' AS record_type, incident_id AS row_id, reported_by_raw AS typed
    FROM f_incident WHERE staff_id IS NULL
    UNION ALL
    SELECT 'action', action_id, assigned_to_raw FROM f_action_item WHERE assigned_staff_id IS NULL
)
SELECT record_type, row_id, count(s.staff_id) AS candidate_count, min(s.staff_id) AS staff_id,
       first(department ORDER BY s.staff_id) AS department
FROM records
LEFT JOIN core_staff s ON upper(regexp_replace(staff_key, '[^[:alnum:]]', '', 'g'))
                        = nullif(upper(regexp_replace(typed, '[^[:alnum:]]', '', 'g')), '')
GROUP BY record_type, row_id
