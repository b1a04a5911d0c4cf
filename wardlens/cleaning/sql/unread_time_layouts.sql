WITH entries (field_name, row_id, typed, value, flag) AS (
    SELECT 'event_ts', incident_id, t.* FROM f_incident JOIN times t ON typed = event_ts
    UNION ALL SELECT 'reported_ts', incident_id, t.* FROM f_incident JOIN times t ON typed = reported_ts
    UNION ALL SELECT 'due_date', action_id, d.* FROM f_action_item JOIN dates d ON typed = due_date
    UNION ALL SELECT 'completed_on', action_id, d.* FROM f_action_item JOIN dates d ON typed = completed_on
)
SELECT field_name, regexp_replace(typed, '\d', '9', 'g') AS layout, count(*) AS row_count, min(row_id) AS first_row_id
FROM entries WHERE value IS NULL AND flag IS DISTINCT FROM 'missing'
GROUP BY ALL
