SELECT incident_id, row_number() OVER in_order AS version_number, message_id,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, taken_back IS TRUE AS withdrawn,
       if(taken_back, NULL, COLUMNS(* EXCLUDE (incident_id, message_id, changed_at, taken_back)))
FROM incident_versions
LEFT JOIN (SELECT DISTINCT message_id, changed_at, withdrawn AS taken_back FROM incident_feed) USING (message_id)
WHERE incident_id IS NOT NULL
WINDOW in_order AS (PARTITION BY incident_id ORDER BY changed_at NULLS FIRST, message_id)
