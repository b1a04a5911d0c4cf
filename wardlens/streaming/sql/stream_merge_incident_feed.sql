SELECT *, NULL::BIGINT AS message_id FROM f_incident ANTI JOIN incident_winners USING (incident_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, changed_at, withdrawn) FROM incident_winners WHERE NOT withdrawn
