WITH RECURSIVE reached (incident_id, survivor_id, hop_count) AS (
    SELECT incident_id, incident_id, 0::BIGINT FROM f_incident ANTI JOIN pointers USING (incident_id)
    UNION ALL
    SELECT p.incident_id, r.survivor_id, r.hop_count + 1
    FROM reached r JOIN pointers p ON p.duplicate_of_incident_id = r.incident_id
)
SELECT * FROM reached
