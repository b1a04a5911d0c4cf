WITH vague AS (
    SELECT incident_id, i.reported_ts, lower(f.event_ts) AS words,
           regexp_extract(words, 'around (10|11|12|[1-9]) ?(am|pm)', ['clock', 'half']) AS said
    FROM incidents i JOIN f_incident f USING (incident_id)
    WHERE i.event_ts IS NULL AND regexp_matches(words, 'yesterday|around')
)
SELECT incident_id, reported_ts::DATE - contains(words, 'yesterday')::INTEGER AS estimated_date,
       hour(try_strptime(said.clock || upper(said.half), '%I%p'))::INTEGER AS estimated_hour
FROM vague
