WITH typed AS (
    SELECT incident_id, upper(regexp_replace(location_raw, '[^[:alnum:]]', '', 'g')) AS place
    FROM incidents i JOIN f_incident USING (incident_id) WHERE i.location_id IS NULL
),
codes AS (SELECT location_id, upper(regexp_replace(location_code, '[^[:alnum:]]', '', 'g')) AS code FROM core_location),
candidates AS (
    SELECT place, location_id, levenshtein(place, code) AS edits
    FROM (SELECT DISTINCT place FROM typed) JOIN codes ON place <> '' AND code <> '' AND levenshtein(place, code) <= 1
    QUALIFY edits = min(edits) OVER (PARTITION BY place)
)
SELECT incident_id, count(edits) AS candidate_count, min(location_id) AS location_id,
       min(edits)::INTEGER AS edit_distance
FROM typed LEFT JOIN candidates USING (place)
GROUP BY incident_id
