WITH split AS (
    SELECT line_id, regexp_extract_all(line_text, $$NULL|'(?:[^']|'')*'$$) AS tokens,
           len(tokens) = 12 AND array_to_string(tokens, ',') = line_text AS well_formed,
           list_transform(tokens, lambda t: if(t = 'NULL', NULL, replace(t[2:-2], $$''$$, $$'$$))) AS f
    FROM incident_lines
),
checked AS (
    SELECT line_id, f,
           CASE WHEN well_formed IS NOT TRUE THEN 'malformed'
                WHEN f[1] IS NULL OR len(list_filter([f[1], f[4], f[6], f[8]], lambda id:
                     id IS NOT NULL AND (NOT regexp_full_match(id, ' *[-+]?\d+ *')
                         OR try_cast(id AS BIGINT) IS NULL))) > 0
                THEN 'bad_id' END AS fault
    FROM split
),
judged AS (
    SELECT line_id, f, min(line_id) OVER (PARTITION BY fault, try_cast(f[1] AS BIGINT)) AS first_line,
           coalesce(fault, if(line_id = first_line, 'loaded', 'repeated_key')) AS verdict
    FROM checked
)
SELECT line_id, verdict, v[1]::BIGINT AS incident_id, v[2] AS reported_ts, v[3] AS event_ts, v[4]::BIGINT AS patient_id,
       v[5] AS patient_key_raw, v[6]::BIGINT AS location_id, v[7] AS location_raw, v[8]::BIGINT AS staff_id,
       v[9] AS reported_by_raw, v[10] AS category, v[11] AS severity, v[12] AS description
FROM (SELECT *, if(verdict = 'loaded', f, NULL) AS v FROM judged)
