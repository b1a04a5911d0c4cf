WITH unmapped AS (
    SELECT 'category' AS field_name, trim(lower(f.category), ' ') AS spelling, incident_id
    FROM incidents i JOIN f_incident f USING (incident_id) WHERE i.category IS NULL AND category_flag = 'non-standard'
    UNION ALL
    SELECT 'severity', trim(lower(f.severity), ' '), incident_id
    FROM incidents i JOIN f_incident f USING (incident_id) WHERE i.severity IS NULL AND severity_flag = 'non-standard'
),
-- DuckDB counts edits in bytes, so each character outside ASCII is first replaced by a one-byte stand-in.
spellings AS (
    SELECT field_name, spelling, count(*) AS incident_count, min(incident_id) AS first_incident_id,
           regexp_replace(spelling, '[^[:ascii:]]', '#', 'g') AS narrowed
    FROM unmapped GROUP BY ALL
),
standards AS (
    SELECT 'category' AS field, standard FROM category_names UNION ALL SELECT 'severity', standard FROM severity_names
)
SELECT field_name, spelling, incident_count, first_incident_id,
       standard AS suggestion, levenshtein(narrowed, standard)::INTEGER AS edit_distance
FROM spellings LEFT JOIN standards ON field = field_name AND levenshtein(narrowed, standard) <= 2
QUALIFY row_number() OVER (PARTITION BY field_name, spelling ORDER BY edit_distance, standard) = 1
