WITH typed AS (
    SELECT incident_id, nullif(upper(regexp_replace(reported_by_raw, '[^[:alnum:]]', '', 'g')), '') AS badge,
           nullif(upper(regexp_replace(location_raw, '[^[:alnum:]]', '', 'g')), '') AS place,
           -- DuckDB counts edits in bytes, so each character outside ASCII is replaced by a one-byte stand-in.
           regexp_replace(trim(lower(category), ' '), '[^[:ascii:]]', '#', 'g') AS category_text,
           regexp_replace(trim(lower(severity), ' '), '[^[:ascii:]]', '#', 'g') AS severity_text
    FROM f_incident
),
sole_holders AS (
    SELECT upper(regexp_replace(staff_key, '[^[:alnum:]]', '', 'g')) AS badge, min(staff_id) AS holder
    FROM core_staff GROUP BY ALL HAVING count(*) = 1
),
closest_codes AS (
    SELECT place, location_id,
           levenshtein(place, nullif(upper(regexp_replace(location_code, '[^[:alnum:]]', '', 'g')), '')) AS edits
    FROM (SELECT DISTINCT place FROM typed), core_location WHERE edits <= 1
    QUALIFY edits = min(edits) OVER (PARTITION BY place)
),
sole_places AS (SELECT place, min(location_id) AS found FROM closest_codes GROUP BY ALL HAVING count(*) = 1),
repaired AS (
    SELECT incident_id, patient_id, event_ts,
           coalesce(staff_id, holder) AS staff_id, coalesce(location_id, found) AS location_id,
           coalesce(category, (
               SELECT first(standard ORDER BY levenshtein(category_text, standard), standard) FROM category_names
               WHERE category_flag = 'non-standard' AND levenshtein(category_text, standard) <= 2)) AS category,
           coalesce(severity, (
               SELECT first(standard ORDER BY levenshtein(severity_text, standard), standard) FROM severity_names
               WHERE severity_flag = 'non-standard' AND levenshtein(severity_text, standard) <= 2)) AS severity
    FROM incidents JOIN typed USING (incident_id)
    LEFT JOIN sole_holders USING (badge) LEFT JOIN sole_places USING (place)
),
remarked AS (
    SELECT x.incident_id, min(y.incident_id) AS pointer
    FROM repaired x JOIN repaired y USING (patient_id)
    WHERE y.incident_id > x.incident_id AND len(list_filter(
        [x.location_id = y.location_id, x.category = y.category,
            abs(date_diff('day', x.event_ts::DATE, y.event_ts::DATE)) < 2],
        lambda met: met)) > 1
    GROUP BY ALL
)
SELECT * FROM (
    SELECT incident_id,
           unnest(['staff_id', 'location_id', 'category', 'severity', 'duplicate_of_incident_id']) AS column_name,
           unnest([o.staff_id::VARCHAR, o.location_id::VARCHAR, o.category, o.severity,
                   o.duplicate_of_incident_id::VARCHAR]) AS old_value,
           unnest([r.staff_id::VARCHAR, r.location_id::VARCHAR, r.category, r.severity, pointer::VARCHAR]) AS new_value
    FROM marked_incidents o JOIN repaired r USING (incident_id) LEFT JOIN remarked USING (incident_id)
) WHERE old_value IS DISTINCT FROM new_value
