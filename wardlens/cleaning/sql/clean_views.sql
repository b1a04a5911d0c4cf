-- The clean tables as views over the raw ones. Every other statement is run with these in front of it.
WITH patients AS (
    SELECT * EXCLUDE (issued),
           CASE WHEN NOT contains(mrn_norm, 'O') THEN mrn_norm
                WHEN mrn_norm = issued[:-2] || 'O' THEN issued END AS mrn_v2
    FROM (SELECT *, repeat('0', 6 - length(patient_id::VARCHAR)) || patient_id AS issued FROM core_patient)
),
incident_winners AS (
    SELECT * FROM incident_feed WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY changed_at DESC, message_id DESC) = 1
),
action_winners AS (
    SELECT * FROM action_feed WHERE action_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY changed_at DESC, message_id DESC) = 1
),
-- Every version of every record: the exported one, which has no message_id, and one per message.
raw_incident_versions AS (SELECT * FROM f_incident UNION ALL BY NAME SELECT DISTINCT * FROM incident_feed),
raw_action_versions AS (SELECT * FROM f_action_item UNION ALL BY NAME SELECT DISTINCT * FROM action_feed),
time_fields AS (
    SELECT typed,
           regexp_matches(typed, '^(\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}) \d\d:\d\d') AS shaped,
           try_cast(if(typed[3] = '.', typed[7:10], typed[1:4]) AS INTEGER) AS y,
           try_cast(if(typed[3] = '.', typed[4:5], typed[6:7]) AS INTEGER) AS mo,
           try_cast(if(typed[3] = '.', typed[1:2], typed[9:10]) AS INTEGER) AS d,
           try_cast(typed[12:13] AS INTEGER) AS h,
           try_cast(typed[15:16] AS INTEGER) AS mi,
           if(regexp_matches(typed[17:19], '^:\d\d'), try_cast(typed[18:19] AS INTEGER), 0) AS s
    FROM (SELECT event_ts AS typed FROM raw_incident_versions UNION SELECT reported_ts FROM raw_incident_versions)
),
times AS (
    SELECT typed,
           if(shaped AND y > 0 AND h < 24 AND mi < 60 AND s < 60, try(make_timestamp(y, mo, d, h, mi, s)), NULL)
               AS value,
           CASE WHEN trim(coalesce(typed, ''), ' ') IN ('', '??', 'n/a') THEN 'missing'
                WHEN regexp_matches(lower(typed), 'yesterday|around') OR (shaped AND mo > 0 AND value IS NULL)
                THEN 'unparsable' END AS flag
    FROM time_fields
),
dates AS (
    SELECT typed,
           if(regexp_full_match(typed, '\d{4}-\d\d-\d\d') AND typed >= '0001', try_cast(typed AS DATE), NULL) AS value,
           CASE WHEN trim(coalesce(typed, ''), ' ') IN ('', 'n/a') THEN 'missing'
                WHEN value IS NULL THEN 'unparsable' END AS flag
    FROM (SELECT due_date AS typed FROM raw_action_versions UNION SELECT completed_on FROM raw_action_versions)
),
-- Standard categories and severities with their other spellings, and the key phrases in order of precedence.
category_names (standard, other_spelling) AS (
    VALUES ('equipment failure', 'equipmnt fail'), ('violence', 'violance'), ('medication error', 'medicaton eror'),
           ('fall', 'fal'), ('wrong patient', 'wrong pat.'), ('documentation error', 'documantation'),
           ('delay', 'dely'), ('infection control', 'infecton ctrl'), ('near miss', 'nearmiss'), ('other', 'othre')
),
severity_names (standard, other_spelling) AS (
    VALUES ('low', NULL), ('medium', 'med'), ('high', 'h'), ('critical', NULL)
),
key_phrases (precedence, phrase, suggests) AS (
    VALUES (1, 'wrong dose administered', 'medication error'), (2, 'equipment alarm ignored', 'equipment failure'),
           (3, 'aggressive visitor', 'violence'), (4, 'patient nearly fell', 'fall'), (5, 'delay', 'delay'),
           (6, 'documentation missing', 'documentation error'), (7, 'infection control', 'infection control')
),
incident_versions AS (
    SELECT r.incident_id,
           e.value AS event_ts, e.flag AS event_ts_flag, t.value AS reported_ts, t.flag AS reported_ts_flag,
           if(t.value >= e.value, date_diff('day', e.value::DATE, t.value::DATE), NULL)::INTEGER AS delay_days,
           coalesce(r.patient_id, p.found) AS patient_id,
           coalesce(r.location_id, l.found) AS location_id,
           r.staff_id,
           c.standard AS category,
           CASE WHEN category_text IS NULL THEN 'missing'
                WHEN category_text IS DISTINCT FROM c.standard THEN 'non-standard' END AS category_flag,
           s.standard AS severity,
           CASE WHEN coalesce(severity_text, '') IN ('', '??') THEN 'missing'
                WHEN severity_text IS DISTINCT FROM s.standard THEN 'non-standard' END AS severity_flag,
           (SELECT arg_min(suggests, precedence) FROM key_phrases WHERE contains(lower(r.description), phrase))
               AS category_reclassified,
           r.message_id
    FROM (SELECT *, trim(lower(category), ' ') AS category_text, trim(lower(severity), ' ') AS severity_text,
                 if(contains(patient_key_raw, 'O'), NULL, regexp_replace(patient_key_raw, '\D', '', 'g')) AS key_digits
          FROM raw_incident_versions) r
    JOIN times e ON e.typed IS NOT DISTINCT FROM r.event_ts
    JOIN times t ON t.typed IS NOT DISTINCT FROM r.reported_ts
    LEFT JOIN category_names c ON category_text IN (c.standard, c.other_spelling)
    LEFT JOIN severity_names s ON severity_text IN (s.standard, s.other_spelling)
    LEFT JOIN (SELECT mrn_v2, min(patient_id) AS found FROM patients GROUP BY ALL) p
           ON p.mrn_v2 = repeat('0', 6 - length(key_digits)) || key_digits
    LEFT JOIN (SELECT location_code, min(location_id) AS found FROM core_location GROUP BY ALL) l
           ON l.location_code = r.location_raw
),
incidents AS (SELECT * EXCLUDE (message_id) FROM incident_versions WHERE message_id IS NULL),
merged_incidents AS (
    SELECT v.* FROM incident_versions v LEFT JOIN incident_winners w USING (incident_id)
    WHERE v.message_id IS NOT DISTINCT FROM w.message_id AND w.withdrawn IS NOT TRUE
),
action_versions AS (
    SELECT r.action_id, r.incident_id, r.assigned_staff_id AS staff_id,
           d.value AS due_date, d.flag AS due_date_flag, c.value AS completed_date, c.flag AS completed_date_flag,
           if(c.flag IS NULL, 'done',
               coalesce(MAP {'done': 'done', 'wip': 'pending', 'open': 'pending'}[r.status], 'unknown'))
               AS status,
           r.message_id
    FROM raw_action_versions r
    JOIN dates d ON d.typed IS NOT DISTINCT FROM r.due_date
    JOIN dates c ON c.typed IS NOT DISTINCT FROM r.completed_on
),
actions AS (
    SELECT * EXCLUDE (message_id),
           CASE WHEN completed_date > due_date THEN 'late_completed'
                WHEN status = 'pending' AND due_date < DATE '2026-01-01' THEN 'overdue'
                WHEN due_date IS NOT NULL AND (status = 'pending' OR completed_date IS NOT NULL) THEN 'on_time'
                ELSE 'indeterminate' END AS overdue_status,
           NOT EXISTS (FROM f_incident f WHERE f.incident_id = a.incident_id) AS orphan_flag
    FROM action_versions a WHERE message_id IS NULL
),
pair_scores AS (
    SELECT patient_id, x.incident_id AS lesser, y.incident_id AS greater,
           abs(date_diff('day', x.event_ts::DATE, y.event_ts::DATE)) AS days_apart,
           len(list_filter([x.location_id = y.location_id, x.category = y.category, days_apart < 2], lambda met: met))
               AS points
    FROM incidents x JOIN incidents y USING (patient_id)
    WHERE y.incident_id > x.incident_id
),
pointers AS (
    SELECT lesser AS incident_id, min(greater) AS duplicate_of_incident_id
    FROM pair_scores WHERE points > 1 GROUP BY ALL
),
marked_incidents AS (
    SELECT i.*, p.incident_id IS NOT NULL AS suspected_duplicate, p.duplicate_of_incident_id
    FROM incidents i LEFT JOIN pointers p USING (incident_id)
),
-- Incidents with the facts that several reports need beside them.
incident_facts AS (
    SELECT i.*, i.event_ts::DATE AS incident_date, s.department,
           coalesce(i.severity IN ('high', 'critical'), false) AS severe,
           coalesce(contains(lower(f.description), 'no harm'), false) AS says_no_harm,
           EXISTS (FROM f_action_item a WHERE a.incident_id = i.incident_id) AS has_action
    FROM incidents i JOIN f_incident f USING (incident_id) LEFT JOIN core_staff s ON s.staff_id = i.staff_id
)
