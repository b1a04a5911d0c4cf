WITH findings (indicator, flagged_count, total_count) AS (
    SELECT 'missing_patient', count(*) - count(patient_id), count(*) FROM incidents
    UNION ALL SELECT 'unknown_location', count(*) - count(location_id), count(*) FROM incidents
    UNION ALL SELECT 'non_standard_category', count(*) FILTER (category_flag = 'non-standard'), count(*) FROM incidents
    UNION ALL SELECT 'non_standard_severity', count(*) FILTER (severity_flag = 'non-standard'), count(*) FROM incidents
    UNION ALL SELECT 'category_mismatch', count(*) FILTER (category <> category_reclassified), count(*) FROM incidents
    UNION ALL SELECT 'severity_mismatch', count(*) FILTER (severe AND says_no_harm), count(*) FROM incident_facts
    UNION ALL SELECT 'chronology', count(*) FILTER (event_ts > reported_ts), count(*) FROM incidents
    UNION ALL SELECT 'orphan_actions', count(*) FILTER (orphan_flag), count(*) FROM actions
    UNION ALL SELECT 'incomplete_actions', count(*) FILTER (status = 'unknown'), count(*) FROM actions
)
SELECT *, round(1000 * flagged_count / nullif(total_count, 0)) / 10 AS flagged_pct FROM findings
