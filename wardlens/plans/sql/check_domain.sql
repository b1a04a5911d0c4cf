WITH lists AS (
    SELECT ['missing', 'unparsable'] AS parse_flags, ['missing', 'non-standard'] AS entry_flags,
           (SELECT list(standard) FROM category_names) AS categories,
           (SELECT list(standard) FROM severity_names) AS severities,
           ['done', 'pending', 'unknown'] AS statuses,
           ['on_time', 'late_completed', 'overdue', 'indeterminate'] AS classes
),
checks (table_name, column_name, held, allowed) AS (
    SELECT 'v2_incident', 'event_ts_flag', ARRAY(SELECT event_ts_flag FROM incidents), parse_flags FROM lists
    UNION ALL SELECT 'v2_incident', 'reported_ts_flag', ARRAY(SELECT reported_ts_flag FROM incidents), parse_flags
        FROM lists
    UNION ALL SELECT 'v2_incident', 'category_flag', ARRAY(SELECT category_flag FROM incidents), entry_flags FROM lists
    UNION ALL SELECT 'v2_incident', 'severity_flag', ARRAY(SELECT severity_flag FROM incidents), entry_flags FROM lists
    UNION ALL SELECT 'v2_incident', 'category', ARRAY(SELECT category FROM incidents), categories FROM lists
    UNION ALL SELECT 'v2_incident', 'severity', ARRAY(SELECT severity FROM incidents), severities FROM lists
    UNION ALL SELECT 'v2_action', 'due_date_flag', ARRAY(SELECT due_date_flag FROM actions), parse_flags FROM lists
    UNION ALL SELECT 'v2_action', 'completed_date_flag', ARRAY(SELECT completed_date_flag FROM actions), parse_flags
        FROM lists
    UNION ALL SELECT 'v2_action', 'status', ARRAY(SELECT status FROM actions), statuses FROM lists
    UNION ALL SELECT 'v2_action', 'overdue_status', ARRAY(SELECT overdue_status FROM actions), classes FROM lists
    UNION ALL SELECT 'f_incident', 'category', ARRAY(SELECT category FROM f_incident), categories FROM lists
    UNION ALL SELECT 'f_incident', 'severity', ARRAY(SELECT severity FROM f_incident), severities FROM lists
    UNION ALL SELECT 'f_action_item', 'status', ARRAY(SELECT status FROM f_action_item), statuses FROM lists
)
SELECT table_name, column_name, len(list_filter(held, lambda value: value IS NOT NULL)) AS checked_count,
       len(list_filter(held, lambda value: NOT list_contains(allowed, value))) AS violation_count
FROM checks
