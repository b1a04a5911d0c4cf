SELECT department, date_trunc('month', event_ts)::DATE AS event_month, count(*) AS incident_count,
       count(*) FILTER (severe) AS severe_count, count(duplicate_of_incident_id) AS duplicate_count,
       count(*) FILTER (has_action) AS with_action_count, coalesce(sum(overdue), 0)::BIGINT AS overdue_action_count,
       median(delay_days)::DOUBLE AS median_delay
FROM incident_facts
LEFT JOIN pointers USING (incident_id)
LEFT JOIN (SELECT incident_id, count(*) AS overdue FROM actions WHERE overdue_status = 'overdue' GROUP BY ALL)
    USING (incident_id)
WHERE department IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
