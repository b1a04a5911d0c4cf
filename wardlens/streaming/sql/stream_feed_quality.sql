SELECT received_at::DATE AS received_date, count(*) AS delivery_count, count(DISTINCT message_id) AS message_count,
       count(DISTINCT message_id) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_count,
       count(DISTINCT message_id) FILTER (v.incident_id IS NULL) AS keyless_count,
       count(DISTINCT message_id) FILTER (withdrawn) AS withdrawn_count,
       count(DISTINCT message_id) FILTER (NOT withdrawn AND v.event_ts IS NULL) AS no_event_time,
       count(DISTINCT message_id) FILTER (NOT withdrawn AND category_flag = 'non-standard') AS non_standard_category
FROM incident_feed JOIN incident_versions v USING (message_id)
GROUP BY ALL
