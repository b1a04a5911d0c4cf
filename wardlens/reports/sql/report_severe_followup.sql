SELECT count(*) FILTER (severe) AS total_high_critical, count(*) FILTER (severe AND has_action) AS with_action_count,
       round(1000 * with_action_count / nullif(total_high_critical, 0)) / 10 AS with_action_pct
FROM incident_facts
