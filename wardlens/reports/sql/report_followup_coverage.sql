SELECT count(*) AS total_incidents, count(*) FILTER (has_action) AS incidents_with_actions,
       count(*) FILTER (NOT has_action) AS incidents_without_actions,
       round(1000 * incidents_with_actions / nullif(total_incidents, 0)) / 10 AS pct_with_actions
FROM incident_facts
