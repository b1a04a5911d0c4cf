SELECT count(*) AS total_actions, count(*) FILTER (status = 'unknown') AS incomplete_count,
       round(1000 * incomplete_count / nullif(total_actions, 0)) / 10 AS incomplete_pct
FROM actions
