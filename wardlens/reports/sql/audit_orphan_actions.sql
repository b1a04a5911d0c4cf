SELECT count(*) AS total_actions, count(*) FILTER (orphan_flag) AS orphan_count,
       round(1000 * orphan_count / nullif(total_actions, 0)) / 10 AS orphan_pct
FROM actions
