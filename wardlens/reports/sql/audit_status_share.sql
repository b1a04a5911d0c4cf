SELECT status, n AS action, round(10000 * n / sum(n) OVER ()) / 100 AS action_pct
FROM (SELECT status, count(*) AS n FROM actions GROUP BY ALL)
