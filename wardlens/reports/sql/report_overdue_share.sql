SELECT overdue_status, n AS action_count, round(1000 * n / sum(n) OVER ()) / 10 AS percentage
FROM (SELECT overdue_status, count(*) AS n FROM actions GROUP BY ALL)
