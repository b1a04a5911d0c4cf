SELECT category, n AS incident_count, round(1000 * n / sum(n) OVER ()) / 10 AS percentage
FROM (SELECT category, count(*) AS n FROM incidents GROUP BY ALL)
