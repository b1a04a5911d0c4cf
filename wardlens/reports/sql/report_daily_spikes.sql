WITH days AS (SELECT incident_date, count(incident_date) AS n FROM incident_facts GROUP BY ALL HAVING n > 0)
SELECT incident_date, n AS incident_count, round(10 * sum(n) OVER () / count(*) OVER ()) / 10 AS avg_daily,
       round(100 * quantile_cont(n, 0.95) OVER ()) / 100 AS p95
FROM days QUALIFY n > p95
