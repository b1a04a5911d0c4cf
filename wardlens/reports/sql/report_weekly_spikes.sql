WITH weeks AS (
    SELECT week(incident_date)::INTEGER AS week_number, count(incident_date) AS n
    FROM incident_facts GROUP BY ALL HAVING n > 0
)
SELECT week_number, n AS incident_count, round(10 * sum(n) OVER () / count(*) OVER ()) / 10 AS avg_weekly,
       round(round(100 * quantile_cont(n, 0.95) OVER ()) / 10) / 10 AS p95
FROM weeks QUALIFY n > p95
