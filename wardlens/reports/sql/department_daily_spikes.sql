WITH days AS (
    SELECT department, incident_date, count(*) AS n FROM incident_facts
    WHERE department IS NOT NULL AND incident_date IS NOT NULL GROUP BY ALL
)
SELECT department, incident_date, n AS incident_count,
       round(10 * sum(n) OVER own / count(*) OVER own) / 10 AS avg_daily,
       round(100 * quantile_cont(n, 0.95) OVER own) / 100 AS p95
FROM days WINDOW own AS (PARTITION BY department) QUALIFY n > p95
