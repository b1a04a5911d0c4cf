WITH known AS (
    SELECT incident_date, delay_days, DATE '2025-12-31' - incident_date AS age
    FROM incident_facts WHERE age >= 0 AND (reported_ts IS NULL OR reported_ts < DATE '2026-01-01')
),
delays AS (
    SELECT delay_days, 1 - count(*) / greatest(
               (SELECT count(*) FROM known old WHERE k.delay_days BETWEEN old.delay_days AND old.age),
               (SELECT count(old.delay_days) / 10 FROM known old)) AS shorter
    FROM known k WHERE delay_days IS NOT NULL GROUP BY delay_days
),
calendar (incident_date) AS (
    SELECT range::DATE FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
    UNION SELECT incident_date FROM known
),
days AS (
    SELECT incident_date, (SELECT count(*) FROM known k WHERE k.incident_date = c.incident_date) AS n,
           coalesce((SELECT product(shorter) FROM delays WHERE delay_days > DATE '2025-12-31' - incident_date), 1)
               AS complete
    FROM calendar c
)
SELECT incident_date, n AS reported_count, round(100 * complete, 1) AS completeness_pct,
       round(n + (1 - complete) * coalesce(sum(n) OVER recent / nullif(sum(complete) OVER recent, 0), 0), 1)
           AS expected_count
FROM days WINDOW recent AS (ORDER BY incident_date RANGE INTERVAL 27 DAYS PRECEDING)
