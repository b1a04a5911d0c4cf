SELECT count(delay_days) AS total,
       round(1000 * count(*) FILTER (delay_days > 15) / nullif(total, 0)) / 10 AS over_15_pct,
       round(1000 * count(*) FILTER (delay_days > 60) / nullif(total, 0)) / 10 AS over_60_pct,
       round(1000 * count(*) FILTER (delay_days > 180) / nullif(total, 0)) / 10 AS over_180_pct
FROM incidents
