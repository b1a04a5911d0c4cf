SELECT round(10 * sum(days) / count(days)) / 10 AS mean_delay, median(days)::DOUBLE AS median_delay,
       min(days) AS min_delay, max(days) AS max_delay
FROM (SELECT delay_days AS days FROM incidents)
