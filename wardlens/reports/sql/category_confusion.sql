SELECT category_reclassified, category, count(*) AS incident_count,
       round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY category_reclassified)) / 10 AS percentage
FROM incidents WHERE category_reclassified IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
