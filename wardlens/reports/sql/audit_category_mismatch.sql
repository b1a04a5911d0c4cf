SELECT count(*) FILTER (category <> category_reclassified) AS category_mismatch_count, count(*) AS total_incident,
       round(1000 * category_mismatch_count / nullif(total_incident, 0)) / 10 AS mismatch_pct
FROM incidents
