SELECT patient_id, count(DISTINCT lesser) + 1 AS incident_count,
       count(*) FILTER (points = 0) AS pairs_score_0, count(*) FILTER (points = 1) AS pairs_score_1,
       count(*) FILTER (points = 2) AS pairs_score_2, count(*) FILTER (points = 3) AS pairs_score_3
FROM pair_scores GROUP BY patient_id
