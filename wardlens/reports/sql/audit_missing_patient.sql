SELECT count(*) AS total_incidents, count(*) - count(patient_id) AS missing_patient_ids,
       round(1000 * missing_patient_ids / nullif(total_incidents, 0)) / 10 AS missing_pct
FROM incidents
