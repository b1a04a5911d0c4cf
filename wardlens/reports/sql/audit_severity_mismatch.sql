SELECT count(*) FILTER (severe AND says_no_harm) AS severity_mismatch_count, count(*) AS total_incidents,
       round(1000 * severity_mismatch_count / nullif(total_incidents, 0)) / 10 AS mismatch_pct
FROM incident_facts
