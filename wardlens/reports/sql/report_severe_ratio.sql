SELECT department, count(*) AS total_incidents, count(*) FILTER (severe) AS high_critical_count,
       round(1000 * high_critical_count / total_incidents) / 10 AS severity_ratio_pct
FROM incident_facts WHERE department IS NOT NULL GROUP BY department
