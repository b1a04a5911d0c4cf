SELECT incident_date, category, count(*) AS incident_count, count(*) FILTER (severe) AS severe_count
FROM incident_facts WHERE incident_date IS NOT NULL GROUP BY ALL
