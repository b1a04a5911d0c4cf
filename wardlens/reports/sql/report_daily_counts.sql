SELECT incident_date, count(incident_date) AS incident_count FROM incident_facts GROUP BY ALL HAVING incident_count > 0
