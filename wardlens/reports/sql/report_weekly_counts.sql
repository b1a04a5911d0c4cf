SELECT week(incident_date)::INTEGER AS week_number, count(incident_date) AS incident_count
FROM incident_facts GROUP BY year(incident_date), week_number HAVING incident_count > 0
