SELECT count(department) AS linked_to_department, count(*) AS total_incidents,
       round(1000 * linked_to_department / nullif(total_incidents, 0)) / 10 AS linked_pct
FROM incident_facts
