SELECT count(*) FILTER (event_ts > reported_ts) AS illogical_incident, count(*) AS total_incident,
       round(1000 * illogical_incident / nullif(total_incident, 0)) / 10 AS illogical_incident_pct
FROM incidents
