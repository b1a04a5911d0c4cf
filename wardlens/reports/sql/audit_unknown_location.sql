SELECT count(*) AS total_incidents, count(*) - count(location_id) AS unknown_location,
       round(1000 * unknown_location / nullif(total_incidents, 0)) / 10 AS unknown_pct
FROM incidents
