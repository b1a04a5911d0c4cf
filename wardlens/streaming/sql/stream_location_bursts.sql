WITH gaps AS (
    SELECT location_id, category, event_ts,
           event_ts > lag(event_ts) OVER (PARTITION BY location_id, category ORDER BY event_ts) + INTERVAL 2 HOUR
               AS starts_run
    FROM incidents WHERE location_id IS NOT NULL AND category IS NOT NULL AND event_ts IS NOT NULL
)
SELECT location_id, category, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       count(*) AS incident_count
FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY location_id, category ORDER BY event_ts) AS run
      FROM gaps)
GROUP BY location_id, category, run HAVING count(*) >= 3
