WITH closed AS (
    SELECT incident_id, location_id, category, max(completed_date) AS closed_date
    FROM incidents JOIN actions USING (incident_id) WHERE location_id IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL HAVING count(completed_date) = count(*)
),
paired AS (
    SELECT c.*, other.event_ts::DATE - closed_date AS days_after
    FROM closed c LEFT JOIN incidents other
        ON other.location_id = c.location_id AND other.category = c.category AND other.incident_id <> c.incident_id
)
SELECT incident_id, location_id, category, closed_date,
       count(*) FILTER (days_after BETWEEN -90 AND -1) AS before_count,
       count(*) FILTER (days_after BETWEEN 1 AND 90) AS after_count,
       (min(days_after) FILTER (days_after > 0))::INTEGER AS days_to_recurrence
FROM paired GROUP BY ALL
