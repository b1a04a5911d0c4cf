SELECT category, location_id, location_code, count(*) FILTER (severe) AS severe_count, count(*) AS incident_count,
       row_number() OVER (PARTITION BY category ORDER BY severe_count DESC, incident_count DESC, location_id)::INTEGER
           AS place_rank
FROM incident_facts JOIN core_location USING (location_id)
WHERE category IS NOT NULL
GROUP BY category, location_id, location_code
QUALIFY place_rank <= 10
