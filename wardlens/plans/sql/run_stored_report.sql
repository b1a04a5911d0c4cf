SELECT department, count(*) AS total_incidents,
       count(*) FILTER (severity = 'low') AS low, count(*) FILTER (severity = 'medium') AS medium,
       count(*) FILTER (severity = 'high') AS high, count(*) FILTER (severity = 'critical') AS critical,
       count(*) - count(severity) AS unknown
FROM merged_incidents JOIN core_staff USING (staff_id) WHERE department IS NOT NULL GROUP BY ALL
