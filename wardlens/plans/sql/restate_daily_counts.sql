SELECT event_ts::DATE AS incident_date, count(*) FILTER (NOT merged) AS old_count,
       count(*) FILTER (merged) AS new_count,
       new_count - old_count AS count_change
FROM (SELECT event_ts, false AS merged FROM incidents UNION ALL SELECT event_ts, true FROM merged_incidents)
WHERE event_ts IS NOT NULL
GROUP BY 1 HAVING count_change <> 0
