SELECT count(*) AS total_incidents, count(*) FILTER (severity_flag = 'missing') AS unknown_severity,
       count(*) - count(severity_flag) AS stardard_severity,
       count(severity_flag) - unknown_severity AS non_standard_severity,
       round(1000 * non_standard_severity / nullif(total_incidents, 0)) / 10 AS non_standard_pct
FROM incidents
