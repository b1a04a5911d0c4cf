SELECT grain, if(grain LIKE 'department%', department, NULL) AS department,
       if(grain LIKE '%month', date_trunc('month', reported_ts)::DATE, NULL) AS report_month,
       count(*) AS incident_count, count(*) - count(event_ts) AS no_event_time,
       count(*) - count(patient_id) AS missing_patient, count(*) - count(location_id) AS unknown_location,
       count(*) FILTER (category_flag = 'non-standard') AS non_standard_category,
       count(*) FILTER (severity_flag = 'non-standard') AS non_standard_severity,
       count(*) FILTER (event_ts > reported_ts) AS reported_before_event
FROM (SELECT *, unnest(['department_month', 'department', 'month', 'all']) AS grain FROM incident_facts)
GROUP BY 1, 2, 3
