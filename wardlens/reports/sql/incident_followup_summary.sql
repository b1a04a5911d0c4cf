SELECT incident_id, severity, count(action_id) AS action_count, count(*) FILTER (status = 'done') AS done_count,
       count(*) FILTER (overdue_status = 'overdue') AS overdue_count,
       CASE WHEN action_count = 0 THEN 'none' WHEN done_count = action_count THEN 'closed'
            WHEN overdue_count > 0 THEN 'overdue' ELSE 'open' END AS followup_state,
       if(followup_state = 'closed' AND bool_and(completed_date IS NOT NULL)
           AND max(completed_date) >= reported_ts::DATE,
          max(completed_date) - reported_ts::DATE, NULL)::INTEGER AS days_to_close
FROM incidents LEFT JOIN actions USING (incident_id)
GROUP BY incident_id, severity, reported_ts
