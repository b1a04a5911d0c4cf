SELECT v.* EXCLUDE (message_id),
       CASE WHEN v.completed_date > v.due_date THEN 'late_completed'
            WHEN v.status = 'pending' AND v.due_date < DATE '2026-04-01' THEN 'overdue'
            WHEN v.due_date IS NOT NULL AND (v.status = 'pending' OR v.completed_date IS NOT NULL) THEN 'on_time'
            ELSE 'indeterminate' END AS overdue_status,
       NOT EXISTS (FROM merged_incidents i WHERE i.incident_id = v.incident_id) AS orphan_flag,
       v.message_id
FROM action_versions v LEFT JOIN action_winners w USING (action_id)
WHERE v.message_id IS NOT DISTINCT FROM w.message_id AND w.withdrawn IS NOT TRUE
