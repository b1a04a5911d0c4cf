SELECT action_id, incident_id, staff_id, due_date, overdue_status AS old_overdue_status,
       'overdue' AS new_overdue_status,
       (DATE '2026-02-01' - due_date)::INTEGER AS days_overdue
FROM actions
WHERE status = 'pending' AND due_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
