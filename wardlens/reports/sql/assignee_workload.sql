SELECT staff_id, count(*) AS pending_count, count(*) FILTER (overdue_status = 'overdue') AS overdue_count,
       (DATE '2026-01-01' - min(due_date) FILTER (overdue_status = 'overdue'))::INTEGER AS most_days_overdue, department
FROM actions JOIN core_staff USING (staff_id) WHERE status = 'pending'
GROUP BY staff_id, department
