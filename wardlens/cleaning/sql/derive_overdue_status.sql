SELECT action_id, due_date, overdue_status FROM actions
