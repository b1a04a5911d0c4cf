SELECT action_id, completed_date, status FROM actions
