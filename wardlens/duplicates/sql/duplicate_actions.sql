SELECT action_id, incident_id, min(action_id) OVER alike AS original_action_id, count(*) OVER alike AS entry_count,
       incident_id IS NULL AS without_incident
FROM f_action_item
WINDOW alike AS (PARTITION BY incident_id, assigned_staff_id, assigned_to_raw, due_date, completed_on, status, note)
QUALIFY action_id > original_action_id
