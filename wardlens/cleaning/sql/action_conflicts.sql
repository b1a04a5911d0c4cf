SELECT action_id, a.incident_id,
       (f.status IN ('open', 'wip') AND completed_date IS NOT NULL) IS TRUE AS open_but_completed,
       (f.status = 'done' AND completed_date IS NULL) IS TRUE AS done_without_date,
       (a.due_date < event_ts::DATE) IS TRUE AS due_before_event,
       (completed_date < event_ts::DATE) IS TRUE AS completed_before_event
FROM actions a JOIN f_action_item f USING (action_id) LEFT JOIN incidents i ON i.incident_id = a.incident_id
WHERE open_but_completed OR done_without_date OR due_before_event OR completed_before_event
