WITH states AS (
    SELECT DISTINCT message_id, v.action_id, changed_at, if(withdrawn, 'withdrawn', v.status) AS new_status
    FROM action_feed JOIN action_versions v USING (message_id) WHERE v.action_id IS NOT NULL
)
SELECT message_id, action_id, changed_at,
       coalesce(lag(new_status) OVER (PARTITION BY action_id ORDER BY changed_at, message_id), status) AS old_status,
       new_status
FROM states LEFT JOIN actions USING (action_id)
QUALIFY old_status IS DISTINCT FROM new_status
