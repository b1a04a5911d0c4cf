WITH flagged AS (
    SELECT v.incident_id, min(changed_at) AS flagged_at
    FROM incident_feed JOIN incident_versions v USING (message_id)
    WHERE NOT withdrawn AND v.incident_id IS NOT NULL AND v.severity IN ('high', 'critical')
    GROUP BY ALL
)
SELECT f.incident_id, flagged_at, min(changed_at) AS first_action_at, count(changed_at) > 0 AS followed_up
FROM flagged f
LEFT JOIN action_feed a
       ON a.incident_id = f.incident_id AND NOT withdrawn AND changed_at BETWEEN flagged_at
           AND flagged_at + INTERVAL 7 DAY
GROUP BY ALL
