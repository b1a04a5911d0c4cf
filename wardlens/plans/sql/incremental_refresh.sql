WITH remarked AS (
    SELECT x.incident_id, min(y.incident_id) AS duplicate_of_incident_id
    FROM merged_incidents x JOIN merged_incidents y USING (patient_id)
    WHERE y.incident_id > x.incident_id AND len(list_filter(
        [x.location_id = y.location_id, x.category = y.category,
            abs(date_diff('day', x.event_ts::DATE, y.event_ts::DATE)) < 2],
        lambda met: met)) > 1
    GROUP BY ALL
),
followed AS (
    SELECT v.incident_id, count(*) AS total,
           count(*) FILTER (v.status = 'pending' AND v.due_date < DATE '2026-04-01') AS overdue
    FROM action_versions v LEFT JOIN action_winners w USING (action_id)
    WHERE v.message_id IS NOT DISTINCT FROM w.message_id AND w.withdrawn IS NOT TRUE
    GROUP BY ALL
)
SELECT m.* EXCLUDE (message_id), duplicate_of_incident_id IS NOT NULL AS suspected_duplicate, duplicate_of_incident_id,
       coalesce(total, 0) AS action_count, coalesce(overdue, 0) AS overdue_action_count
FROM merged_incidents m LEFT JOIN remarked USING (incident_id) LEFT JOIN followed USING (incident_id)
