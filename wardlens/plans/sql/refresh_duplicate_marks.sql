WITH remarked AS (
    SELECT x.incident_id, min(y.incident_id) AS new_duplicate_of
    FROM merged_incidents x JOIN merged_incidents y USING (patient_id)
    WHERE y.incident_id > x.incident_id AND len(list_filter(
        [x.location_id = y.location_id, x.category = y.category,
            abs(date_diff('day', x.event_ts::DATE, y.event_ts::DATE)) < 2],
        lambda met: met)) > 1
    GROUP BY ALL
)
SELECT incident_id, duplicate_of_incident_id AS old_duplicate_of, new_duplicate_of,
       CASE WHEN old_duplicate_of IS NULL THEN 'marked' WHEN new_duplicate_of IS NULL THEN 'unmarked'
           ELSE 'repointed' END
           AS change_type
FROM pointers FULL JOIN remarked USING (incident_id)
WHERE old_duplicate_of IS DISTINCT FROM new_duplicate_of
