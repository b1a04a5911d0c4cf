WITH dated AS (SELECT * FROM incident_facts WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT incident_id, patient_id, row_number() OVER history AS sequence_number,
       lag(incident_id) OVER history AS previous_incident_id,
       (incident_date - lag(incident_date) OVER history)::INTEGER AS days_since_previous,
       (SELECT count(*) FROM dated earlier
        WHERE earlier.patient_id = d.patient_id AND d.incident_date - earlier.incident_date BETWEEN 1 AND 30)
           AS prior_30_day_count
FROM dated d WINDOW history AS (PARTITION BY patient_id ORDER BY event_ts, incident_id)
