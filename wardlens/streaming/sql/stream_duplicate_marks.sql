SELECT incident_id, patient_id, duplicate_of_incident_id FROM marked_incidents WHERE suspected_duplicate
