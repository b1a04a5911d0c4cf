SELECT incident_id, severity, severity_flag FROM incidents
