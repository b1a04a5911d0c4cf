SELECT incident_id, delay_days FROM incidents
