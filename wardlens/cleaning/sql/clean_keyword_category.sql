SELECT incident_id, category_reclassified FROM incidents
