SELECT *, false AS suspected_duplicate, NULL::BIGINT AS duplicate_of_incident_id FROM incidents
