SELECT m.* FROM marked_incidents m
SEMI JOIN (SELECT unnest([incident_id, duplicate_of_incident_id]) AS involved FROM pointers) ON involved = m.incident_id
