SELECT incident_id, department, (category <> category_reclassified) IS TRUE AS category_mismatch,
       severe AND says_no_harm AS severity_mismatch, (event_ts > reported_ts) IS TRUE AS reported_before_event
FROM incident_facts
WHERE category_mismatch OR severity_mismatch OR reported_before_event
