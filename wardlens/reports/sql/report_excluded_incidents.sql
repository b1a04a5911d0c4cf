SELECT count(*) - count(event_ts) AS excluded_incidents FROM incidents
