SELECT * FROM marked_incidents
