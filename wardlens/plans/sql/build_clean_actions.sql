SELECT * FROM actions
