SELECT count(*) AS total_actions, count(*) FILTER (status = 'done') AS completed,
       count(*) FILTER (status = 'pending') AS pending, total_actions - completed - pending AS unknown,
       round(1000 * completed / nullif(completed + pending, 0)) / 10 AS completion_rate_pct
FROM actions
