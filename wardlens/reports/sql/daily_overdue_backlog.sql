WITH calendar AS (
    SELECT department, unnest(generate_series(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE
        AS backlog_date
    FROM (SELECT DISTINCT department FROM core_staff WHERE department IS NOT NULL)
)
SELECT c.department, backlog_date,
       count(*) FILTER (due_date < backlog_date AND (status = 'pending' OR completed_date >= backlog_date))
           AS overdue_count
FROM calendar c LEFT JOIN (actions JOIN core_staff USING (staff_id)) a ON a.department = c.department
GROUP BY ALL
