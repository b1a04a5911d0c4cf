WITH rated AS (
    SELECT department, (SELECT count(*) FROM incident_facts i WHERE i.department = s.department) AS reported,
           count(*) AS members
    FROM core_staff s WHERE department IS NOT NULL GROUP BY department
)
SELECT department, reported AS incident_count, members AS total_staff,
       round(100 * reported / members) / 100 AS incidents_per_staff,
       round(avg(round(100 * reported / members)) OVER ()) / 100 AS avg_incidents_per_staff
FROM rated
