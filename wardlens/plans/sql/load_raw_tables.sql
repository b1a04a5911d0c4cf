WITH cells AS (
    SELECT 'core_person' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_person)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'core_patient', * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_patient)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'core_staff', * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_staff)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'core_location', * FROM (SELECT COLUMNS(*)::VARCHAR FROM core_location)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'f_incident', * FROM (SELECT COLUMNS(*)::VARCHAR FROM f_incident)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'f_action_item', * FROM (SELECT COLUMNS(*)::VARCHAR FROM f_action_item)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('core_person', 'core_patient', 'core_staff', 'core_location', 'f_incident', 'f_action_item')
)
SELECT d.table_name, d.column_name, count(c.column_name) AS row_count, row_count - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count
FROM declared d LEFT JOIN cells c USING (table_name, column_name)
GROUP BY 1, 2
