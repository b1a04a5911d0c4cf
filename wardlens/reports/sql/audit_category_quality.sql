SELECT count(*) AS total_incidents, count(*) FILTER (category_flag = 'missing') AS unknown_category,
       count(*) - count(category_flag) AS stardard_category,
       count(category_flag) - unknown_category AS non_standard_category,
       round(1000 * non_standard_category / nullif(total_incidents, 0)) / 10 AS non_standard_pct
FROM incidents
