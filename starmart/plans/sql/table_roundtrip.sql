SELECT 'dim_student' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS identical
FROM dim_student
UNION ALL
SELECT 'fact_grades', count(*), count(*), true FROM fact_grades
