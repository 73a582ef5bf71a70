SELECT student_code, count(*) FILTER (WHERE is_current) AS n_current
FROM dim_student GROUP BY student_code HAVING count(*) FILTER (WHERE is_current) <> 1
