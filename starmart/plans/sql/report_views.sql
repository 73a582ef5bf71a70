SELECT * FROM (
SELECT s.student_code, s.first_name || ' ' || s.last_name AS full_name, s.gender,
       count(*) AS exam_count,
       CAST(CASE WHEN count(f.grade_value) > 0 THEN
        sign(sum(f.grade_value)) * ((2 * abs(CAST(sum(f.grade_value) * 100 AS HUGEINT)) + count(f.grade_value))
                                    // (2 * count(f.grade_value))) / 100.0 END AS DECIMAL(5,2)) AS avg_grade,
       CAST(((2 * 1000 * count(*) FILTER (WHERE f.is_passing)) + count(*)) // (2 * count(*)) / 10.0 AS DECIMAL(4,1)) AS pass_rate_pct
FROM fact_grades f JOIN dim_student s ON s.student_sk = f.student_sk AND s.is_current
GROUP BY s.student_code, s.first_name || ' ' || s.last_name, s.gender
HAVING count(*) >= 3
ORDER BY avg_grade DESC, student_code NULLS FIRST, full_name NULLS FIRST, gender NULLS FIRST
LIMIT 20
) t
ORDER BY avg_grade DESC, student_code NULLS FIRST, full_name NULLS FIRST, gender NULLS FIRST
LIMIT 10
