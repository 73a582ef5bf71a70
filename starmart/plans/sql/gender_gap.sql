SELECT c.subject_area, s.gender, count(*) AS exam_count,
       CAST(CASE WHEN count(f.grade_value) > 0 THEN
        sign(sum(f.grade_value)) * ((2 * abs(CAST(sum(f.grade_value) * 100 AS HUGEINT)) + count(f.grade_value))
                                    // (2 * count(f.grade_value))) / 100.0 END AS DECIMAL(5,2)) AS avg_grade
FROM fact_grades f
JOIN dim_course c ON c.course_sk = f.course_sk
JOIN dim_student s ON s.student_sk = f.student_sk AND s.is_current
GROUP BY c.subject_area, s.gender
ORDER BY subject_area NULLS FIRST, gender NULLS FIRST
