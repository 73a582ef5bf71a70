SELECT c.subject_area, count(*) AS exam_count,
       CAST(CASE WHEN count(f.grade_value) > 0 THEN
        sign(sum(f.grade_value)) * ((2 * abs(CAST(sum(f.grade_value) * 100 AS HUGEINT)) + count(f.grade_value))
                                    // (2 * count(f.grade_value))) / 100.0 END AS DECIMAL(5,2)) AS avg_grade,
       round(stddev_samp(CAST(f.grade_value AS DOUBLE)), 2) AS stddev_grade
FROM fact_grades f JOIN dim_course c ON c.course_sk = f.course_sk
GROUP BY c.subject_area
ORDER BY avg_grade DESC, subject_area NULLS FIRST
