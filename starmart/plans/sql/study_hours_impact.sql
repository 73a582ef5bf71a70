SELECT CASE WHEN s.study_hours_per_week <= 2 THEN '0-2 h/wk'
            WHEN s.study_hours_per_week <= 5 THEN '3-5 h/wk'
            WHEN s.study_hours_per_week <= 10 THEN '6-10 h/wk'
            ELSE '10+ h/wk' END AS study_bucket,
       count(*) AS exam_count,
       CAST(CASE WHEN count(f.grade_value) > 0 THEN
        sign(sum(f.grade_value)) * ((2 * abs(CAST(sum(f.grade_value) * 100 AS HUGEINT)) + count(f.grade_value))
                                    // (2 * count(f.grade_value))) / 100.0 END AS DECIMAL(5,2)) AS avg_grade,
       CAST(((2 * 1000 * count(*) FILTER (WHERE f.is_passing)) + count(*)) // (2 * count(*)) / 10.0 AS DECIMAL(4,1)) AS pass_rate_pct
FROM fact_grades f JOIN dim_student s ON s.student_sk = f.student_sk
GROUP BY 1
ORDER BY min(s.study_hours_per_week) NULLS LAST
