SELECT k.school_name, k.school_type, k.city, count(*) AS exam_count,
       CAST(CASE WHEN count(f.grade_value) > 0 THEN
        sign(sum(f.grade_value)) * ((2 * abs(CAST(sum(f.grade_value) * 100 AS HUGEINT)) + count(f.grade_value))
                                    // (2 * count(f.grade_value))) / 100.0 END AS DECIMAL(5,2)) AS avg_grade,
       CAST(((2 * 1000 * count(*) FILTER (WHERE f.is_passing)) + count(*)) // (2 * count(*)) / 10.0 AS DECIMAL(4,1)) AS pass_rate_pct
FROM fact_grades f JOIN dim_school k ON k.school_sk = f.school_sk
GROUP BY k.school_name, k.school_type, k.city
ORDER BY avg_grade DESC, school_name NULLS FIRST, school_type NULLS FIRST, city NULLS FIRST
