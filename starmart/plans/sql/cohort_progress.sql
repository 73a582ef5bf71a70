WITH cohort AS (
  SELECT student_code, min(valid_from) - INTERVAL 8 MONTH AS entry
  FROM dim_student WHERE student_code IS NOT NULL GROUP BY student_code
), exam AS (
  SELECT year(c.entry) AS entry_year, s.student_code, f.grade_value, f.is_passing,
         year(strptime(CAST(f.exam_date_sk AS VARCHAR), '%Y%m%d') - INTERVAL 8 MONTH) AS exam_year
  FROM fact_grades f JOIN dim_student s USING (student_sk) JOIN cohort c USING (student_code)
  WHERE try_strptime(CAST(f.exam_date_sk AS VARCHAR), '%Y%m%d') IS NOT NULL
)
SELECT entry_year || '-' || (entry_year + 1) AS cohort, exam_year || '-' || (exam_year + 1) AS academic_year,
       count(DISTINCT student_code) AS students, count(*) AS exam_count,
       CAST(CASE WHEN count(grade_value) > 0 THEN
        (2 * CAST(sum(grade_value) * 100 AS HUGEINT) + count(grade_value)) // (2 * count(grade_value)) / 100.0 END
        AS DECIMAL(5,2)) AS avg_grade,
       CAST((2000 * count(*) FILTER (is_passing) + count(*)) // (2 * count(*)) / 10.0 AS DECIMAL(4,1)) AS pass_rate_pct
FROM exam
GROUP BY entry_year, exam_year
ORDER BY cohort NULLS FIRST, academic_year
