WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month,
         strftime(d, '%B') AS month_name
  FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
)
SELECT 'student_sk' AS column_name, grade_id AS row_id, CAST(student_sk AS BIGINT) AS value FROM fact_grades
WHERE student_sk IS NULL OR student_sk NOT IN (SELECT student_sk FROM dim_student WHERE student_sk IS NOT NULL)
UNION ALL
SELECT 'course_sk', grade_id, course_sk FROM fact_grades
WHERE course_sk IS NULL OR course_sk NOT IN (SELECT course_sk FROM dim_course WHERE course_sk IS NOT NULL)
UNION ALL
SELECT 'school_sk', grade_id, school_sk FROM fact_grades
WHERE school_sk IS NULL OR school_sk NOT IN (SELECT school_sk FROM dim_school WHERE school_sk IS NOT NULL)
UNION ALL
SELECT 'exam_date_sk', grade_id, exam_date_sk FROM fact_grades
WHERE exam_date_sk IS NULL OR exam_date_sk NOT IN (SELECT date_sk FROM cal)
