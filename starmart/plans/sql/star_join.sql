WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month,
         strftime(d, '%B') AS month_name
  FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
)
SELECT f.grade_id, s.student_code, s.gender, s.city, s.study_hours_per_week, c.course_code,
       c.subject_area, k.school_code, k.school_name, cal.full_date, cal.year, cal.month,
       f.exam_type, f.grade_value, f.is_passing
FROM fact_grades f
JOIN dim_student s ON s.student_sk = f.student_sk
JOIN dim_course c ON c.course_sk = f.course_sk
JOIN dim_school k ON k.school_sk = f.school_sk
JOIN cal ON cal.date_sk = f.exam_date_sk
