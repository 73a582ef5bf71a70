WITH g AS (
  SELECT *,
    CASE WHEN regexp_full_match(grade_id, '-?[0-9]+') THEN TRY_CAST(grade_id AS BIGINT) END AS gid,
    CASE WHEN regexp_full_match(exam_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(exam_date, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(grade_value, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(grade_value AS DECIMAL(38,6)) END AS raw,
    CASE WHEN regexp_full_match(attempt_number, '-?[0-9]+') THEN TRY_CAST(attempt_number AS SMALLINT) END AS att
  FROM grade_feed
), checked AS (
  SELECT *, (gid IS NULL OR d IS NULL OR raw IS NULL OR round(raw, 1) < 0 OR round(raw, 1) > 20
             OR exam_type IS NULL OR exam_type NOT IN ('quiz', 'midterm', 'final')
             OR att IS NULL OR att < 1
             OR student_code IS NULL OR course_code IS NULL OR school_code IS NULL) AS bad
  FROM g
), ok_files AS (
  SELECT file_name AS fn FROM checked GROUP BY file_name HAVING NOT bool_or(bad)
), acc AS (
  SELECT c.* FROM checked c JOIN ok_files o ON c.file_name = o.fn
), cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
), ver AS (
  SELECT a.file_name, a.line_no, s.student_sk, s.city, s.study_hours_per_week,
         row_number() OVER (PARTITION BY a.file_name, a.line_no
                            ORDER BY s.valid_from DESC, s.student_sk DESC) AS rk
  FROM acc a JOIN dim_student s
    ON s.student_code = a.student_code AND s.valid_from <= a.d AND a.d < s.valid_to
), pit AS (SELECT * FROM ver WHERE rk = 1), flags AS (
  SELECT a.file_name, a.line_no, a.gid, a.student_code,
         (SELECT count(*) FROM pit p WHERE p.file_name = a.file_name AND p.line_no = a.line_no) = 0 AS no_student,
         a.course_code NOT IN (SELECT course_code FROM dim_course WHERE course_code IS NOT NULL) AS no_course,
         a.school_code NOT IN (SELECT school_code FROM dim_school WHERE school_code IS NOT NULL) AS no_school,
         a.d NOT IN (SELECT day FROM cal) AS no_date
  FROM acc a
)
SELECT file_name, line_no, gid AS grade_id, student_code,
       concat_ws(',', CASE WHEN no_student THEN 'student' END, CASE WHEN no_course THEN 'course' END,
                 CASE WHEN no_school THEN 'school' END, CASE WHEN no_date THEN 'date' END) AS missing
FROM flags
WHERE no_student OR no_course OR no_school OR no_date
