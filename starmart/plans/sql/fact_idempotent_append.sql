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
), pit AS (SELECT * FROM ver WHERE rk = 1), resolved AS (
  SELECT a.*, p.student_sk, c.course_sk, k.school_sk,
         CAST(strftime(a.d, '%Y%m%d') AS INTEGER) AS exam_date_sk
  FROM acc a
  JOIN pit p ON p.file_name = a.file_name AND p.line_no = a.line_no
  JOIN dim_course c ON c.course_code = a.course_code
  JOIN dim_school k ON k.school_code = a.school_code
  WHERE a.d IN (SELECT day FROM cal)
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gid ORDER BY received_at, file_name, line_no) AS n
    FROM resolved) WHERE n = 1
), appended AS (
  SELECT * FROM firsts WHERE gid NOT IN (SELECT grade_id FROM fact_grades WHERE grade_id IS NOT NULL)
)
SELECT grade_id, student_sk, course_sk, school_sk, exam_date_sk, exam_type, grade_value,
       grade_letter, is_passing, attempt_number, loaded_at FROM fact_grades
UNION ALL
SELECT gid AS grade_id, student_sk, course_sk, school_sk, exam_date_sk, exam_type,
       CAST(round(raw, 1) AS DECIMAL(4,1)) AS grade_value,
       CASE WHEN CAST(grade_value AS DOUBLE) >= 16 THEN 'A' WHEN CAST(grade_value AS DOUBLE) >= 14 THEN 'B'
            WHEN CAST(grade_value AS DOUBLE) >= 12 THEN 'C' WHEN CAST(grade_value AS DOUBLE) >= 10 THEN 'D'
            ELSE 'F' END AS grade_letter,
       CAST(grade_value AS DOUBLE) >= 10 AS is_passing,
       att AS attempt_number,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS loaded_at
FROM appended
