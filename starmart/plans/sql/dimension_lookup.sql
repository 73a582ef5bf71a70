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
)
SELECT a.file_name, a.line_no, c.course_sk, k.school_sk,
       CAST(strftime(a.d, '%Y%m%d') AS INTEGER) AS exam_date_sk
FROM acc a
JOIN dim_course c ON c.course_code = a.course_code
JOIN dim_school k ON k.school_code = a.school_code
WHERE a.d IN (SELECT day FROM cal)
