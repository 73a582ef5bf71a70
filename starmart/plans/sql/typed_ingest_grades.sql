WITH g AS (
  SELECT *,
    CASE WHEN regexp_full_match(grade_id, '-?[0-9]+') THEN TRY_CAST(grade_id AS BIGINT) END AS gid,
    CASE WHEN regexp_full_match(exam_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(exam_date, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(grade_value, '-?[0-9]+(\.[0-9]+)?')
         THEN round(TRY_CAST(grade_value AS DECIMAL(38,6)), 1) END AS gv,
    CASE WHEN regexp_full_match(attempt_number, '-?[0-9]+') THEN TRY_CAST(attempt_number AS SMALLINT) END AS att
  FROM grade_feed
), e AS (
  SELECT *, CASE
     WHEN gid IS NULL THEN 'grade_id'
     WHEN d IS NULL THEN 'exam_date'
     WHEN gv IS NULL OR gv < 0 OR gv > 20 THEN 'grade_value'
     WHEN exam_type IS NULL OR exam_type NOT IN ('quiz', 'midterm', 'final') THEN 'exam_type'
     WHEN att IS NULL OR att < 1 THEN 'attempt_number'
     WHEN student_code IS NULL OR course_code IS NULL OR school_code IS NULL THEN 'code'
  END AS error
  FROM g
), f AS (
  SELECT file_name AS fn, bool_and(error IS NULL) AS file_ok FROM e GROUP BY file_name
)
SELECT file_name, line_no,
       CASE WHEN error IS NULL THEN gid END AS grade_id,
       CASE WHEN error IS NULL THEN d END AS exam_date,
       CASE WHEN error IS NULL THEN CAST(grade_value AS DOUBLE) END AS raw_value,
       CASE WHEN error IS NULL THEN CAST(gv AS DECIMAL(4,1)) END AS grade_value,
       CASE WHEN error IS NULL THEN att END AS attempt_number,
       error, file_ok
FROM e JOIN f ON e.file_name = f.fn
