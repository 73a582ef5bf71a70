WITH s AS (
  SELECT *,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS bd,
    CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) END AS sd,
    CASE WHEN regexp_full_match(study_hours_per_week, '-?[0-9]+')
         THEN TRY_CAST(study_hours_per_week AS SMALLINT) END AS h
  FROM student_snapshot
), e AS (
  SELECT *, CASE
    WHEN student_code IS NULL OR first_name IS NULL OR last_name IS NULL OR gender IS NULL
      OR birth_date IS NULL OR city IS NULL OR study_hours_per_week IS NULL
      OR parent_education IS NULL OR snapshot_date IS NULL THEN 'null'
    WHEN bd IS NULL THEN 'birth_date'
    WHEN h IS NULL THEN 'study_hours_per_week'
    WHEN sd IS NULL THEN 'snapshot_date'
    WHEN gender NOT IN ('F', 'M') THEN 'gender'
  END AS error
  FROM s
), f AS (
  SELECT file_name AS fn, bool_and(error IS NULL) AS file_ok FROM e GROUP BY file_name
)
SELECT file_name, line_no, student_code,
       CASE WHEN error IS NULL THEN bd END AS birth_date,
       CASE WHEN error IS NULL THEN h END AS study_hours_per_week,
       CASE WHEN error IS NULL THEN sd END AS snapshot_date,
       error, file_ok
FROM e JOIN f ON e.file_name = f.fn
