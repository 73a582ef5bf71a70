WITH school AS (
  SELECT 'school' AS feed, file_name, received_at,
         (school_code IS NULL OR school_name IS NULL OR school_type IS NULL OR city IS NULL
          OR region IS NULL OR school_type NOT IN ('public', 'private')) AS bad
  FROM school_feed
), course AS (
  SELECT 'course' AS feed, file_name, received_at,
         (course_code IS NULL OR course_name IS NULL OR subject_area IS NULL OR credit_hours IS NULL
          OR NOT regexp_full_match(credit_hours, '-?[0-9]+')
          OR TRY_CAST(credit_hours AS SMALLINT) IS NULL) AS bad
  FROM course_feed
), student AS (
  SELECT 'student' AS feed, file_name, received_at,
         (student_code IS NULL OR first_name IS NULL OR last_name IS NULL OR gender IS NULL
          OR birth_date IS NULL OR city IS NULL OR study_hours_per_week IS NULL
          OR parent_education IS NULL OR snapshot_date IS NULL
          OR NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          OR try_strptime(birth_date, '%Y-%m-%d') IS NULL
          OR NOT regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          OR try_strptime(snapshot_date, '%Y-%m-%d') IS NULL
          OR NOT regexp_full_match(study_hours_per_week, '-?[0-9]+')
          OR TRY_CAST(study_hours_per_week AS SMALLINT) IS NULL
          OR gender NOT IN ('F', 'M')) AS bad
  FROM student_snapshot
), grade AS (
  SELECT 'grade' AS feed, file_name, received_at,
         (grade_id IS NULL OR NOT regexp_full_match(grade_id, '-?[0-9]+')
          OR TRY_CAST(grade_id AS BIGINT) IS NULL
          OR exam_date IS NULL OR NOT regexp_full_match(exam_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          OR try_strptime(exam_date, '%Y-%m-%d') IS NULL
          OR grade_value IS NULL OR NOT regexp_full_match(grade_value, '-?[0-9]+(\.[0-9]+)?')
          OR TRY_CAST(grade_value AS DECIMAL(38,6)) IS NULL
          OR round(TRY_CAST(grade_value AS DECIMAL(38,6)), 1) < 0
          OR round(TRY_CAST(grade_value AS DECIMAL(38,6)), 1) > 20
          OR exam_type IS NULL OR exam_type NOT IN ('quiz', 'midterm', 'final')
          OR attempt_number IS NULL OR NOT regexp_full_match(attempt_number, '-?[0-9]+')
          OR TRY_CAST(attempt_number AS SMALLINT) IS NULL
          OR TRY_CAST(attempt_number AS SMALLINT) < 1
          OR student_code IS NULL OR course_code IS NULL OR school_code IS NULL) AS bad
  FROM grade_feed
), lines AS (
  SELECT * FROM school UNION ALL SELECT * FROM course
  UNION ALL SELECT * FROM student UNION ALL SELECT * FROM grade
)
SELECT feed, file_name, min(received_at) AS received_at, count(*) AS lines,
       count(*) FILTER (WHERE bad) AS invalid_lines,
       count(*) FILTER (WHERE bad) = 0 AS accepted
FROM lines
GROUP BY feed, file_name
