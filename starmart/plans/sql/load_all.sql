WITH RECURSIVE raw AS (
  SELECT *,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS bd,
    CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) END AS sd,
    CASE WHEN regexp_full_match(study_hours_per_week, '-?[0-9]+')
         THEN TRY_CAST(study_hours_per_week AS SMALLINT) END AS h
  FROM student_snapshot
), checked AS (
  SELECT *, (student_code IS NULL OR first_name IS NULL OR last_name IS NULL OR gender IS NULL
             OR birth_date IS NULL OR city IS NULL OR study_hours_per_week IS NULL
             OR parent_education IS NULL OR snapshot_date IS NULL OR bd IS NULL OR h IS NULL
             OR sd IS NULL OR gender NOT IN ('F', 'M')) AS bad
  FROM raw
), typed AS (
  SELECT file_name, received_at, line_no, student_code, first_name, last_name, gender,
         bd AS birth_date, city, h AS hours, parent_education, sd AS snapshot_date
  FROM checked
  WHERE file_name IN (SELECT file_name FROM checked GROUP BY file_name HAVING NOT bool_or(bad))
), l AS (
  SELECT *, row_number() OVER (PARTITION BY student_code ORDER BY received_at, file_name, line_no) AS rn
  FROM typed 
), d AS (
  SELECT * FROM dim_student
), s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY student_code
                                 ORDER BY valid_from DESC NULLS LAST, student_sk DESC) AS k
    FROM d WHERE is_current) WHERE k = 1
), walk AS (
  SELECT c.student_code, CAST(0 AS BIGINT) AS rn, s.student_sk IS NOT NULL AS has_cur,
         s.city AS c_city, s.study_hours_per_week AS c_hours, s.parent_education AS c_pe,
         s.valid_from AS c_from, CAST(NULL AS VARCHAR) AS action
  FROM (SELECT DISTINCT student_code FROM l) c LEFT JOIN s ON s.student_code = c.student_code
  UNION ALL
  SELECT w.student_code, l.rn,
         w.has_cur OR ((NOT w.has_cur) OR (NOT (l.city IS NOT DISTINCT FROM w.c_city AND l.hours IS NOT DISTINCT FROM w.c_hours AND l.parent_education IS NOT DISTINCT FROM w.c_pe) AND coalesce(l.snapshot_date >= w.c_from, true))),
         CASE WHEN ((NOT w.has_cur) OR (NOT (l.city IS NOT DISTINCT FROM w.c_city AND l.hours IS NOT DISTINCT FROM w.c_hours AND l.parent_education IS NOT DISTINCT FROM w.c_pe) AND coalesce(l.snapshot_date >= w.c_from, true))) THEN l.city ELSE w.c_city END,
         CASE WHEN ((NOT w.has_cur) OR (NOT (l.city IS NOT DISTINCT FROM w.c_city AND l.hours IS NOT DISTINCT FROM w.c_hours AND l.parent_education IS NOT DISTINCT FROM w.c_pe) AND coalesce(l.snapshot_date >= w.c_from, true))) THEN l.hours ELSE w.c_hours END,
         CASE WHEN ((NOT w.has_cur) OR (NOT (l.city IS NOT DISTINCT FROM w.c_city AND l.hours IS NOT DISTINCT FROM w.c_hours AND l.parent_education IS NOT DISTINCT FROM w.c_pe) AND coalesce(l.snapshot_date >= w.c_from, true))) THEN l.parent_education ELSE w.c_pe END,
         CASE WHEN ((NOT w.has_cur) OR (NOT (l.city IS NOT DISTINCT FROM w.c_city AND l.hours IS NOT DISTINCT FROM w.c_hours AND l.parent_education IS NOT DISTINCT FROM w.c_pe) AND coalesce(l.snapshot_date >= w.c_from, true))) THEN l.snapshot_date ELSE w.c_from END,
         CASE WHEN NOT w.has_cur THEN 'new'
              WHEN l.city IS NOT DISTINCT FROM w.c_city AND l.hours IS NOT DISTINCT FROM w.c_hours AND l.parent_education IS NOT DISTINCT FROM w.c_pe THEN 'unchanged'
              WHEN l.snapshot_date < w.c_from THEN 'backdated'
              ELSE 'changed' END
  FROM walk w JOIN l ON l.student_code = w.student_code AND l.rn = w.rn + 1
), acts AS (
  SELECT l.*, w.action FROM l JOIN walk w ON w.student_code = l.student_code AND w.rn = l.rn
), opened AS (
  SELECT a.*,
         lead(snapshot_date) OVER (PARTITION BY student_code ORDER BY rn) AS next_d,
         row_number() OVER (PARTITION BY student_code ORDER BY rn) AS eff_no
  FROM acts a WHERE action IN ('new', 'changed')
), closures AS (
  SELECT s.student_sk, o.snapshot_date AS close_to
  FROM opened o JOIN s ON s.student_code = o.student_code
  WHERE o.eff_no = 1 AND o.action = 'changed'
), final AS (
  SELECT d.student_sk, d.student_code, d.first_name, d.last_name, d.gender, d.birth_date, d.city,
         d.study_hours_per_week, d.parent_education, d.valid_from,
         coalesce(c.close_to, d.valid_to) AS valid_to,
         CASE WHEN c.close_to IS NOT NULL THEN false ELSE d.is_current END AS is_current
  FROM d LEFT JOIN closures c ON c.student_sk = d.student_sk
  UNION ALL
  SELECT CAST((SELECT coalesce(max(student_sk), 0) FROM d)
              + row_number() OVER (ORDER BY received_at, file_name, line_no) AS BIGINT),
         student_code, first_name, last_name, gender, birth_date, city, hours,
         parent_education, snapshot_date, coalesce(next_d, DATE '9999-12-31'), next_d IS NULL
  FROM opened
), decided AS (
  SELECT a.file_name, a.line_no, a.student_code,
         CASE WHEN a.action <> 'backdated' THEN a.action
              WHEN EXISTS (SELECT 1 FROM final f
                           WHERE f.student_code = a.student_code
                             AND f.city IS NOT DISTINCT FROM a.city
                             AND f.study_hours_per_week IS NOT DISTINCT FROM a.hours
                             AND f.parent_education IS NOT DISTINCT FROM a.parent_education
                             AND f.valid_from <= a.snapshot_date AND a.snapshot_date < f.valid_to)
              THEN 'replayed' ELSE 'conflict' END AS action
  FROM acts a
), school_lines AS (
  SELECT *, (school_code IS NULL OR school_name IS NULL OR school_type IS NULL OR city IS NULL
             OR region IS NULL OR school_type NOT IN ('public', 'private')) AS bad
  FROM school_feed
), school_ok AS (
  SELECT * FROM school_lines WHERE file_name IN (
    SELECT file_name FROM school_lines GROUP BY file_name HAVING NOT bool_or(bad))
), course_lines AS (
  SELECT *, (course_code IS NULL OR course_name IS NULL OR subject_area IS NULL OR credit_hours IS NULL
             OR NOT regexp_full_match(credit_hours, '-?[0-9]+')
             OR TRY_CAST(credit_hours AS SMALLINT) IS NULL) AS bad
  FROM course_feed
), course_ok AS (
  SELECT * FROM course_lines WHERE file_name IN (
    SELECT file_name FROM course_lines GROUP BY file_name HAVING NOT bool_or(bad))
), school_codes AS (
  SELECT school_code FROM dim_school WHERE school_code IS NOT NULL UNION SELECT school_code FROM school_ok
), course_codes AS (
  SELECT course_code FROM dim_course WHERE course_code IS NOT NULL UNION SELECT course_code FROM course_ok
), grade_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(grade_id, '-?[0-9]+') THEN TRY_CAST(grade_id AS BIGINT) END AS gid,
    CASE WHEN regexp_full_match(exam_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(exam_date, '%Y-%m-%d') AS DATE) END AS ed,
    CASE WHEN regexp_full_match(grade_value, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(grade_value AS DECIMAL(38,6)) END AS gv,
    CASE WHEN regexp_full_match(attempt_number, '-?[0-9]+') THEN TRY_CAST(attempt_number AS SMALLINT) END AS att
  FROM grade_feed
), grade_checked AS (
  SELECT *, (gid IS NULL OR ed IS NULL OR gv IS NULL OR round(gv, 1) < 0 OR round(gv, 1) > 20
             OR exam_type IS NULL OR exam_type NOT IN ('quiz', 'midterm', 'final')
             OR att IS NULL OR att < 1
             OR student_code IS NULL OR course_code IS NULL OR school_code IS NULL) AS bad
  FROM grade_typed
), grade_ok AS (
  SELECT * FROM grade_checked WHERE file_name IN (
    SELECT file_name FROM grade_checked GROUP BY file_name HAVING NOT bool_or(bad))
), resolved AS (
  SELECT g.* FROM grade_ok g
  WHERE g.course_code IN (SELECT course_code FROM course_codes)
    AND g.school_code IN (SELECT school_code FROM school_codes)
    AND g.ed BETWEEN DATE '2019-01-01' AND DATE '2026-12-31'
    AND EXISTS (SELECT 1 FROM final f WHERE f.student_code = g.student_code
                AND f.valid_from <= g.ed AND g.ed < f.valid_to)
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gid ORDER BY received_at, file_name, line_no) AS n
    FROM resolved) WHERE n = 1
), appended AS (
  SELECT * FROM firsts WHERE gid NOT IN (SELECT grade_id FROM fact_grades WHERE grade_id IS NOT NULL)
)
SELECT 'dim_date' AS step,
       CAST((SELECT count(*) FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY)) AS BIGINT) AS rows
UNION ALL SELECT 'dim_school', CAST((SELECT count(*) FROM school_ok) AS BIGINT)
UNION ALL SELECT 'dim_course', CAST((SELECT count(*) FROM course_ok) AS BIGINT)
UNION ALL SELECT 'dim_student_inserted', CAST((SELECT count(*) FROM opened) AS BIGINT)
UNION ALL SELECT 'dim_student_closed', CAST((SELECT count(*) FROM opened WHERE action = 'changed') AS BIGINT)
UNION ALL SELECT 'fact_grades', CAST((SELECT count(*) FROM appended) AS BIGINT)
