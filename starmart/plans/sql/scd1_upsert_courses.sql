WITH lines AS (
  SELECT *, CASE WHEN regexp_full_match(credit_hours, '-?[0-9]+') THEN TRY_CAST(credit_hours AS SMALLINT) END AS credits, (course_code IS NULL OR course_name IS NULL OR subject_area IS NULL OR credit_hours IS NULL OR NOT regexp_full_match(credit_hours, '-?[0-9]+') OR TRY_CAST(credit_hours AS SMALLINT) IS NULL) AS bad
  FROM course_feed
), ok AS (
  SELECT * FROM lines WHERE file_name IN (
    SELECT file_name FROM lines GROUP BY file_name HAVING NOT bool_or(bad))
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY course_code ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn_last,
         row_number() OVER (PARTITION BY course_code ORDER BY received_at, file_name, line_no) AS rn_first
  FROM ok
), latest AS (
  SELECT * FROM ranked WHERE rn_last = 1
), first_seen AS (
  SELECT course_code, received_at AS r, file_name AS f, line_no AS l FROM ranked WHERE rn_first = 1
)
SELECT d.course_sk, d.course_code,
       CASE WHEN l.course_code IS NULL THEN d.course_name ELSE l.course_name END AS course_name,
       CASE WHEN l.course_code IS NULL THEN d.subject_area ELSE l.subject_area END AS subject_area,
       CASE WHEN l.course_code IS NULL THEN d.credit_hours ELSE l.credits END AS credit_hours,
       CASE WHEN l.course_code IS NULL THEN d.updated_at ELSE TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS updated_at
FROM dim_course d LEFT JOIN latest l ON l.course_code = d.course_code
UNION ALL
SELECT CAST((SELECT coalesce(max(course_sk), 0) FROM dim_course)
            + row_number() OVER (ORDER BY fs.r, fs.f, fs.l, l.course_code) AS INTEGER) AS course_sk,
       l.course_code, l.course_name, l.subject_area, l.credits AS credit_hours,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at
FROM latest l JOIN first_seen fs ON fs.course_code = l.course_code
WHERE l.course_code NOT IN (SELECT course_code FROM dim_course WHERE course_code IS NOT NULL)
