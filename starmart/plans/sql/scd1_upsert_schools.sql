WITH lines AS (
  SELECT *,  (school_code IS NULL OR school_name IS NULL OR school_type IS NULL OR city IS NULL OR region IS NULL OR school_type NOT IN ('public', 'private')) AS bad
  FROM school_feed
), ok AS (
  SELECT * FROM lines WHERE file_name IN (
    SELECT file_name FROM lines GROUP BY file_name HAVING NOT bool_or(bad))
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY school_code ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn_last,
         row_number() OVER (PARTITION BY school_code ORDER BY received_at, file_name, line_no) AS rn_first
  FROM ok
), latest AS (
  SELECT * FROM ranked WHERE rn_last = 1
), first_seen AS (
  SELECT school_code, received_at AS r, file_name AS f, line_no AS l FROM ranked WHERE rn_first = 1
)
SELECT d.school_sk, d.school_code,
       CASE WHEN l.school_code IS NULL THEN d.school_name ELSE l.school_name END AS school_name,
       CASE WHEN l.school_code IS NULL THEN d.school_type ELSE l.school_type END AS school_type,
       CASE WHEN l.school_code IS NULL THEN d.city ELSE l.city END AS city,
       CASE WHEN l.school_code IS NULL THEN d.region ELSE l.region END AS region,
       CASE WHEN l.school_code IS NULL THEN d.updated_at ELSE TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS updated_at
FROM dim_school d LEFT JOIN latest l ON l.school_code = d.school_code
UNION ALL
SELECT CAST((SELECT coalesce(max(school_sk), 0) FROM dim_school)
            + row_number() OVER (ORDER BY fs.r, fs.f, fs.l, l.school_code) AS INTEGER) AS school_sk,
       l.school_code, l.school_name, l.school_type, l.city, l.region,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at
FROM latest l JOIN first_seen fs ON fs.school_code = l.school_code
WHERE l.school_code NOT IN (SELECT school_code FROM dim_school WHERE school_code IS NOT NULL)
