WITH f AS (
  SELECT DISTINCT grade_id, student_sk, exam_date_sk,
         CAST(try_strptime(CAST(exam_date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM fact_grades
  WHERE regexp_full_match(CAST(exam_date_sk AS VARCHAR), '[0-9]{8}')
), pointed AS (
  SELECT f.grade_id, f.student_sk AS stored_sk, f.exam_date_sk, f.d, s.student_code
  FROM f JOIN dim_student s ON s.student_sk = f.student_sk
  WHERE f.d IS NOT NULL
), cand AS (
  SELECT p.*, v.student_sk AS expected_sk,
         row_number() OVER (PARTITION BY p.grade_id, p.stored_sk, p.exam_date_sk
                            ORDER BY v.valid_from DESC NULLS LAST, v.student_sk DESC NULLS LAST) AS rk
  FROM pointed p LEFT JOIN dim_student v
    ON v.student_code = p.student_code AND v.valid_from <= p.d AND p.d < v.valid_to
)
SELECT grade_id, student_code, stored_sk, expected_sk
FROM cand
WHERE rk = 1 AND (expected_sk IS NULL OR expected_sk <> stored_sk)
