SELECT student_sk, student_code, 'inverted' AS problem FROM dim_student WHERE valid_to < valid_from
UNION ALL
SELECT DISTINCT a.student_sk, a.student_code, 'overlap'
FROM dim_student a JOIN dim_student b
  ON a.student_code = b.student_code AND a.student_sk <> b.student_sk
 AND a.valid_from < a.valid_to AND b.valid_from < b.valid_to
 AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to
