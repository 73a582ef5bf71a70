SELECT f.grade_id, s.student_sk, s.student_code
FROM fact_grades f JOIN dim_student s ON s.student_sk = f.student_sk
WHERE s.is_current
