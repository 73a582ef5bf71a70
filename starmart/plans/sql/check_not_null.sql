SELECT * FROM (
SELECT 'dim_school' AS table_name, 'school_sk' AS column_name, count(*) AS null_count FROM dim_school WHERE school_sk IS NULL
UNION ALL
SELECT 'dim_school' AS table_name, 'school_code' AS column_name, count(*) AS null_count FROM dim_school WHERE school_code IS NULL
UNION ALL
SELECT 'dim_school' AS table_name, 'school_name' AS column_name, count(*) AS null_count FROM dim_school WHERE school_name IS NULL
UNION ALL
SELECT 'dim_school' AS table_name, 'school_type' AS column_name, count(*) AS null_count FROM dim_school WHERE school_type IS NULL
UNION ALL
SELECT 'dim_school' AS table_name, 'city' AS column_name, count(*) AS null_count FROM dim_school WHERE city IS NULL
UNION ALL
SELECT 'dim_school' AS table_name, 'region' AS column_name, count(*) AS null_count FROM dim_school WHERE region IS NULL
UNION ALL
SELECT 'dim_school' AS table_name, 'updated_at' AS column_name, count(*) AS null_count FROM dim_school WHERE updated_at IS NULL
UNION ALL
SELECT 'dim_course' AS table_name, 'course_sk' AS column_name, count(*) AS null_count FROM dim_course WHERE course_sk IS NULL
UNION ALL
SELECT 'dim_course' AS table_name, 'course_code' AS column_name, count(*) AS null_count FROM dim_course WHERE course_code IS NULL
UNION ALL
SELECT 'dim_course' AS table_name, 'course_name' AS column_name, count(*) AS null_count FROM dim_course WHERE course_name IS NULL
UNION ALL
SELECT 'dim_course' AS table_name, 'subject_area' AS column_name, count(*) AS null_count FROM dim_course WHERE subject_area IS NULL
UNION ALL
SELECT 'dim_course' AS table_name, 'credit_hours' AS column_name, count(*) AS null_count FROM dim_course WHERE credit_hours IS NULL
UNION ALL
SELECT 'dim_course' AS table_name, 'updated_at' AS column_name, count(*) AS null_count FROM dim_course WHERE updated_at IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'student_sk' AS column_name, count(*) AS null_count FROM dim_student WHERE student_sk IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'student_code' AS column_name, count(*) AS null_count FROM dim_student WHERE student_code IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'first_name' AS column_name, count(*) AS null_count FROM dim_student WHERE first_name IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'last_name' AS column_name, count(*) AS null_count FROM dim_student WHERE last_name IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'gender' AS column_name, count(*) AS null_count FROM dim_student WHERE gender IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'birth_date' AS column_name, count(*) AS null_count FROM dim_student WHERE birth_date IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'city' AS column_name, count(*) AS null_count FROM dim_student WHERE city IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'study_hours_per_week' AS column_name, count(*) AS null_count FROM dim_student WHERE study_hours_per_week IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'parent_education' AS column_name, count(*) AS null_count FROM dim_student WHERE parent_education IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'valid_from' AS column_name, count(*) AS null_count FROM dim_student WHERE valid_from IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'valid_to' AS column_name, count(*) AS null_count FROM dim_student WHERE valid_to IS NULL
UNION ALL
SELECT 'dim_student' AS table_name, 'is_current' AS column_name, count(*) AS null_count FROM dim_student WHERE is_current IS NULL
UNION ALL
SELECT 'fact_grades' AS table_name, 'grade_id' AS column_name, count(*) AS null_count FROM fact_grades WHERE grade_id IS NULL
UNION ALL
SELECT 'fact_grades' AS table_name, 'student_sk' AS column_name, count(*) AS null_count FROM fact_grades WHERE student_sk IS NULL
UNION ALL
SELECT 'fact_grades' AS table_name, 'course_sk' AS column_name, count(*) AS null_count FROM fact_grades WHERE course_sk IS NULL
UNION ALL
SELECT 'fact_grades' AS table_name, 'school_sk' AS column_name, count(*) AS null_count FROM fact_grades WHERE school_sk IS NULL
UNION ALL
SELECT 'fact_grades' AS table_name, 'exam_date_sk' AS column_name, count(*) AS null_count FROM fact_grades WHERE exam_date_sk IS NULL
UNION ALL
SELECT 'fact_grades' AS table_name, 'exam_type' AS column_name, count(*) AS null_count FROM fact_grades WHERE exam_type IS NULL
UNION ALL
SELECT 'fact_grades' AS table_name, 'grade_value' AS column_name, count(*) AS null_count FROM fact_grades WHERE grade_value IS NULL
UNION ALL
SELECT 'fact_grades' AS table_name, 'grade_letter' AS column_name, count(*) AS null_count FROM fact_grades WHERE grade_letter IS NULL
UNION ALL
SELECT 'fact_grades' AS table_name, 'is_passing' AS column_name, count(*) AS null_count FROM fact_grades WHERE is_passing IS NULL
UNION ALL
SELECT 'fact_grades' AS table_name, 'attempt_number' AS column_name, count(*) AS null_count FROM fact_grades WHERE attempt_number IS NULL
UNION ALL
SELECT 'fact_grades' AS table_name, 'loaded_at' AS column_name, count(*) AS null_count FROM fact_grades WHERE loaded_at IS NULL
) WHERE null_count > 0
