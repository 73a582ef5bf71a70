SELECT check_name, table_name, violations, violations = 0 AS passed FROM (
SELECT 'not_null' AS check_name, 'dim_school' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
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
) c WHERE table_name = 'dim_school'
UNION ALL
SELECT 'not_null' AS check_name, 'dim_course' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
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
) c WHERE table_name = 'dim_course'
UNION ALL
SELECT 'not_null' AS check_name, 'dim_student' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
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
) c WHERE table_name = 'dim_student'
UNION ALL
SELECT 'not_null' AS check_name, 'fact_grades' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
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
) c WHERE table_name = 'fact_grades'
UNION ALL
SELECT 'domain' AS check_name, 'dim_school' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
SELECT 'dim_school' AS table_name, 'school_type' AS column_name, CAST(school_sk AS BIGINT) AS row_id, school_type AS value
FROM dim_school WHERE school_type IS NOT NULL AND school_type NOT IN ('public', 'private')
UNION ALL
SELECT 'dim_student', 'gender', student_sk, gender
FROM dim_student WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')
UNION ALL
SELECT 'fact_grades', 'exam_type', grade_id, exam_type
FROM fact_grades WHERE exam_type IS NOT NULL AND exam_type NOT IN ('quiz', 'midterm', 'final')
) c WHERE table_name = 'dim_school'
UNION ALL
SELECT 'domain' AS check_name, 'dim_student' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
SELECT 'dim_school' AS table_name, 'school_type' AS column_name, CAST(school_sk AS BIGINT) AS row_id, school_type AS value
FROM dim_school WHERE school_type IS NOT NULL AND school_type NOT IN ('public', 'private')
UNION ALL
SELECT 'dim_student', 'gender', student_sk, gender
FROM dim_student WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')
UNION ALL
SELECT 'fact_grades', 'exam_type', grade_id, exam_type
FROM fact_grades WHERE exam_type IS NOT NULL AND exam_type NOT IN ('quiz', 'midterm', 'final')
) c WHERE table_name = 'dim_student'
UNION ALL
SELECT 'domain' AS check_name, 'fact_grades' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
SELECT 'dim_school' AS table_name, 'school_type' AS column_name, CAST(school_sk AS BIGINT) AS row_id, school_type AS value
FROM dim_school WHERE school_type IS NOT NULL AND school_type NOT IN ('public', 'private')
UNION ALL
SELECT 'dim_student', 'gender', student_sk, gender
FROM dim_student WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')
UNION ALL
SELECT 'fact_grades', 'exam_type', grade_id, exam_type
FROM fact_grades WHERE exam_type IS NOT NULL AND exam_type NOT IN ('quiz', 'midterm', 'final')
) c WHERE table_name = 'fact_grades'
UNION ALL
SELECT 'range' AS check_name, 'fact_grades' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
SELECT 'grade_value' AS column_name, grade_id AS row_id, CAST(grade_value AS VARCHAR) AS value
FROM fact_grades WHERE grade_value < 0 OR grade_value > 20
UNION ALL
SELECT 'attempt_number', grade_id, CAST(attempt_number AS VARCHAR)
FROM fact_grades WHERE attempt_number < 1
) c
UNION ALL
SELECT 'foreign_keys' AS check_name, 'fact_grades' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month,
         strftime(d, '%B') AS month_name
  FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
)
SELECT 'student_sk' AS column_name, grade_id AS row_id, CAST(student_sk AS BIGINT) AS value FROM fact_grades
WHERE student_sk IS NULL OR student_sk NOT IN (SELECT student_sk FROM dim_student WHERE student_sk IS NOT NULL)
UNION ALL
SELECT 'course_sk', grade_id, course_sk FROM fact_grades
WHERE course_sk IS NULL OR course_sk NOT IN (SELECT course_sk FROM dim_course WHERE course_sk IS NOT NULL)
UNION ALL
SELECT 'school_sk', grade_id, school_sk FROM fact_grades
WHERE school_sk IS NULL OR school_sk NOT IN (SELECT school_sk FROM dim_school WHERE school_sk IS NOT NULL)
UNION ALL
SELECT 'exam_date_sk', grade_id, exam_date_sk FROM fact_grades
WHERE exam_date_sk IS NULL OR exam_date_sk NOT IN (SELECT date_sk FROM cal)
) c
UNION ALL
SELECT 'unique' AS check_name, 'dim_school' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
SELECT 'dim_school' AS table_name, 'school_sk' AS column_name, CAST(school_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_school WHERE school_sk IS NOT NULL GROUP BY school_sk HAVING count(*) > 1
UNION ALL
SELECT 'dim_school' AS table_name, 'school_code' AS column_name, CAST(school_code AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_school WHERE school_code IS NOT NULL GROUP BY school_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_course' AS table_name, 'course_sk' AS column_name, CAST(course_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_course WHERE course_sk IS NOT NULL GROUP BY course_sk HAVING count(*) > 1
UNION ALL
SELECT 'dim_course' AS table_name, 'course_code' AS column_name, CAST(course_code AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_course WHERE course_code IS NOT NULL GROUP BY course_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_student' AS table_name, 'student_sk' AS column_name, CAST(student_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_student WHERE student_sk IS NOT NULL GROUP BY student_sk HAVING count(*) > 1
UNION ALL
SELECT 'fact_grades' AS table_name, 'grade_id' AS column_name, CAST(grade_id AS VARCHAR) AS value, count(*) AS occurrences
FROM fact_grades WHERE grade_id IS NOT NULL GROUP BY grade_id HAVING count(*) > 1
) c WHERE table_name = 'dim_school'
UNION ALL
SELECT 'unique' AS check_name, 'dim_course' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
SELECT 'dim_school' AS table_name, 'school_sk' AS column_name, CAST(school_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_school WHERE school_sk IS NOT NULL GROUP BY school_sk HAVING count(*) > 1
UNION ALL
SELECT 'dim_school' AS table_name, 'school_code' AS column_name, CAST(school_code AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_school WHERE school_code IS NOT NULL GROUP BY school_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_course' AS table_name, 'course_sk' AS column_name, CAST(course_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_course WHERE course_sk IS NOT NULL GROUP BY course_sk HAVING count(*) > 1
UNION ALL
SELECT 'dim_course' AS table_name, 'course_code' AS column_name, CAST(course_code AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_course WHERE course_code IS NOT NULL GROUP BY course_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_student' AS table_name, 'student_sk' AS column_name, CAST(student_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_student WHERE student_sk IS NOT NULL GROUP BY student_sk HAVING count(*) > 1
UNION ALL
SELECT 'fact_grades' AS table_name, 'grade_id' AS column_name, CAST(grade_id AS VARCHAR) AS value, count(*) AS occurrences
FROM fact_grades WHERE grade_id IS NOT NULL GROUP BY grade_id HAVING count(*) > 1
) c WHERE table_name = 'dim_course'
UNION ALL
SELECT 'unique' AS check_name, 'dim_student' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
SELECT 'dim_school' AS table_name, 'school_sk' AS column_name, CAST(school_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_school WHERE school_sk IS NOT NULL GROUP BY school_sk HAVING count(*) > 1
UNION ALL
SELECT 'dim_school' AS table_name, 'school_code' AS column_name, CAST(school_code AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_school WHERE school_code IS NOT NULL GROUP BY school_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_course' AS table_name, 'course_sk' AS column_name, CAST(course_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_course WHERE course_sk IS NOT NULL GROUP BY course_sk HAVING count(*) > 1
UNION ALL
SELECT 'dim_course' AS table_name, 'course_code' AS column_name, CAST(course_code AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_course WHERE course_code IS NOT NULL GROUP BY course_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_student' AS table_name, 'student_sk' AS column_name, CAST(student_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_student WHERE student_sk IS NOT NULL GROUP BY student_sk HAVING count(*) > 1
UNION ALL
SELECT 'fact_grades' AS table_name, 'grade_id' AS column_name, CAST(grade_id AS VARCHAR) AS value, count(*) AS occurrences
FROM fact_grades WHERE grade_id IS NOT NULL GROUP BY grade_id HAVING count(*) > 1
) c WHERE table_name = 'dim_student'
UNION ALL
SELECT 'unique' AS check_name, 'fact_grades' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
SELECT 'dim_school' AS table_name, 'school_sk' AS column_name, CAST(school_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_school WHERE school_sk IS NOT NULL GROUP BY school_sk HAVING count(*) > 1
UNION ALL
SELECT 'dim_school' AS table_name, 'school_code' AS column_name, CAST(school_code AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_school WHERE school_code IS NOT NULL GROUP BY school_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_course' AS table_name, 'course_sk' AS column_name, CAST(course_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_course WHERE course_sk IS NOT NULL GROUP BY course_sk HAVING count(*) > 1
UNION ALL
SELECT 'dim_course' AS table_name, 'course_code' AS column_name, CAST(course_code AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_course WHERE course_code IS NOT NULL GROUP BY course_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_student' AS table_name, 'student_sk' AS column_name, CAST(student_sk AS VARCHAR) AS value, count(*) AS occurrences
FROM dim_student WHERE student_sk IS NOT NULL GROUP BY student_sk HAVING count(*) > 1
UNION ALL
SELECT 'fact_grades' AS table_name, 'grade_id' AS column_name, CAST(grade_id AS VARCHAR) AS value, count(*) AS occurrences
FROM fact_grades WHERE grade_id IS NOT NULL GROUP BY grade_id HAVING count(*) > 1
) c WHERE table_name = 'fact_grades'
UNION ALL
SELECT 'no_overlap' AS check_name, 'dim_student' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
SELECT student_sk, student_code, 'inverted' AS problem FROM dim_student WHERE valid_to < valid_from
UNION ALL
SELECT DISTINCT a.student_sk, a.student_code, 'overlap'
FROM dim_student a JOIN dim_student b
  ON a.student_code = b.student_code AND a.student_sk <> b.student_sk
 AND a.valid_from < a.valid_to AND b.valid_from < b.valid_to
 AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to
) c
UNION ALL
SELECT 'one_current' AS check_name, 'dim_student' AS table_name, CAST(count(*) AS BIGINT) AS violations
FROM (
SELECT student_code, count(*) FILTER (WHERE is_current) AS n_current
FROM dim_student GROUP BY student_code HAVING count(*) FILTER (WHERE is_current) <> 1
) c
) g
