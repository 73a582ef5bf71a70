SELECT 'dim_school' AS table_name, 'school_type' AS column_name, CAST(school_sk AS BIGINT) AS row_id, school_type AS value
FROM dim_school WHERE school_type IS NOT NULL AND school_type NOT IN ('public', 'private')
UNION ALL
SELECT 'dim_student', 'gender', student_sk, gender
FROM dim_student WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')
UNION ALL
SELECT 'fact_grades', 'exam_type', grade_id, exam_type
FROM fact_grades WHERE exam_type IS NOT NULL AND exam_type NOT IN ('quiz', 'midterm', 'final')
