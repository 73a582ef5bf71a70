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
