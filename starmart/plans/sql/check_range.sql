SELECT 'grade_value' AS column_name, grade_id AS row_id, CAST(grade_value AS VARCHAR) AS value
FROM fact_grades WHERE grade_value < 0 OR grade_value > 20
UNION ALL
SELECT 'attempt_number', grade_id, CAST(attempt_number AS VARCHAR)
FROM fact_grades WHERE attempt_number < 1
