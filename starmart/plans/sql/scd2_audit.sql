SELECT student_code, count(*) AS version_count, min(valid_from) AS first_seen,
       max(valid_to) AS last_seen, coalesce(bool_or(is_current), false) AS has_current_row
FROM dim_student
GROUP BY student_code
HAVING count(*) > 1
ORDER BY version_count DESC, student_code NULLS FIRST
