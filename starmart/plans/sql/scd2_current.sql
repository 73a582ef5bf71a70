SELECT * FROM dim_student WHERE is_current
