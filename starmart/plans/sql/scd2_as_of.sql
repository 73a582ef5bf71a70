SELECT * FROM dim_student WHERE valid_from <= DATE '2022-03-15' AND DATE '2022-03-15' < valid_to
