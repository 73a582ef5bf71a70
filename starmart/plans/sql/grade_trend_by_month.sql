WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month,
         strftime(d, '%B') AS month_name
  FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
)
SELECT cal.year, cal.month, cal.month_name, count(*) AS exam_count,
       CAST(CASE WHEN count(f.grade_value) > 0 THEN
        sign(sum(f.grade_value)) * ((2 * abs(CAST(sum(f.grade_value) * 100 AS HUGEINT)) + count(f.grade_value))
                                    // (2 * count(f.grade_value))) / 100.0 END AS DECIMAL(5,2)) AS avg_grade
FROM fact_grades f JOIN cal ON cal.date_sk = f.exam_date_sk
GROUP BY cal.year, cal.month, cal.month_name
ORDER BY year, month
