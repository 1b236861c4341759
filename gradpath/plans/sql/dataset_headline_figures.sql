-- Record count, placement rate and mean salaries of the snapshot.
WITH s AS (SELECT * FROM ({current_student_records}))
SELECT count(*) AS students,
  avg(CAST(placement_status AS DOUBLE)) * 100 AS placement_rate,
  avg(salary_package_lpa) AS mean_salary_all,
  CASE WHEN count(*) = 0 THEN NULL
       WHEN count(*) FILTER (WHERE placement_status = 1) = 0 THEN 0.0
       ELSE avg(salary_package_lpa) FILTER (WHERE placement_status = 1) END AS mean_salary_placed
FROM s
