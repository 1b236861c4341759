-- Count and linearly interpolated quartiles of placed salaries.
SELECT count(salary_package_lpa) AS placed,
  quantile_cont(salary_package_lpa, 0.25) AS q25,
  quantile_cont(salary_package_lpa, 0.5) AS median,
  quantile_cont(salary_package_lpa, 0.75) AS q75
FROM ({current_student_records}) WHERE placement_status = 1 AND salary_package_lpa IS NOT NULL
