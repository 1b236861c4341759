-- Each predicted salary beside the placed cohort's mean and median salary.
WITH c AS (
  SELECT avg(salary_package_lpa) AS mean, quantile_cont(salary_package_lpa, 0.5) AS median,
    count(salary_package_lpa) AS n
  FROM ({current_student_records}) WHERE placement_status = 1 AND salary_package_lpa IS NOT NULL
),
p AS (SELECT run_id, student_id, salary_pred FROM ({salary_back_transform}))
SELECT run_id, student_id, 'Predicted Salary' AS Category, salary_pred AS Value FROM p, c WHERE c.n > 0
UNION ALL
SELECT run_id, student_id, 'Placed Students Mean Salary', c.mean FROM p, c WHERE c.n > 0
UNION ALL
SELECT run_id, student_id, 'Placed Students Median Salary', c.median FROM p, c WHERE c.n > 0
