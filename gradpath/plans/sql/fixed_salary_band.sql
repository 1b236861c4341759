-- Low / Medium / High band of every predicted salary.
SELECT run_id, student_id, salary_pred,
  CASE WHEN salary_pred < 5 THEN 'Low' WHEN salary_pred < 9 THEN 'Medium' ELSE 'High' END AS band
FROM ({salary_back_transform})
