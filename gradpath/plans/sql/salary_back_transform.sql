-- Salary truth and predictions mapped back from log space; negative predictions floored at 0.
SELECT run_id, student_id, fold, exp(label_log) - 1 AS salary_true,
  exp(prediction_log) - 1 AS salary_raw,
  CASE WHEN exp(prediction_log) - 1 < 0 THEN 0.0 ELSE exp(prediction_log) - 1 END AS salary_pred
FROM (SELECT DISTINCT * FROM salary_predictions)
