-- Model, feature set, tuning method and four holdout metrics of every salary run.
SELECT m.run_id, p.model_name AS Model, p.feature_set AS Feature_Set, p.tuning_method AS Tuning_Method,
  m.mae AS MAE, m.mse AS MSE, m.rmse AS RMSE, m.r2 AS R2
FROM ({holdout_salary_metrics}) m LEFT JOIN ({run_param_values}) p USING (run_id)
