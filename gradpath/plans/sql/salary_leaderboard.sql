-- Finished salary model runs ranked per training job by holdout RMSE (nulls last),
-- ties by earlier start time, then smaller run_id.
WITH m AS (SELECT * FROM ({latest_run_metrics})),
p AS (SELECT DISTINCT run_id, key, value FROM run_params),
runs AS (
  SELECT t.training_job_id, t.run_id, t.start_time,
    (SELECT max(value) FROM p WHERE p.run_id = t.run_id AND p.key = 'model_name') AS Model,
    (SELECT max(value) FROM p WHERE p.run_id = t.run_id AND p.key = 'feature_set') AS Feature_Set,
    (SELECT max(value) FROM p WHERE p.run_id = t.run_id AND p.key = 'tuning_method') AS Tuning_Method,
    (SELECT max(value) FROM p WHERE p.run_id = t.run_id AND p.key = 'best_params') AS Best_Params,
    (SELECT max(value) FROM m WHERE m.run_id = t.run_id AND m.key = 'mae') AS MAE,
    (SELECT max(value) FROM m WHERE m.run_id = t.run_id AND m.key = 'mse') AS MSE,
    (SELECT max(value) FROM m WHERE m.run_id = t.run_id AND m.key = 'rmse') AS RMSE,
    (SELECT max(value) FROM m WHERE m.run_id = t.run_id AND m.key = 'best_cv_score_neg_rmse')
      AS Best_CV_Score_Neg_RMSE
  FROM tracking_runs t
  WHERE t.experiment_name = 'regression_experiment' AND t.status = 'FINISHED'
    AND NOT suffix(t.run_name, '_summary')
)
SELECT training_job_id,
  CAST(row_number() OVER (PARTITION BY training_job_id
       ORDER BY RMSE ASC NULLS LAST, start_time ASC, run_id ASC) AS INTEGER) AS rank,
  run_id, Model, Feature_Set, Tuning_Method,
  concat_ws(' | ', Model, Feature_Set, Tuning_Method) AS Experiment_Name,
  MAE, MSE, RMSE, Best_Params, Best_CV_Score_Neg_RMSE
FROM runs
