-- The rank-1 run of every training job from both leaderboards.
SELECT training_job_id, 'classification_experiment' AS experiment_name, run_id, Model, Feature_Set,
  CAST(NULL AS VARCHAR) AS Tuning_Method, 'f1_class_1' AS metric_name, F1_Class_1 AS metric_value
FROM ({placement_leaderboard}) WHERE rank = 1
UNION ALL
SELECT training_job_id, 'regression_experiment', run_id, Model, Feature_Set, Tuning_Method,
  'rmse', RMSE
FROM ({salary_leaderboard}) WHERE rank = 1
