-- Finished placement model runs ranked per training job by holdout F1 (nulls last),
-- ties by earlier start time, then smaller run_id.
WITH m AS (SELECT * FROM ({latest_run_metrics})),
p AS (SELECT DISTINCT run_id, key, value FROM run_params),
runs AS (
  SELECT t.training_job_id, t.run_id, t.start_time,
    (SELECT max(value) FROM p WHERE p.run_id = t.run_id AND p.key = 'model_name') AS Model,
    (SELECT max(value) FROM p WHERE p.run_id = t.run_id AND p.key = 'feature_set') AS Feature_Set,
    (SELECT max(value) FROM m WHERE m.run_id = t.run_id AND m.key = 'accuracy') AS Accuracy,
    (SELECT max(value) FROM m WHERE m.run_id = t.run_id AND m.key = 'precision_class_1') AS Precision_Class_1,
    (SELECT max(value) FROM m WHERE m.run_id = t.run_id AND m.key = 'recall_class_1') AS Recall_Class_1,
    (SELECT max(value) FROM m WHERE m.run_id = t.run_id AND m.key = 'f1_class_1') AS F1_Class_1,
    (SELECT max(value) FROM m WHERE m.run_id = t.run_id AND m.key = 'roc_auc') AS ROC_AUC,
    (SELECT max(value) FROM m WHERE m.run_id = t.run_id AND m.key = 'grid_best_f1') AS Grid_Best_F1,
    (SELECT max(value) FROM m WHERE m.run_id = t.run_id AND m.key = 'optuna_best_f1') AS Optuna_Best_F1
  FROM tracking_runs t
  WHERE t.experiment_name = 'classification_experiment' AND t.status = 'FINISHED'
    AND NOT suffix(t.run_name, '_summary')
)
SELECT training_job_id,
  CAST(row_number() OVER (PARTITION BY training_job_id
       ORDER BY F1_Class_1 DESC NULLS LAST, start_time ASC, run_id ASC) AS INTEGER) AS rank,
  run_id, Model, Feature_Set, Accuracy, Precision_Class_1, Recall_Class_1, F1_Class_1, ROC_AUC,
  Grid_Best_F1, Optuna_Best_F1
FROM runs
