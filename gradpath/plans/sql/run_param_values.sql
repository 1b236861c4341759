-- Model name, feature set and tuning method logged by every run.
SELECT run_id,
  max(value) FILTER (WHERE key = 'model_name') AS model_name,
  max(value) FILTER (WHERE key = 'feature_set') AS feature_set,
  max(value) FILTER (WHERE key = 'tuning_method') AS tuning_method
FROM run_params GROUP BY run_id
