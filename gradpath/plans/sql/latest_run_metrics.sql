-- Latest non-NaN value of each metric key of each run.
SELECT run_id, key, arg_max(value, (logged_at, step, value)) AS value
FROM run_metrics WHERE NOT isnan(value) GROUP BY run_id, key
