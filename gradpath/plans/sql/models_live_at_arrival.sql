-- The placement and the salary model that were live when each request first arrived.
WITH live AS (
  SELECT b.experiment_name, b.training_job_id, b.run_id, b.model_uri, max(t.end_time) AS live_from
  FROM ({winning_model_locations}) b JOIN tracking_runs t
    ON t.training_job_id = b.training_job_id AND t.experiment_name = b.experiment_name
  WHERE t.status = 'FINISHED' AND NOT suffix(t.run_name, '_summary') AND t.end_time IS NOT NULL
  GROUP BY b.experiment_name, b.training_job_id, b.run_id, b.model_uri
),
one AS (
  SELECT * FROM live
  QUALIFY row_number() OVER (PARTITION BY experiment_name, live_from ORDER BY training_job_id DESC) = 1
),
placement AS (SELECT * FROM one WHERE experiment_name = 'classification_experiment'),
salary AS (SELECT * FROM one WHERE experiment_name = 'regression_experiment'),
r AS (SELECT request_id, min(received_at) AS received_at FROM score_requests GROUP BY request_id)
SELECT r.request_id, r.received_at, p.run_id AS placement_run_id, p.model_uri AS placement_model_uri,
  s.run_id AS salary_run_id, s.model_uri AS salary_model_uri
FROM r
ASOF LEFT JOIN placement p ON r.received_at >= p.live_from
ASOF LEFT JOIN salary s ON r.received_at >= s.live_from
