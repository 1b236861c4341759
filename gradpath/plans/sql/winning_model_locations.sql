-- Storage location of every training job's winning model.
SELECT b.training_job_id, b.experiment_name, b.run_id, t.artifact_uri,
  t.artifact_uri || '/model' AS model_uri
FROM ({training_job_winners}) b JOIN tracking_runs t USING (run_id)
