-- Placement runs ranked by holdout F1 on the stored labels and on the students' current ones.
WITH p AS (SELECT DISTINCT * FROM class_predictions WHERE fold = 0),
c AS (
  SELECT p.*, coalesce(s.placement_status, p.label) AS current
  FROM p LEFT JOIN ({current_student_records}) s USING (student_id)
),
f AS (
  SELECT run_id, count(*) AS rows, count(*) FILTER (current <> label) AS relabelled,
    coalesce(2.0 * count(*) FILTER (label = 1 AND prediction = 1)
      / nullif(count(*) FILTER (label = 1) + count(*) FILTER (prediction = 1), 0), 0) AS f1_stored,
    coalesce(2.0 * count(*) FILTER (current = 1 AND prediction = 1)
      / nullif(count(*) FILTER (current = 1) + count(*) FILTER (prediction = 1), 0), 0) AS f1_current
  FROM c GROUP BY run_id
),
j AS (SELECT * FROM f JOIN (SELECT DISTINCT run_id, training_job_id, start_time FROM tracking_runs) USING (run_id))
SELECT training_job_id, run_id, rows, relabelled, f1_stored, f1_current,
  CAST(row_number() OVER (PARTITION BY training_job_id ORDER BY f1_stored DESC, start_time, run_id) AS INT) AS rank_stored,
  CAST(row_number() OVER (PARTITION BY training_job_id ORDER BY f1_current DESC, start_time, run_id) AS INT) AS rank_current
FROM j
