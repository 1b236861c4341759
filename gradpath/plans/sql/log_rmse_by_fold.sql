-- Negated log-space RMSE per run and fold, with the run's mean over folds 1-5.
WITH f AS (
  SELECT run_id, fold, count(*) AS rows,
    -sqrt(avg((label_log - prediction_log) * (label_log - prediction_log))) AS neg_rmse_log
  FROM (SELECT DISTINCT * FROM salary_predictions) GROUP BY run_id, fold
)
SELECT f.run_id, f.fold, f.rows, f.neg_rmse_log, cv.cv_mean
FROM f LEFT JOIN (SELECT run_id, avg(neg_rmse_log) AS cv_mean FROM f WHERE fold BETWEEN 1 AND 5
                  GROUP BY run_id) cv USING (run_id)
