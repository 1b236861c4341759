-- MAE, MSE, RMSE and R2 of every salary run on the holdout, on the original scale.
WITH r AS (
  SELECT run_id, exp(label_log) - 1 AS y, exp(prediction_log) - 1 AS p
  FROM (SELECT DISTINCT * FROM salary_predictions) WHERE fold = 0
),
m AS (SELECT run_id, avg(y) AS my FROM r GROUP BY run_id)
SELECT run_id, count(*) AS rows, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
  sqrt(avg((y - p) * (y - p))) AS rmse,
  CASE WHEN sum((y - my) * (y - my)) = 0
       THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((y - p) * (y - p)) / sum((y - my) * (y - my)) END AS r2
FROM r JOIN m USING (run_id) GROUP BY run_id
