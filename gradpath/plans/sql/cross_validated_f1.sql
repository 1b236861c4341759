-- Unweighted mean of the out-of-fold F1 scores of every placement run.
WITH r AS (SELECT DISTINCT * FROM class_predictions WHERE fold BETWEEN 1 AND 5),
c AS (
  SELECT run_id, fold,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn
  FROM r GROUP BY run_id, fold
)
SELECT run_id, count(*) AS folds,
  avg(coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0.0)) AS cv_f1
FROM c GROUP BY run_id
