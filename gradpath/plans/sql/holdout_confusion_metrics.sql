-- Confusion counts and the threshold metrics of every placement run on the holdout.
WITH c AS (
  SELECT run_id, count(*) AS rows,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn,
    count(*) FILTER (WHERE label = 0 AND prediction <> 1) AS tn
  FROM ({holdout_class_rows}) GROUP BY run_id
)
SELECT run_id, rows,
  (tp + tn) / CAST(rows AS DOUBLE) AS accuracy,
  (coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) + coalesce(tn / nullif(CAST(tn + fp AS DOUBLE), 0), 0))
    / ((CASE WHEN tp + fn > 0 THEN 1 ELSE 0 END) + (CASE WHEN tn + fp > 0 THEN 1 ELSE 0 END)) AS balanced_accuracy,
  coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) AS precision,
  coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS recall,
  coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0.0) AS f1
FROM c
