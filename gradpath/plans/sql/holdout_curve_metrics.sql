-- Exact ROC AUC (ties count half) and step-wise average precision per run on the holdout.
WITH r AS (SELECT * FROM ({holdout_class_rows})),
runs AS (SELECT DISTINCT run_id FROM r),
s AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM r WHERE score IS NOT NULL GROUP BY run_id, score
),
l AS (
  SELECT *,
    coalesce(sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_above,
    coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_above
  FROM s
),
agg AS (
  SELECT run_id, sum(pos) AS P, sum(neg) AS N,
    sum(neg * (pos_above + pos / 2.0)) AS auc_num,
    sum(pos * (pos_above + pos) / CAST(pos_above + pos + neg_above + neg AS DOUBLE)) AS ap_num
  FROM l GROUP BY run_id
)
SELECT runs.run_id,
  CASE WHEN P > 0 AND N > 0 THEN auc_num / CAST(P * N AS DOUBLE) END AS roc_auc,
  CASE WHEN P > 0 THEN ap_num / CAST(P AS DOUBLE) END AS average_precision
FROM runs LEFT JOIN agg USING (run_id)
