-- The score cut-off of greatest cross-validated F1 per placement run, and its F1 on the holdout.
WITH d AS (
  SELECT DISTINCT run_id, student_id, fold, label, score FROM class_predictions
  WHERE score IS NOT NULL AND NOT isnan(score)
),
cutoffs AS (SELECT DISTINCT run_id, score AS threshold FROM d WHERE fold > 0),
per_score AS (
  SELECT run_id, score, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos
  FROM d WHERE fold > 0 GROUP BY run_id, score
),
f AS (
  SELECT c.run_id, c.threshold,
    2 * sum(s.pos) FILTER (WHERE s.score >= c.threshold)
      / CAST(sum(s.n) FILTER (WHERE s.score >= c.threshold) + sum(s.pos) AS DOUBLE) AS cv_f1
  FROM cutoffs c JOIN per_score s USING (run_id) GROUP BY c.run_id, c.threshold
),
best AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY cv_f1 DESC, threshold DESC) = 1
)
SELECT b.run_id, b.threshold, b.cv_f1,
  CASE WHEN count(d.score) > 0 THEN coalesce(
    2 * count(*) FILTER (WHERE d.label = 1 AND d.score >= b.threshold) / nullif(CAST(
      count(*) FILTER (WHERE d.score >= b.threshold) + count(*) FILTER (WHERE d.label = 1) AS DOUBLE), 0), 0) END
    AS holdout_f1,
  CASE WHEN count(d.score) > 0 THEN coalesce(
    2 * count(*) FILTER (WHERE d.label = 1 AND d.score >= 0.5) / nullif(CAST(
      count(*) FILTER (WHERE d.score >= 0.5) + count(*) FILTER (WHERE d.label = 1) AS DOUBLE), 0), 0) END
    AS holdout_f1_default
FROM best b LEFT JOIN d ON d.run_id = b.run_id AND d.fold = 0
GROUP BY b.run_id, b.threshold, b.cv_f1
