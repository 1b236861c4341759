-- Mean fold score of every tuning candidate; NULL when any fold failed (NaN).
WITH f AS (SELECT DISTINCT ON (run_id, stage, candidate, fold) * FROM cv_scores)
SELECT run_id, stage, candidate, any_value(params) AS params, count(*) AS folds,
  CASE WHEN count(*) FILTER (WHERE isnan(score)) > 0 THEN NULL ELSE avg(score) END AS mean_score,
  sum(fit_seconds) AS fit_seconds
FROM f GROUP BY run_id, stage, candidate
