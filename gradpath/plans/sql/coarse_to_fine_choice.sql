-- Grid and trial winners side by side and the stage whose parameters go to the final fit.
SELECT coalesce(g.run_id, t.run_id) AS run_id,
  g.mean_score AS grid_best_score, g.params AS grid_best_params,
  t.mean_score AS trial_best_score, t.params AS trial_best_params,
  CASE WHEN t.run_id IS NOT NULL THEN 'trials' ELSE 'grid' END AS chosen_stage,
  CASE WHEN t.run_id IS NOT NULL THEN t.params ELSE g.params END AS chosen_params
FROM ({grid_stage_winners}) g FULL OUTER JOIN ({trial_stage_winners}) t USING (run_id)
