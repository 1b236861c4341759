-- One salary split applied to both feature sets.
SELECT student_id, fs.feature_set, split, label_log
FROM ({salary_holdout_membership}),
  (VALUES ('original_features'), ('selected_fe_features')) fs(feature_set)
