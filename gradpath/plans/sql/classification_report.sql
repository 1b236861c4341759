-- Model, feature set and the seven holdout metrics of every placement run.
SELECT m.run_id, p.model_name AS Model, p.feature_set AS Feature_Set,
  m.accuracy AS Accuracy, m.balanced_accuracy AS Balanced_Accuracy,
  m.precision AS Precision_Class_1, m.recall AS Recall_Class_1, m.f1 AS F1_Class_1,
  c.roc_auc AS ROC_AUC, c.average_precision AS PR_AUC
FROM ({holdout_confusion_metrics}) m
LEFT JOIN ({holdout_curve_metrics}) c USING (run_id)
LEFT JOIN ({run_param_values}) p USING (run_id)
