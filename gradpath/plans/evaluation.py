"""Evaluation jobs over the prediction tables written by training runs.

Fold 0 is the holdout; folds 1-5 are cross-validation folds.  Repeated
(run_id, student_id) rows are identical copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.functions.labels import floor_at_zero, from_log
from gradpath.operators import metrics as M
from gradpath.sources.tables import read_table

RUN = ["run_id"]


def class_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "class_predictions").distinct()


def salary_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "salary_predictions").distinct()


def holdout_class_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_predictions(spark, tables_dir).filter(F.col("fold") == 0)


def _class_metric(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return M.classification_metrics(holdout_class_rows(spark, tables_dir), RUN).select(
        "run_id", name
    )


def accuracy_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows and accuracy of every placement run."""
    return M.classification_metrics(holdout_class_rows(spark, tables_dir), RUN).select(
        "run_id", F.col("rows").cast("bigint").alias("rows"), "accuracy"
    )


def balanced_accuracy_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per-class holdout recall of every placement run."""
    return _class_metric(spark, tables_dir, "balanced_accuracy")


def precision_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout precision of the placed class per run (0.0 without positive predictions)."""
    return _class_metric(spark, tables_dir, "precision")


def recall_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout recall of the placed class per run (0.0 without positive labels)."""
    return _class_metric(spark, tables_dir, "recall")


def f1_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout F1 of the placed class per run; ranks the placement leaderboard."""
    return _class_metric(spark, tables_dir, "f1")


def _curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = holdout_class_rows(spark, tables_dir)
    runs = rows.select("run_id").distinct()
    return runs.join(M.curve_metrics(rows, RUN), "run_id", "left")


def roc_auc_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact holdout ROC AUC per run, ties counting one half."""
    return _curves(spark, tables_dir).select("run_id", "roc_auc")


def average_precision_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-wise holdout average precision per run (reported as PR AUC)."""
    return _curves(spark, tables_dir).select("run_id", "average_precision")


def run_param_values(spark: SparkSession, tables_dir: str, keys: list[str]) -> DataFrame:
    """One row per run with the text values of the given parameter keys."""
    params = read_table(spark, tables_dir, "run_params").filter(F.col("key").isin(*keys))
    return params.groupBy("run_id").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in keys]
    )


def classification_report_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model, feature set and all seven holdout metrics of every placement run."""
    rows = holdout_class_rows(spark, tables_dir)
    base = M.classification_metrics(rows, RUN)
    curves = M.curve_metrics(rows, RUN)
    params = run_param_values(spark, tables_dir, ["model_name", "feature_set"])
    joined = base.join(curves, "run_id", "left").join(params, "run_id", "left")
    return joined.select(
        "run_id",
        F.col("model_name").alias("Model"),
        F.col("feature_set").alias("Feature_Set"),
        F.col("accuracy").alias("Accuracy"),
        F.col("balanced_accuracy").alias("Balanced_Accuracy"),
        F.col("precision").alias("Precision_Class_1"),
        F.col("recall").alias("Recall_Class_1"),
        F.col("f1").alias("F1_Class_1"),
        F.col("roc_auc").alias("ROC_AUC"),
        F.col("average_precision").alias("PR_AUC"),
    )


def cv_f1_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean of the out-of-fold F1 scores of every placement run."""
    rows = class_predictions(spark, tables_dir).filter(F.col("fold").between(1, 5))
    per_fold = M.classification_metrics(rows, ["run_id", "fold"])
    return per_fold.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("folds"), F.avg("f1").alias("cv_f1")
    )


def back_transformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary predictions on the original scale, negative predictions floored."""
    rows = salary_predictions(spark, tables_dir)
    raw = from_log(F.col("prediction_log"))
    return rows.select(
        "run_id",
        "student_id",
        "fold",
        from_log(F.col("label_log")).alias("salary_true"),
        raw.alias("salary_raw"),
        floor_at_zero(raw).alias("salary_pred"),
    )


def salary_back_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-space salary truth and predictions mapped back to lakh per annum."""
    return back_transformed(spark, tables_dir)


def _holdout_salary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = salary_predictions(spark, tables_dir).filter(F.col("fold") == 0).select(
        "run_id", from_log(F.col("label_log")).alias("y"), from_log(F.col("prediction_log")).alias("p")
    )
    return M.regression_metrics(rows, RUN)


def mae_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows and mean absolute salary error per run."""
    return _holdout_salary_metrics(spark, tables_dir).select(
        "run_id", F.col("rows").cast("bigint").alias("rows"), "mae"
    )


def mse_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout mean squared salary error per run."""
    return _holdout_salary_metrics(spark, tables_dir).select("run_id", "mse")


def rmse_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout root mean squared salary error per run; ranks the salary leaderboard."""
    return _holdout_salary_metrics(spark, tables_dir).select("run_id", "rmse")


def r2_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout coefficient of determination per run; may be negative."""
    return _holdout_salary_metrics(spark, tables_dir).select("run_id", "r2")


def regression_report_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model, feature set, tuning method and four holdout metrics of every salary run."""
    metrics = _holdout_salary_metrics(spark, tables_dir)
    params = run_param_values(spark, tables_dir, ["model_name", "feature_set", "tuning_method"])
    joined = metrics.join(params, "run_id", "left")
    return joined.select(
        "run_id",
        F.col("model_name").alias("Model"),
        F.col("feature_set").alias("Feature_Set"),
        F.col("tuning_method").alias("Tuning_Method"),
        F.col("mae").alias("MAE"),
        F.col("mse").alias("MSE"),
        F.col("rmse").alias("RMSE"),
        F.col("r2").alias("R2"),
    )


def neg_rmse_log_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negated log-space RMSE per run and fold, with the run's mean over folds 1-5."""
    rows = salary_predictions(spark, tables_dir)
    per_fold = M.neg_rmse(rows, ["run_id", "fold"], "label_log", "prediction_log")
    cv = per_fold.filter(F.col("fold").between(1, 5)).groupBy("run_id").agg(
        F.avg("neg_rmse").alias("cv_mean")
    )
    return per_fold.join(cv, "run_id", "left").select(
        "run_id",
        "fold",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("neg_rmse").alias("neg_rmse_log"),
        "cv_mean",
    )


def salary_holdout_metrics(model, test: DataFrame) -> dict:
    """MAE, MSE, RMSE and R2 on the original scale (both sides mapped back by expm1)."""
    preds = model.transform(test).select(
        F.lit(0).alias("g"), from_log(F.col("label_log")).alias("y"),
        from_log(F.col("prediction")).alias("p"),
    )
    row = M.regression_metrics(preds, ["g"]).first()
    return {"MAE": row["mae"], "MSE": row["mse"], "RMSE": row["rmse"], "R2": row["r2"]}


def _f1_at(cutoff) -> F.Column:
    """F1 of class 1 when it is predicted for scores of at least ``cutoff``; null without rows."""
    chosen, placed = F.col("score") >= cutoff, F.col("label") == 1
    hits, relevant = F.count_if(chosen & placed), F.count_if(chosen) + F.count_if(placed)
    return F.when(F.count("score") > 0, F.coalesce(F.try_divide(2.0 * hits, relevant), F.lit(0.0)))


def best_threshold_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score cut-off with the greatest cross-validated F1 of every run, and its F1 on the holdout.

    The holdout plays no part in the choice.  Of equally good cut-offs the
    greatest is taken.  Runs without scores outside the holdout are left out.
    """
    scored = class_predictions(spark, tables_dir).where("score is not null and not isnan(score)")
    ladder = M.score_ladder(scored.where("fold > 0"), RUN)
    placed = ladder.groupBy(*RUN).agg(F.sum("pos").alias("placed"))
    hits = F.col("pos_above") + F.col("pos")
    chosen = hits + F.col("neg_above") + F.col("neg")
    best = ladder.join(placed, RUN).groupBy(*RUN).agg(F.max(F.struct(
        (2.0 * hits / (chosen + F.col("placed"))).alias("f1"), F.col("score").alias("threshold"))).alias("best"))
    best = best.select("run_id", "best.threshold", F.col("best.f1").alias("cv_f1"))
    holdout = scored.where("fold = 0").join(best, RUN).groupBy(*RUN).agg(
        _f1_at(F.col("threshold")).alias("holdout_f1"), _f1_at(F.lit(0.5)).alias("holdout_f1_default"))
    return best.join(holdout, RUN, "left")
