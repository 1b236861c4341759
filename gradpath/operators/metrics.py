"""Exact evaluation metrics as grouped aggregations.

Every metric takes the grouping columns as an argument, so one pass scores
many runs, models or folds.  Class 1 is the positive class.

Curve metrics (ROC AUC, average precision) need running sums in score order.
A plain window per group would put a hot group into one task, so they run in
two levels: distinct scores are pre-aggregated, grouped into ordered score
buckets whose running totals come from a small window over at most
``SCORE_BUCKETS`` rows per group, and only the scores inside one bucket are
ordered by a window partitioned on (group, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 1024


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def confusion(df: DataFrame, keys: list[str], label: str = "label",
              prediction: str = "prediction") -> DataFrame:
    """TP, FP, FN, TN and row count per group."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y == 0) & (p != 1)).alias("tn"),
    )


def accuracy_expr() -> Column:
    return _ratio(F.col("tp") + F.col("tn"), F.col("rows"))


def balanced_accuracy_expr() -> Column:
    """Mean recall over the label values present in the group."""
    r1 = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    r0 = _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    present = F.when(r1.isNotNull(), 1).otherwise(0) + F.when(r0.isNotNull(), 1).otherwise(0)
    return _ratio(F.coalesce(r1, F.lit(0.0)) + F.coalesce(r0, F.lit(0.0)), present)


def precision_expr() -> Column:
    return F.coalesce(_ratio(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))


def recall_expr() -> Column:
    return F.coalesce(_ratio(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))


def f1_expr() -> Column:
    return F.coalesce(
        _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)
    )


def classification_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall and F1 per group."""
    return confusion(df, keys).select(
        *keys,
        "rows",
        accuracy_expr().alias("accuracy"),
        balanced_accuracy_expr().alias("balanced_accuracy"),
        precision_expr().alias("precision"),
        recall_expr().alias("recall"),
        f1_expr().alias("f1"),
    )


def score_ladder(df: DataFrame, keys: list[str], label: str = "label",
                 score: str = "score") -> DataFrame:
    """Per group and distinct score: positives and negatives at, and above, it.

    Columns: keys, score, pos, neg, pos_above, neg_above (counts of rows with
    a strictly higher score).  Rows with a null score are left out.
    """
    y = F.col(label)
    scored = df.filter(F.col(score).isNotNull())
    per_score = scored.groupBy(*keys, F.col(score).alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg")
    )
    bucket = F.least(
        F.lit(SCORE_BUCKETS - 1),
        F.greatest(F.lit(0), F.floor(F.col("score") * SCORE_BUCKETS).cast("int")),
    )
    per_score = per_score.withColumn("bucket", bucket)
    per_bucket = per_score.groupBy(*keys, "bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg")
    )
    above_buckets = (Window.partitionBy(*keys).orderBy(F.col("bucket").desc())
                     .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.select(
        *keys,
        "bucket",
        F.coalesce(F.sum("b_pos").over(above_buckets), F.lit(0)).alias("bucket_pos_above"),
        F.coalesce(F.sum("b_neg").over(above_buckets), F.lit(0)).alias("bucket_neg_above"),
    )
    joined = per_score.join(per_bucket, [*keys, "bucket"], "inner")
    within = (Window.partitionBy(*keys, "bucket").orderBy(F.col("score").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    return joined.select(
        *keys,
        "score",
        "pos",
        "neg",
        (F.col("bucket_pos_above") + F.coalesce(F.sum("pos").over(within), F.lit(0)))
        .alias("pos_above"),
        (F.col("bucket_neg_above") + F.coalesce(F.sum("neg").over(within), F.lit(0)))
        .alias("neg_above"),
    )


def curve_metrics(df: DataFrame, keys: list[str], label: str = "label",
                  score: str = "score") -> DataFrame:
    """Exact ROC AUC (ties count half) and step-wise average precision per group.

    Groups without scored rows, or lacking a class, get NULL for the metric
    that is undefined.
    """
    ladder = score_ladder(df, keys, label, score)
    tp_at = F.col("pos_above") + F.col("pos")
    fp_at = F.col("neg_above") + F.col("neg")
    sums = ladder.groupBy(*keys).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("auc_num"),
        F.sum(F.col("pos") * _ratio(tp_at, tp_at + fp_at)).alias("ap_num"),
    )
    return sums.select(
        *keys,
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               _ratio(F.col("auc_num"), F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, _ratio(F.col("ap_num"), F.col("P"))).alias("average_precision"),
    )


def regression_metrics(df: DataFrame, keys: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """Rows, MAE, MSE, RMSE and R2 per group (R2 = 1 - SSE/SST, not a squared correlation)."""
    err = F.col(y) - F.col(p)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(F.col(y)) * F.count(F.lit(1))).alias("sst"),
    )
    r2 = (
        F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - F.col("sse") / F.col("sst"))
    )
    return agg.select(*keys, "rows", "mae", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def neg_rmse(df: DataFrame, keys: list[str], y: str, p: str) -> DataFrame:
    """Rows and negated RMSE per group, in the units of ``y`` and ``p``."""
    err = F.col(y) - F.col(p)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), (-F.sqrt(F.avg(err * err))).alias("neg_rmse")
    )
