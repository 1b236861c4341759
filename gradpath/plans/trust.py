"""How far the models in service can be trusted: the inputs they rely on, and their salary errors."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.operators.metrics import curve_metrics
from gradpath.operators.splits import SEED, hash_rank
from gradpath.operators.training import predict_placement, predict_salary_log
from gradpath.plans.models import salary_rows
from gradpath.plans.scoring import default_model_paths, scored_requests_with
from gradpath.plans.splits import placement_split_of
from gradpath.plans.students import snapshot
from gradpath.plans.winners import PLACEMENT, current_winner
from gradpath.sources.model_store import load_model
from gradpath.sources.schema import INPUT_COLUMNS, LABEL

COVERED_TENTHS = 9  # of ten held-out students have their salary inside the range
BINS = 1000  # per unit of log error


def input_importance(model: PipelineModel, test: DataFrame, seed: int = SEED) -> DataFrame:
    """ROC AUC of ``model`` on ``test``, and without each input: its values exchanged among the students.

    One random permutation, fixed by the seed and the student ids, serves all
    inputs.  The AUC columns are null when the rows lack a class.
    """
    spark = test.sparkSession
    rows = test.select("student_id", LABEL, *INPUT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    givers = hash_rank(rows, "student_id", [], "giver", seed).select("rank", F.struct(*INPUT_COLUMNS).alias("other"))
    pairs = hash_rank(rows, "student_id", [], "taker", seed).join(givers, "rank")

    def with_exchanged(field: str) -> F.Column:
        values = (F.col("other")[name].alias(name) if name == field else F.col(name) for name in INPUT_COLUMNS)
        return F.struct(F.lit(field).alias("field"), *values)

    versions = pairs.select(F.col(LABEL).alias("label"), F.inline(F.array(*map(with_exchanged, ["", *INPUT_COLUMNS]))))
    scored = predict_placement(model, versions, ["field", "label"])
    found = {row.field: row.roc_auc for row in curve_metrics(scored, ["field"], score="probability_placed").collect()}
    count = rows.count()
    rows.unpersist()
    whole = found.get("")
    drop = lambda field: None if whole is None else whole - found[field]
    return spark.createDataFrame(
        [(field, count, whole, found.get(field), drop(field)) for field in INPUT_COLUMNS],
        "field string, rows bigint, auc double, shuffled_auc double, auc_drop double")


def placement_input_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which inputs the placement model in service relies on, measured on the held-out students."""
    model = load_model(current_winner(spark, tables_dir, PLACEMENT))
    return input_importance(model, placement_split_of(snapshot(spark, tables_dir)).where("split = 'test'"))


def covering_error(errors: DataFrame, tenths: int = COVERED_TENTHS) -> float | None:
    """The smallest ``error`` that at least ``tenths`` of ten rows don't exceed; None without rows.

    Errors are counted in narrow bins, and only the bin that holds the wanted
    one is sorted.  They are differences of log salaries, so the bins are few.
    """
    binned = errors.where("error is not null").withColumn("bin", F.floor(F.col("error") * BINS))
    counts = sorted(binned.groupBy("bin").count().collect())
    rank = -(-tenths * sum(row["count"] for row in counts) // 10)
    for row in counts:
        if rank <= row["count"]:
            return binned.where(F.col("bin") == row["bin"]).orderBy("error").offset(rank - 1).first()["error"]
        rank -= row["count"]
    return None


def salary_ranges_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A salary range for every scorable request, as wide as held the true salary of nine in ten held-out students."""
    classifier, regressor = map(load_model, default_model_paths(spark, tables_dir))
    test = salary_rows(spark, tables_dir).where("split = 'test'")
    predicted = predict_salary_log(regressor, test, ["label_log"])
    width = F.lit(covering_error(predicted.select(F.abs(F.col("prediction_log") - F.col("label_log")).alias("error")))).cast("double")
    scored, _ = scored_requests_with(spark, tables_dir, classifier, regressor)
    output = F.log1p("salary_raw")
    low, high = F.greatest(F.exp(output - width) - 1, F.lit(0.0)), F.greatest(F.exp(output + width) - 1, F.lit(0.0))
    return scored.select(
        "request_id", "salary_lpa", F.when(width.isNotNull(), F.least(low, "salary_lpa")).alias("salary_low"),
        F.when(width.isNotNull(), F.greatest(high, "salary_lpa")).alias("salary_high"))
