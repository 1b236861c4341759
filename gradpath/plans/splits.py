"""Split and fold jobs over the student snapshot and the salary cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.operators import splits as SP
from gradpath.plans.students import positive_salary_cohort_of, snapshot
from gradpath.sources.schema import LABEL

SALARY_FEATURE_SETS = ["original_features", "selected_fe_features"]


def placement_split_of(snap: DataFrame) -> DataFrame:
    return SP.stratified_holdout_split(snap, "student_id", LABEL)


def salary_split_of(snap: DataFrame) -> DataFrame:
    return SP.holdout_split(positive_salary_cohort_of(snap), "student_id")


def stratified_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 split of the snapshot keeping the share of placed students."""
    split = placement_split_of(snapshot(spark, tables_dir).select("student_id", LABEL))
    return split.select("student_id", LABEL, "split")


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 split of the positive-salary cohort, without strata."""
    return salary_split_of(snapshot(spark, tables_dir)).select("student_id", "split")


def stratified_kfold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five class-balanced folds over the training rows of the placement split."""
    split = placement_split_of(snapshot(spark, tables_dir).select("student_id", LABEL))
    train = split.filter(F.col("split") == "train").select("student_id", LABEL)
    return SP.stratified_kfold(train, "student_id", LABEL).select("student_id", LABEL, "fold")


def kfold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five near-equal folds over the training rows of the salary split."""
    split = salary_split_of(snapshot(spark, tables_dir))
    train = split.filter(F.col("split") == "train").select("student_id")
    return SP.kfold(train, "student_id").select("student_id", "fold")


def align_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One salary split shared by both feature sets, two rows per student."""
    split = salary_split_of(snapshot(spark, tables_dir))
    sets = F.explode(F.array(*[F.lit(s) for s in SALARY_FEATURE_SETS]))
    return split.select("student_id", sets.alias("feature_set"), "split", "label_log")


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced row weight of every placement class present in the snapshot."""
    return SP.balanced_weights(snapshot(spark, tables_dir), LABEL).select(
        F.col(LABEL).alias("placement_status"), "rows", "weight"
    )
