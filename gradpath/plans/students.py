"""Jobs over the student exports: snapshot, quarantine, upserts and cohorts.

Every function taking ``(spark, tables_dir)`` reads the tables under
``tables_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradpath.functions.features import (
    SALARY_ENGINEERED,
    add_training_features,
    serving_feature_exprs,
    training_feature_exprs,
)
from gradpath.functions.labels import decode_label
from gradpath.operators.history import version_periods
from gradpath.operators.snapshot import current_records, quarantined_records
from gradpath.operators.upsert import merge_files
from gradpath.sources.schema import (
    CATEGORICAL_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    SALARY,
    STUDENT_COLUMNS,
    STUDENTS_SCHEMA,
)
from gradpath.sources.storage import work_path
from gradpath.sources.tables import read_students, table_path


def _input_tag(tables_dir: str) -> str:
    return hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:16]


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current clean record per student, computed from the raw exports."""
    return current_records(read_students(spark, tables_dir))


def write_student_tables(snap: DataFrame, quarantine: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write a snapshot and its quarantine as Parquet tables under ``out_dir``.

    The snapshot is hash-partitioned and sorted by student_id so later joins
    and lookups on the key read co-located, ordered files.  Both writes
    overwrite, so a rerun over the same exports leaves the tables unchanged.
    """
    snap_path = os.path.join(out_dir, "students_snapshot")
    quarantine_path = os.path.join(out_dir, "students_quarantine")
    (snap.repartition(F.col("student_id"))
     .sortWithinPartitions("student_id").write.mode("overwrite").parquet(snap_path))
    (quarantine.repartition(F.col("student_id"))
     .sortWithinPartitions("student_id", "source_file").write.mode("overwrite")
     .parquet(quarantine_path))
    return snap_path, quarantine_path


def write_snapshot(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the snapshot of the raw exports and its quarantine under ``out_dir``."""
    raw = read_students(spark, tables_dir)
    return write_student_tables(current_records(raw), quarantined_records(raw), out_dir)


def ingest_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, current record per student, written as a table beside its quarantine."""
    out_dir = work_path(spark, "ingest", _input_tag(tables_dir))
    snap_path, _ = write_snapshot(spark, tables_dir, out_dir)
    return spark.read.schema(STUDENTS_SCHEMA).parquet(snap_path)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("copies", T.LongType()),
    ]
)


def quarantine_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that fail validation or conflict, with the failed rules and copy counts."""
    out_dir = work_path(spark, "ingest", _input_tag(tables_dir))
    _, quarantine_path = write_snapshot(spark, tables_dir, out_dir)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


def merge_student_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert each monthly export, in file-name order, into a stored snapshot.

    Re-running skips committed files, so the job resumes after a stop and a
    second run over the same exports changes nothing.
    """
    raw = read_students(spark, tables_dir)
    # One name per export file: a short list, bounded by the number of exports.
    files = [r[0] for r in raw.select("source_file").distinct().collect()]
    root = work_path(spark, "merge", _input_tag(tables_dir))
    return merge_files(spark, raw, root, files)


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid version of each student with the time it held, written as a table.

    Training data as of a past date are the versions recorded up to then whose
    ``valid_to`` is later or null.
    """
    path = os.path.join(work_path(spark, "history", _input_tag(tables_dir)), "student_versions")
    periods = version_periods(read_students(spark, tables_dir))
    periods.write.mode("overwrite").parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


def column_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric, categorical or other kind of every column that the student files declare."""
    schema = spark.read.parquet(table_path(tables_dir, "students")).schema
    rows = []
    for pos, field in enumerate(schema.fields, start=1):
        dtype = field.dataType
        if isinstance(dtype, (T.IntegralType, T.FractionalType)):
            kind = "numeric"
        elif isinstance(dtype, (T.StringType, T.BooleanType)):
            kind = "categorical"
        else:
            kind = "other"
        rows.append((pos, field.name, kind))
    return spark.createDataFrame(rows, "position int, column_name string, kind string")


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label and row count of every placement code in the raw exports."""
    raw = read_students(spark, tables_dir)
    counts = raw.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.col(LABEL).alias("placement_status"),
        decode_label(F.col(LABEL)).alias("placement_label"),
        F.col("rows"),
    )


ENGINEERED_OUTPUT = [
    "improvement_degree",
    "improvement_cgpa",
    "avg_skill",
    "skill_score_total",
    "avg_academic",
    "weighted_score",
    "total_experience",
    "academic_skill",
    "skill_experience",
    "employability_score",
]


def engineered_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten engineered training features of every snapshot student."""
    feats = add_training_features(snapshot(spark, tables_dir))
    return feats.select(
        "student_id",
        *[F.col(c).cast("bigint" if c == "total_experience" else "double").alias(c)
          for c in ENGINEERED_OUTPUT],
    )


def select_feature_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The salary model's selected_fe_features set and target, in model order."""
    feats = add_training_features(snapshot(spark, tables_dir))
    return feats.select(
        "student_id",
        *NUMERIC_COLUMNS,
        *[F.col(c).cast("double").alias(c) for c in SALARY_ENGINEERED],
        *CATEGORICAL_COLUMNS,
        SALARY,
    )


def positive_salary_cohort_of(snap: DataFrame) -> DataFrame:
    return snap.filter(F.col(SALARY) > 0).select(
        "student_id", LABEL, SALARY, F.log1p(F.col(SALARY)).alias("label_log")
    )


def positive_salary_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot students with a salary above zero, with the log-space target."""
    return positive_salary_cohort_of(snapshot(spark, tables_dir))


def placed_cohort_of(snap: DataFrame) -> DataFrame:
    return snap.filter(F.col(LABEL) == 1).select("student_id", SALARY)


def placed_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placed snapshot students with their stored salary."""
    return placed_cohort_of(snapshot(spark, tables_dir))


SKEW_FEATURES = ["academic_skill", "improvement_cgpa", "skill_experience"]


def training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far three serving formulas drift from the training formulas per student.

    One pass: the three absolute differences are computed per row and reduced
    by a single global aggregate, then unpivoted to one row per feature.
    """
    snap = snapshot(spark, tables_dir)
    train = training_feature_exprs()
    serve = serving_feature_exprs()
    diffs = snap.select(
        *[F.abs(train[c].cast("double") - serve[c].cast("double")).alias(c)
          for c in SKEW_FEATURES]
    )
    aggs = [F.count(F.lit(1)).alias("students")]
    for c in SKEW_FEATURES:
        aggs += [
            F.count_if(F.col(c) > 1e-9).alias(f"{c}__differing"),
            F.avg(c).alias(f"{c}__mean"),
            F.max(c).alias(f"{c}__max"),
        ]
    agg = diffs.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"{c}__differing").alias("differing"),
                F.col(f"{c}__mean").alias("mean_abs_diff"),
                F.col(f"{c}__max").alias("max_abs_diff"),
            )
            for c in SKEW_FEATURES
        ])
    )
    out = agg.select(F.col("students"), stacked.alias("s"))
    return out.select(
        F.col("s.feature").alias("feature"),
        F.col("students").cast("bigint").alias("students"),
        F.col("s.differing").cast("bigint").alias("differing"),
        F.col("s.mean_abs_diff").alias("mean_abs_diff"),
        F.col("s.max_abs_diff").alias("max_abs_diff"),
    )


__all__ = [
    "snapshot",
    "ingest_students",
    "quarantine_students",
    "merge_student_updates",
    "column_kinds",
    "decode_labels",
    "engineered_features",
    "select_feature_set",
    "positive_salary_cohort",
    "placed_cohort",
    "training_serving_skew",
    "STUDENT_COLUMNS",
]
