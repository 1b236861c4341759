"""Current record per key from append-only exports, with conflict detection.

The newest valid version of each student wins: a later ``recorded_at`` (NULL
is oldest), then a greater ``source_file``.  Two different valid rows that
tie on that order make a conflict and the student is left out.

The plan is three hash aggregations and no window: exact duplicates collapse
first (map-side combine), versions then collapse per (student, recorded_at,
source_file), and finally the newest version is picked per student with a
``max`` over a struct.  A student holding a third of all rows therefore never
lands whole in one task, because every step pre-aggregates before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradpath.functions.validation import record_valid, record_violations
from gradpath.sources.schema import STUDENT_COLUMNS

KEY = "student_id"
VERSION_COLUMNS = ["recorded_at", "source_file"]
PAYLOAD_COLUMNS = [c for c in STUDENT_COLUMNS if c not in [KEY, *VERSION_COLUMNS]]


def distinct_with_copies(students: DataFrame) -> DataFrame:
    """Collapse identical rows, counting how many input rows each stands for."""
    return students.groupBy(*STUDENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def version_order(df: DataFrame):
    """Sort key of a version: known times above unknown, then time, then file."""
    return F.struct(
        F.col("recorded_at").isNotNull().alias("has_time"),
        F.col("recorded_at").alias("recorded_at"),
        F.col("source_file").alias("source_file"),
    )


def latest_versions(valid: DataFrame) -> DataFrame:
    """Per student, the newest version and the number of distinct rows in it.

    ``valid`` holds distinct valid rows.  The result has one row per student
    with ``rows_at_top`` (>1 means conflict) and the winning row's columns.
    """
    per_version = valid.groupBy(KEY, *VERSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows_at_version"),
        F.max(F.struct(*PAYLOAD_COLUMNS)).alias("row"),
    )
    top = per_version.groupBy(KEY).agg(
        F.max(
            F.struct(
                version_order(per_version).alias("order"),
                F.col("rows_at_version"),
                F.col("row"),
            )
        ).alias("top")
    )
    return top.select(
        KEY,
        F.col("top.rows_at_version").alias("rows_at_top"),
        F.col("top.order.recorded_at").alias("recorded_at"),
        F.col("top.order.source_file").alias("source_file"),
        *[F.col(f"top.row.{c}").alias(c) for c in PAYLOAD_COLUMNS],
    )


def current_records(students: DataFrame) -> DataFrame:
    """One clean, current row per student, in the student table's columns."""
    distinct = distinct_with_copies(students)
    valid = distinct.filter(record_valid()).drop("copies")
    latest = latest_versions(valid)
    return latest.filter(F.col("rows_at_top") == 1).select(*STUDENT_COLUMNS)


def quarantined_records(students: DataFrame) -> DataFrame:
    """Distinct rows that break a rule, and the tied rows of conflicting students.

    ``reasons`` names the failed rules in ascending order ('conflict' for a
    valid row that ties with another); ``copies`` counts identical input rows.
    """
    distinct = distinct_with_copies(students).withColumn("reasons", record_violations())
    invalid = distinct.filter(F.size("reasons") > 0)

    valid = distinct.filter(F.size("reasons") == 0)
    latest = latest_versions(valid.drop("copies", "reasons"))
    conflicts = latest.filter(F.col("rows_at_top") > 1).select(
        KEY,
        F.col("recorded_at").alias("c_recorded_at"),
        F.col("source_file").alias("c_source_file"),
    )
    # One row per conflicting student: a sort-merge join whose small side is
    # keyed, so a hot student only adds rows to the probe side.
    tied = valid.join(conflicts, KEY, "inner").filter(
        F.col("recorded_at").eqNullSafe(F.col("c_recorded_at"))
        & (F.col("source_file") == F.col("c_source_file"))
    )
    tied = tied.withColumn("reasons", F.array(F.lit("conflict")))
    cols = [KEY, "source_file", "recorded_at", "reasons", "copies"]
    return invalid.select(*cols).unionByName(tied.select(*cols))
