"""Every valid version of each student, with the time until which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradpath.functions.validation import record_valid
from gradpath.operators.snapshot import KEY, PAYLOAD_COLUMNS
from gradpath.sources.schema import STUDENT_COLUMNS


def version_periods(students: DataFrame) -> DataFrame:
    """One row per student and ``recorded_at``, with ``valid_to`` (null: still valid).

    Of the rows recorded at one time those of the greatest ``source_file`` count.
    If these differ, the time gives no row but still ends the version before it.

    The next version is looked up within a month first, and only then among the
    student's months, so that a student with very many versions is spread over
    tasks.
    """
    when = [KEY, "recorded_at"]
    row = F.struct(*PAYLOAD_COLUMNS)
    files = students.filter(record_valid()).groupBy(*when, "source_file").agg(
        F.min(row).alias("row"), F.max(row).alias("other"))
    versions = files.groupBy(*when).agg(F.max(F.struct("source_file", "row", "other")).alias("top"))
    # A version without a time comes before all others.
    versions = versions.withColumn(
        "month", F.coalesce(F.trunc("recorded_at", "month"), F.lit("0001-01-01").cast("date")))

    months = versions.groupBy(KEY, "month").agg(F.min("recorded_at").alias("first"))
    next_month = F.lead("first").over(Window.partitionBy(KEY).orderBy("month"))
    months = months.select(KEY, "month", next_month.alias("next_month"))
    in_month = F.lead("recorded_at").over(Window.partitionBy(KEY, "month").orderBy("recorded_at"))
    periods = versions.withColumn("in_month", in_month).join(months, [KEY, "month"])
    return periods.filter(F.col("top.row").eqNullSafe(F.col("top.other"))).select(
        *when, F.col("top.source_file").alias("source_file"), "top.row.*",
        F.coalesce("in_month", "next_month").alias("valid_to"),
    ).select(*STUDENT_COLUMNS, "valid_to")
