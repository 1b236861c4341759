"""Compares what the models are asked about with what they were trained on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.operators.drift import numeric_distance, text_distance
from gradpath.plans.requests import conform_requests
from gradpath.plans.students import snapshot
from gradpath.sources.schema import CATEGORICAL_COLUMNS, INPUT_COLUMNS, NUMERIC_COLUMNS


def request_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each month's request values from the student snapshot, field by field.

    0 means the same distribution, 1 no overlap, null no values on one side.
    Months are those of UTC.  Requests without a submission time belong to none.
    """
    submitted = F.to_utc_timestamp("submitted_at", F.current_timezone())
    # Kept, as each of the comparisons below would else parse all payloads and clean all exports anew.
    conformed = conform_requests(spark, tables_dir).select("parsed", "submitted_at", *INPUT_COLUMNS).persist(
        StorageLevel.MEMORY_AND_DISK)
    requests = conformed.filter("parsed and submitted_at is not null").select(
        F.trunc(submitted, "month").alias("month"), *INPUT_COLUMNS)
    students = snapshot(spark, tables_dir).select(*INPUT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    distances = numeric_distance(requests, students, "month", NUMERIC_COLUMNS).unionByName(
        text_distance(requests, students, "month", CATEGORICAL_COLUMNS))
    months = requests.groupBy("month").agg(
        F.count(F.lit(1)).alias("requests"), *[F.count_if(F.col(c).isNull()).alias(c) for c in INPUT_COLUMNS])
    return months.unpivot(["month", "requests"], INPUT_COLUMNS, "field", "missing").join(
        distances, ["month", "field"], "left").select("month", "field", "requests", "missing", "distance")
