"""Builds the student snapshot straight from a folder of CSV exports."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.functions.validation import record_violations
from gradpath.operators.snapshot import current_records, quarantined_records
from gradpath.plans.students import write_student_tables
from gradpath.sources.csv_exports import read_student_exports
from gradpath.sources.schema import STUDENT_COLUMNS, STUDENTS_SCHEMA
from gradpath.sources.storage import work_path


def unreadable_records(exports: DataFrame) -> DataFrame:
    """Quarantine rows of exports with unreadable fields: these and all broken rules are the reasons."""
    key = ["student_id", "source_file", "recorded_at", "raw", "reasons"]
    reasons = F.sort_array(F.array_union(record_violations(), F.col("unreadable")))
    unreadable = exports.where(F.size("unreadable") > 0).withColumn("reasons", reasons).select(*key)
    return unreadable.groupBy(*key).agg(F.count("*").alias("copies")).drop("raw")


def ingest_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, current record per student from the CSV files in ``folder``.

    The snapshot is written as a table, beside a quarantine table with the rows
    that break a rule, have an unreadable field or conflict.  The order of
    files, rows and columns doesn't matter.
    """
    out_dir = work_path(spark, "csv-ingest", hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:16])
    # The text is parsed once; everything after reads typed columns.
    parsed = read_student_exports(spark, folder)
    parsed.write.mode("overwrite").parquet(os.path.join(out_dir, "parsed"))
    exports = spark.read.schema(parsed.schema).parquet(os.path.join(out_dir, "parsed"))
    readable = exports.where(F.size("unreadable") == 0).select(*STUDENT_COLUMNS)
    path, _ = write_student_tables(
        current_records(readable), quarantined_records(readable).unionByName(unreadable_records(exports)), out_dir)
    return spark.read.schema(STUDENTS_SCHEMA).parquet(path)
