"""Upserts equal the one-shot snapshot; streams equal batch jobs and survive restarts."""

from __future__ import annotations

import os
import tempfile

from compare import assert_same_rows
from gradpath.operators.snapshot import current_records
from gradpath.operators.upsert import merge_files
from gradpath.sources.tables import read_students


def test_merging_files_in_any_order_equals_the_snapshot(spark, odd):
    raw = read_students(spark, odd)
    files = [r[0] for r in raw.select("source_file").distinct().collect()]
    expected = current_records(raw).toPandas()
    root = tempfile.mkdtemp(prefix="merge-")
    merged = merge_files(spark, raw, os.path.join(root, "a"), files)
    assert_same_rows(merged, expected)
    again = merge_files(spark, raw, os.path.join(root, "a"), files)
    assert_same_rows(again, expected)
    half = sorted(files)[: len(files) // 2]
    merge_files(spark, raw, os.path.join(root, "b"), half)
    resumed = merge_files(spark, raw, os.path.join(root, "b"), files)
    assert_same_rows(resumed, expected)


def test_late_row_does_not_undo_newer_data(spark):
    import datetime as dt

    from gradpath.sources.schema import FALLBACK_PROFILE, INPUT_COLUMNS, STUDENTS_SCHEMA

    base = [FALLBACK_PROFILE[c] for c in INPUT_COLUMNS]
    new = (1, *base, 1, 8.0, dt.datetime(2025, 3, 1), "placement_export_2025_03.csv")
    late = (1, *base, 0, 0.0, dt.datetime(2025, 1, 1), "placement_export_2025_04.csv")
    raw = spark.createDataFrame([new, late], STUDENTS_SCHEMA)
    root = tempfile.mkdtemp(prefix="merge-late-")
    out = merge_files(spark, raw, root, ["placement_export_2025_03.csv",
                                         "placement_export_2025_04.csv"]).collect()
    assert len(out) == 1 and out[0]["placement_status"] == 1


def test_a_run_writes_each_row_twice_at_most(spark):
    """Made-up exports of one student each."""
    import datetime as dt

    from gradpath.sources.schema import FALLBACK_PROFILE, INPUT_COLUMNS, STUDENTS_SCHEMA

    base = [FALLBACK_PROFILE[c] for c in INPUT_COLUMNS]
    rows = [(k, *base, 1, 8.0, dt.datetime(2025, 3, 1), f"export_{k}.csv") for k in range(6)]
    root = tempfile.mkdtemp(prefix="merge-written-")
    merged = merge_files(spark, spark.createDataFrame(rows, STUDENTS_SCHEMA), root, [row[-1] for row in rows])
    assert merged.count() == 6
    assert spark.read.parquet(os.path.join(root, "state-*")).count() <= 12
