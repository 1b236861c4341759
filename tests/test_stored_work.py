"""Stored work outlives a session, and published files read back as they were."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pytest

from gradpath.operators.metrics import curve_metrics
from gradpath.operators.models import _depth, _leaf_depth
from gradpath.operators.splits import stratified_quotas
from gradpath.operators.upsert import MergeLog, merge_files
from gradpath.sources.schema import FALLBACK_PROFILE, INPUT_COLUMNS, STUDENTS_SCHEMA

PRINT_PATH = """
from pyspark.sql import SparkSession
from gradpath.sources.storage import work_path
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
print("path:", work_path(spark, "models"))
"""


def test_two_sessions_share_the_configured_folder():
    shared = tempfile.mkdtemp(prefix="shared-")
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
           "PYSPARK_SUBMIT_ARGS": f"--conf spark.checkpoint.dir={shared} pyspark-shell"}
    found = [subprocess.run([sys.executable, "-c", PRINT_PATH], env=env, capture_output=True, text=True,
                            timeout=120, check=True).stdout for _ in range(2)]
    assert found[0] == found[1] and f"path: {shared}/" in found[0]


def test_changed_rows_of_a_merged_file_are_merged_again(spark):
    def export(cgpa: float):
        profile = {**FALLBACK_PROFILE, "cgpa": cgpa}
        row = (1, *[profile[c] for c in INPUT_COLUMNS], 1, 8.0, dt.datetime(2025, 3, 1), "march.csv")
        return spark.createDataFrame([row], STUDENTS_SCHEMA)

    root = tempfile.mkdtemp(prefix="merge-changed-")
    for cgpa in (7.0, 7.0, 6.0):
        assert [r["cgpa"] for r in merge_files(spark, export(cgpa), root, ["march.csv"]).collect()] == [cgpa]
    assert len(MergeLog(spark, root).entries()) == 2


def test_trees_never_exceed_their_leaf_limit():
    assert [_leaf_depth(None, leaves) for leaves in (2, 31, 32, 33)] == [1, 4, 5, 5]
    with pytest.raises(ValueError):
        _depth(31)


def test_quotas_and_curves_of_ten_billion_rows(spark):
    """Class counts (made up) whose product is beyond 64 bits."""
    counts = spark.createDataFrame([(0, 10_000_000_000), (1, 5_000_000_001)], "label int, n_c long")

    class Counted:
        """Stands for a table with these class counts."""

        def groupBy(self, *_):
            return self

        def agg(self, *_):
            return counts

    quotas = {r["label"]: r["quota"] for r in stratified_quotas(Counted(), "label").collect()}
    assert quotas == {0: 2_000_000_001, 1: 1_000_000_000}  # exact shares end in .53 and .47
    few = spark.createDataFrame([("r", 1, 0.9), ("r", 0, 0.2)], "run_id string, label int, score double")
    assert curve_metrics(few, ["run_id"]).first()["roc_auc"] == 1.0
