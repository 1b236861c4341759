"""Profiles on degenerate inputs: constant columns, a single value, no rows."""

from __future__ import annotations

from gradpath.operators.profile import (
    correlation_matrix,
    default_profile,
    kpis,
    salary_histogram,
    salary_quartiles,
)
from gradpath.plans.students import placed_cohort_of
from gradpath.sources.schema import FALLBACK_PROFILE, INPUT_COLUMNS, STUDENTS_SCHEMA


def test_constant_and_sparse_columns_give_null_correlations(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (2.0, 2.0, 1.0), (3.0, 2.0, None)],
                               "a double, b double, c double")
    got = {(r[0], r[1]): r[2] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "a")] == 1.0
    assert got[("a", "b")] is None and got[("b", "b")] is None and got[("a", "c")] is None


def test_empty_snapshot_profiles(spark):
    empty = spark.createDataFrame([], STUDENTS_SCHEMA)
    k = kpis(empty).first()
    assert k["students"] == 0 and k["placement_rate"] is None and k["mean_salary_placed"] is None
    prof = default_profile(empty).first()
    assert [prof[c] for c in INPUT_COLUMNS] == [FALLBACK_PROFILE[c] for c in INPUT_COLUMNS]
    placed = placed_cohort_of(empty)
    assert salary_histogram(placed).count() == 0
    q = salary_quartiles(placed).first()
    assert q["placed"] == 0 and q["q25"] is None


def test_single_salary_value_gives_one_bin(spark):
    rows = spark.createDataFrame([(1, 7.0), (1, 7.0)], "placement_status int, salary_package_lpa double")
    bins = salary_histogram(rows).collect()
    assert len(bins) == 1 and bins[0]["lower"] == bins[0]["upper"] == 7.0 and bins[0]["rows"] == 2
