"""Properties of splits and folds: exact sizes, balance, repeatability."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gradpath.operators import splits as SP


def _rows(spark, n, positives):
    return spark.createDataFrame([(i, 1 if i < positives else 0) for i in range(n)],
                                 "student_id long, placement_status int")


def test_holdout_has_exact_size_and_ignores_partitioning(spark):
    df = _rows(spark, 1003, 200)
    a = {r["student_id"]: r["split"] for r in SP.holdout_split(df, "student_id").collect()}
    b = {r["student_id"]: r["split"] for r in SP.holdout_split(df.repartition(7), "student_id").collect()}
    assert a == b
    assert sum(1 for v in a.values() if v == "test") == math.ceil(1003 / 5)
    c = {r["student_id"]: r["split"] for r in SP.holdout_split(df, "student_id", seed=7).collect()}
    assert c != a


def test_stratified_split_quotas_follow_largest_remainder(spark):
    df = _rows(spark, 1001, 173)
    split = SP.stratified_holdout_split(df, "student_id", "placement_status")
    counts = {(r[0], r[1]): r[2] for r in
              split.groupBy("placement_status", "split").count().collect()}
    k = math.ceil(1001 / 5)
    sizes = {1: 173, 0: 828}
    base = {c: (k * n) // 1001 for c, n in sizes.items()}
    order = sorted(sizes, key=lambda c: (-((k * sizes[c]) % 1001), c))
    left = k - sum(base.values())
    expected = {c: base[c] + (1 if i < left else 0) for i, c in enumerate(order)}
    assert counts[(1, "test")] == expected[1]
    assert counts[(0, "test")] == expected[0]
    assert counts[(1, "test")] + counts[(0, "test")] == k


def test_stratified_folds_balanced_per_class_and_overall(spark):
    df = _rows(spark, 803, 151)
    folds = SP.stratified_kfold(df, "student_id", "placement_status")
    per_class = folds.groupBy("placement_status", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in per_class if r["placement_status"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    overall = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert max(overall) - min(overall) <= 1
    ids = [r["student_id"] for r in folds.filter(F.col("fold") == 1).orderBy("student_id").collect()]
    assert ids != list(range(0, 5 * len(ids), 5))


def test_kfold_sizes_and_disjointness(spark):
    df = _rows(spark, 997, 0)
    folds = SP.kfold(df, "student_id")
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert sorted(sizes) == [199, 199, 199, 200, 200]
    assert folds.select("student_id").distinct().count() == 997


def test_balanced_weights_sum_to_rows(spark):
    df = _rows(spark, 100, 20)
    w = {r[0]: (r[1], r[2]) for r in SP.balanced_weights(df, "placement_status").collect()}
    assert w[1][0] == 20 and w[0][0] == 80
    assert w[1][0] * w[1][1] + w[0][0] * w[0][1] == 100
