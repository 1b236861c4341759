"""Golden values of the evaluation metrics, including ties and degenerate groups."""

from __future__ import annotations

import math

import pytest

from gradpath.operators import metrics as M


def test_tied_scores_give_exact_auc_and_stepwise_average_precision(spark):
    rows = [(1, .9), (0, .8), (1, .8), (1, .6), (0, .5), (1, .5), (0, .3), (0, .1)]
    df = spark.createDataFrame([("r", y, s) for y, s in rows], "run_id string, label int, score double")
    out = M.curve_metrics(df, ["run_id"]).first()
    assert out["roc_auc"] == pytest.approx(0.8125)
    assert out["average_precision"] == pytest.approx(0.7708333333)
    assert out["average_precision"] != pytest.approx(0.8125)


def test_curve_metrics_are_null_without_both_classes(spark):
    df = spark.createDataFrame([("a", 1, .4), ("a", 1, .7), ("b", 0, .2), ("b", 0, .3)],
                               "run_id string, label int, score double")
    got = {r["run_id"]: r for r in M.curve_metrics(df, ["run_id"]).collect()}
    assert got["a"]["roc_auc"] is None and got["a"]["average_precision"] == pytest.approx(1.0)
    assert got["b"]["roc_auc"] is None and got["b"]["average_precision"] is None


def test_curve_metrics_match_brute_force_over_many_scores(spark):
    import random

    rnd = random.Random(7)
    rows = [("r", rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "run_id string, label int, score double")
    got = M.curve_metrics(df, ["run_id"]).first()
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got["roc_auc"] == pytest.approx(pairs / (len(pos) * len(neg)))
    ap, prev_recall = 0.0, 0.0
    for t in sorted({s for _, _, s in rows}, reverse=True):
        tp = sum(1 for _, y, s in rows if s >= t and y == 1)
        fp = sum(1 for _, y, s in rows if s >= t and y == 0)
        recall = tp / len(pos)
        ap += (recall - prev_recall) * tp / (tp + fp)
        prev_recall = recall
    assert got["average_precision"] == pytest.approx(ap)


@pytest.mark.parametrize("tp,fp,fn,tn,f1", [
    (173, 0, 0, 827, 1.0),
    (172, 0, 1, 827, 0.9971014492753624),
    (153, 139, 20, 688, 0.6580645161290323),
    (153, 140, 20, 687, 0.6566523605150214),
])
def test_confusion_matrices_give_exact_threshold_metrics(spark, tp, fp, fn, tn, f1):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    df = spark.createDataFrame([("r", y, p) for y, p in rows], "run_id string, label int, prediction int")
    got = M.classification_metrics(df, ["run_id"]).first()
    assert got["f1"] == pytest.approx(f1, abs=1e-15)
    assert got["accuracy"] == pytest.approx((tp + tn) / (tp + fp + fn + tn))
    assert got["balanced_accuracy"] == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2)


def test_undefined_ratios_are_zero_and_single_class_recall(spark):
    df = spark.createDataFrame([("r", 0, 0), ("r", 0, 0), ("r", 0, 1)],
                               "run_id string, label int, prediction int")
    got = M.classification_metrics(df, ["run_id"]).first()
    assert got["precision"] == 0.0 and got["recall"] == 0.0 and got["f1"] == 0.0
    assert got["balanced_accuracy"] == pytest.approx(2 / 3)


def test_regression_metrics_on_the_original_scale(spark):
    truth, pred = [3, 5, 10], [4, 5, 8]
    df = spark.createDataFrame([("r", math.log1p(t), math.log1p(p)) for t, p in zip(truth, pred)],
                               "run_id string, label_log double, prediction_log double")
    from pyspark.sql import functions as F

    back = df.select("run_id", F.expm1("label_log").alias("y"), F.expm1("prediction_log").alias("p"))
    got = M.regression_metrics(back, ["run_id"]).first()
    assert got["mae"] == pytest.approx(1.0)
    assert got["mse"] == pytest.approx(1.666667, abs=1e-6)
    assert got["rmse"] == pytest.approx(1.290994, abs=1e-6)
    assert got["r2"] == pytest.approx(0.807692, abs=1e-6)


def test_r2_with_constant_truth(spark):
    exact = spark.createDataFrame([("a", 2.0, 2.0), ("a", 2.0, 2.0)], "run_id string, y double, p double")
    off = spark.createDataFrame([("b", 2.0, 1.0), ("b", 2.0, 2.0)], "run_id string, y double, p double")
    assert M.regression_metrics(exact, ["run_id"]).first()["r2"] == 1.0
    assert M.regression_metrics(off, ["run_id"]).first()["r2"] == 0.0
