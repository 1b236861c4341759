"""Laws of the learned jobs: probabilities, repeatability, reloads, batch = stream."""

from __future__ import annotations

import os
import tempfile
import threading

import pytest

from compare import assert_same_rows
from gradpath.operators.models import placement_learner, salary_learner
from gradpath.plans import models
from gradpath.plans.models import salary_rows


def test_unknown_model_names_are_errors():
    with pytest.raises(ValueError):
        placement_learner("svm", {}, 10)
    with pytest.raises(ValueError):
        salary_learner("svm", {})


def test_holdout_logistic_report_is_a_valid_row(spark, sf001):
    row = models.holdout_logistic_report(spark, sf001).first()
    for c in models.REPORT_COLUMNS:
        assert 0.0 <= row[c] <= 1.0
    assert row["ROC_AUC"] >= 0.85


def test_logistic_regression_is_repeatable_and_thresholded(spark, sf0001):
    a = models.logistic_regression_placement(spark, sf0001)
    rows = a.collect()
    assert all(0.0 <= r["probability_placed"] <= 1.0 for r in rows)
    assert all(r["prediction"] == (1 if r["probability_placed"] > 0.5 else 0) for r in rows)
    assert_same_rows(models.logistic_regression_placement(spark, sf0001), a.toPandas())


def test_learners_are_fitted_side_by_side(spark, monkeypatch):
    """Made-up predictions; each job waits until all six have begun."""
    begun = threading.Barrier(6, timeout=20)

    def replace(name, rows, schema):
        def job(spark, tables_dir):
            begun.wait()
            return spark.createDataFrame(rows, schema)
        job.__name__ = name
        monkeypatch.setattr(models, name, job)

    for name in ("logistic_regression_placement", "random_forest_placement", "boosted_trees_placement"):
        replace(name, [(1, 1, 1, 0.9), (2, 0, 0, 0.1)], "student_id long, label int, prediction int, probability_placed double")
    for name in ("random_forest_salary", "boosted_salary_depthwise", "boosted_salary_leafwise"):
        replace(name, [(1, 1.0, 1.1), (2, 2.0, 1.9)], "student_id long, label_log double, prediction_log double")
    monkeypatch.setattr(models, "salary_rows", lambda *_: spark.createDataFrame([("train", 1.5)], "split string, label_log double"))
    rows = models.learned_model_laws(spark, "").collect()
    assert len(rows) == 6 and all(row.holds and row.rows == 2 for row in rows)
