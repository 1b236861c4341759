"""Failed, shared and adapted fits in a hyper-parameter search."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from gradpath.operators import training, tuning
from gradpath.operators.models import LearnerSpec, placement_learner, salary_learner
from gradpath.plans.students import snapshot


def _fit(params, fold):
    if params["depth"] > fold:
        raise ValueError("too deep")
    return params["depth"]


def test_a_failed_candidate_is_logged_and_cannot_win(caplog):
    with caplog.at_level(logging.WARNING):
        results = tuning.evaluate_candidates([{"depth": 9}, {"depth": 1}, {"depth": 2}], [2, 3], _fit, 2)
    assert [r.mean for r in results] == [None, 1, 2]
    assert tuning.best_of(results).index == 2
    assert "too deep" in caplog.text


def test_a_search_without_any_score_fails():
    with pytest.raises(RuntimeError, match="All 2 candidates failed"):
        tuning.evaluate_candidates([{"depth": 9}, {"depth": 3}], [2, 3], _fit, 2)


def test_equal_learners_are_fitted_once(spark):
    """Splits of five rows need three in a leaf, whatever smaller leaf is asked for."""
    def key(params):
        return tuning.fit_key(salary_learner("random_forest", params).estimator)

    fits = []

    def fit(params, fold):
        fits.append((params["min_samples_leaf"], fold))
        return params["min_samples_leaf"]

    grid = tuning.grid_points({"min_samples_split": [5], "min_samples_leaf": [1, 2, 4]})
    results = tuning.evaluate_candidates(grid, [1, 2], fit, 2, same_fit=key)
    assert [r.mean for r in results] == [1, 1, 4] and sorted(fits) == [(1, 1), (1, 2), (4, 1), (4, 2)]


def test_changed_parameters_are_reported(spark):
    ignored = salary_learner("lightgbm", {"num_leaves": 31}).ignored
    assert ignored == {"num_leaves": "31 (trees of depth 4 at most)"}
    assert set(salary_learner("random_forest", {"min_samples_split": 5}).ignored) == {"min_samples_split"}
    assert placement_learner("random_forest", {}, n_rows=1).ignored == {}


@pytest.mark.parametrize("task", ["placement", "salary"])
def test_small_training_sets_are_one_partition(spark, sf0001, monkeypatch, task):
    """Every task of every boosting round reports to the driver."""
    seen = []

    class Counting:
        def fit(self, vectors):
            seen.append(vectors.rdd.getNumPartitions())

    monkeypatch.setattr(training, f"{task}_learner", lambda *args, **named: LearnerSpec(Counting()))
    rows = training.placement_frame(snapshot(spark, sf0001)).withColumn("label_log", F.lit(1.0)).repartition(16)
    getattr(training, f"fit_{task}")(rows, "lightgbm", "original_features")
    assert seen == [1]
