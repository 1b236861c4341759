"""A grid of logistic regressions fitted together scores like single fits, in few Spark jobs."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from gradpath.operators import logistic_search, tuning
from gradpath.operators.models import placement_learner


def test_candidates_fitted_together_score_like_single_fits(spark):
    """400 made-up rows whose label follows two of three inputs, with noise."""
    x = [F.sin(F.col("id") * k) for k in (1.3, 2.7, 5.1)]
    label = (x[0] + 0.5 * x[1] + F.sin(F.col("id") * 7.7) > 0.4).cast("double")
    rows = spark.range(400).select("id", array_to_vector(F.array(*x)).alias("features"), label.alias("label")).withColumn(
        "weight", F.when(F.col("label") == 1, 1.5).otherwise(0.75)).cache()
    folds = [tuning.Fold(rows.where(f"id % 2 != {f}"), rows.where(f"id % 2 = {f}"), 200) for f in range(2)]
    grid = tuning.grid_points({"penalty": ["l1", "l2"], "C": [0.05, 1], "class_weight": [None, "balanced"],
                               "max_iter": [1000], "tol": [1e-9]})
    spark.sparkContext.setJobGroup("grid", "counted by this test")
    try:
        results = logistic_search.cross_validate(grid, folds)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("grid")) < 40
    for result in results[::3]:
        alone = [tuning.fold_score(placement_learner("logistic_regression", result.params, 200).estimator, fold, tuning.f1_of)
                 for fold in folds]
        assert result.fold_scores == pytest.approx(alone, abs=0.01) and min(alone) > 0
