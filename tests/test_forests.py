"""Forests with deep trees: right splits, one model however the rows are dealt out, and saved models."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from gradpath.operators import forests


def test_the_first_split_is_the_best_of_all():
    """Labels made up at random, so every other split is worse."""
    rng = np.random.default_rng(5)
    rows = np.zeros(60, forests._row_type(3))
    rows["codes"], rows["label"] = rng.integers(0, 9, (60, 3)), rng.normal(size=60)
    rows["count"], rows["weight"] = rng.integers(1, 4, 60), rng.uniform(0.5, 2, 60)
    weight = rows["count"] * rows["weight"]

    def spread(side):
        mean = np.average(rows["label"][side], weights=weight[side])
        return (weight[side] * (rows["label"][side] - mean) ** 2).sum()

    def left_error(feature, code):
        left = rows["codes"][:, feature] <= code
        if min(rows["count"][left].sum(), rows["count"][~left].sum()) < 20:
            return np.inf
        return spread(left) + spread(~left)

    best = min(((f, c) for f in range(3) for c in range(8)), key=lambda split: left_error(*split))
    root = forests.grow(rows, 1, 20, 3, rng)[0]
    assert (root["feature"], root["code"]) == best


@pytest.mark.parametrize("part_rows", [500_000, 150])
def test_deep_forests_are_grown_in_parts_and_saved(spark, monkeypatch, part_rows):
    """600 made-up rows, each with a label of its own."""
    monkeypatch.setattr(forests, "PART_ROWS", part_rows)
    x = F.array(F.col("id") % 60, F.floor(F.col("id") / 60), F.lit(1)).cast("array<double>")
    rows = spark.range(600).select("id", array_to_vector(x).alias("features"), (F.col("id") / 600).alias("label"))
    fitted = forests.ForestRegressor(numTrees=8).fit(rows)
    assert fitted.trees.count() == 8 if part_rows > 600 else fitted.trees.count() > 8
    path = tempfile.mkdtemp(prefix="forest-") + "/model"
    PipelineModel([fitted]).write().save(path)
    values = [{r["id"]: r["prediction"] for r in model.transform(rows).collect()}
              for model in (fitted, forests.ForestRegressor(numTrees=8).fit(rows.repartition(5)), PipelineModel.load(path))]
    assert len(values[0]) == 600 and max(abs(v - i / 600) for i, v in values[0].items()) < 0.1
    assert values[2] == pytest.approx(values[0])
    if part_rows > 600:
        assert values[1] == pytest.approx(values[0])


def test_classes_get_probabilities(spark):
    rows = spark.range(200).select(array_to_vector(F.array((F.col("id") % 20).cast("double"))).alias("features"),
                                   (F.col("id") % 20 > 9).cast("double").alias("label"), F.lit(2.0).alias("weight"))
    scored = forests.ForestClassifier(numTrees=5, weightCol="weight").fit(rows).transform(rows)
    sums = scored.select("label", "prediction", vector_to_array("probability").alias("p")).where(
        "abs(p[0] + p[1] - 1) < 1e-9 and prediction = label and prediction = int(p[1] > 0.5)")
    assert sums.count() == 200
