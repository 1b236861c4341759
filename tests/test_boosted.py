"""Boosted trees: few Spark jobs, saved models, and rounds that are the beginning of longer fits."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from gradpath.operators import boosted, boosted_rounds


@pytest.fixture
def rows(spark):
    """1,200 made-up rows with a curved label; one input is the same everywhere."""
    x = F.array(F.col("id") % 40, F.floor(F.col("id") / 40), F.lit(1)).cast("array<double>")
    label = F.pow((F.col("id") % 40 - 20) / 20, 2) + F.col("id") / 1200
    return spark.range(1200).select("id", array_to_vector(x).alias("features"), label.alias("label"))


def _values(model, rows):
    return [row["prediction"] for row in model.transform(rows).orderBy("id").collect()]


def test_a_hundred_rounds_take_few_jobs(spark, rows):
    sc = spark.sparkContext
    sc.setJobGroup("boosted-fit", "counted by this test")
    try:
        model = boosted.BoostedRegressor(maxDepth=4, minInstancesPerNode=20).fit(rows)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.trees) == 100 and len(sc.statusTracker().getJobIdsForGroup("boosted-fit")) < 20
    labels = [row["label"] for row in rows.orderBy("id").collect()]
    assert np.abs(np.array(_values(model, rows)) - labels).mean() < 0.05


def test_saved_models_and_shorter_fits(spark, rows):
    fit = lambda rounds, data: boosted.BoostedRegressor(
        maxIter=rounds, subsamplingRate=0.7, featureSubsetStrategy="0.5").fit(data)
    model, short = fit(12, rows), fit(5, rows.repartition(3))
    path = tempfile.mkdtemp(prefix="boosted-") + "/model"
    PipelineModel([model]).write().save(path)
    assert _values(PipelineModel.load(path), rows) == _values(model, rows)
    error = short.transform(rows).agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]
    assert model.evaluateEachIteration(rows)[4] == pytest.approx(error)


def test_rows_in_many_tasks_give_the_same_trees(rows, monkeypatch):
    fit = lambda: boosted.BoostedRegressor(maxIter=7, subsamplingRate=0.7, featureSubsetStrategy="0.5").fit(rows)
    whole = _values(fit(), rows)
    for name, value in (("PART_ROWS", 100), ("TASK_ROWS", 300)):
        monkeypatch.setattr(boosted, name, value)
    monkeypatch.setattr(boosted_rounds, "FRESH_SCORES", 3)
    assert _values(fit(), rows) == pytest.approx(whole)


@pytest.mark.parametrize("part_rows", [500_000, 100])
def test_classes_get_probabilities_at_any_size(rows, monkeypatch, part_rows):
    monkeypatch.setattr(boosted, "PART_ROWS", part_rows)
    classes = rows.withColumn("label", (F.col("label") > 0.8).cast("double")).withColumn("weight", F.lit(2.0))
    scored = boosted.BoostedClassifier(maxIter=20, maxDepth=4, weightCol="weight").fit(classes).transform(classes)
    right = scored.select("label", "prediction", vector_to_array("probability").alias("p")).where(
        "abs(p[0] + p[1] - 1) < 1e-9 and prediction = label and prediction = int(p[1] > 0.5)")
    assert right.count() > 1150
