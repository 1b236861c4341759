"""Gradient-boosted trees that don't wait for the driver at every level.

A Spark job for each level of each round makes some 500 for a model of 100
trees, and on few rows nearly all of that time is waiting.  Up to ``PART_ROWS``
training rows, as many as one task gets of a forest's tree, one task grows all
rounds one after another; many fits of a search then run side by side.  Larger training sets stay spread over the cluster
(:mod:`gradpath.operators.boosted_rounds`).

A round fits a tree to the gradients of the loss, weighted by its second
derivatives, so the mean in a leaf is a Newton step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasProbabilityCol, HasStepSize
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradpath.operators.boosted_rounds import Settings, blocks_of, boost, boost_spread
from gradpath.operators.forests import NODE, PART_ROWS, _ForestParams, _row_type, bin_bounds, coded, values_of

TASK_ROWS = 50_000  # that are worth a task of their own

class _BoostedParams(_ForestParams, HasMaxIter, HasStepSize):
    subsamplingRate = Param(Params._dummy(), "subsamplingRate", "share of the rows drawn for each round",
                            typeConverter=TypeConverters.toFloat)


class BoostedModel(Model, _BoostedParams, MLReadable, MLWritable):
    """Predicts the starting value plus each tree's value times the learning rate."""

    def __init__(self, start: float = 0.0, trees: list[np.ndarray] | None = None,
                 bounds: list[list[float]] | None = None):
        super().__init__()
        self.start, self.trees, self.bounds = start, trees, bounds

    def _score(self) -> F.Column:
        start, trees, bounds, rate = self.start, self.trees, self.bounds, self.getStepSize()

        @F.pandas_udf("double")
        def score(features: pd.Series) -> pd.Series:
            codes, total = coded(features, bounds), np.full(len(features), start)
            for tree in trees:
                total += rate * values_of(tree, codes)
            return pd.Series(total)

        return score(vector_to_array(self.getFeaturesCol()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self._score())

    def evaluateEachIteration(self, dataset: DataFrame, loss: str = "squared") -> list[float]:
        """Mean squared error on ``dataset`` after each round."""
        if loss != "squared":
            raise ValueError(f"Unsupported loss: {loss!r}")
        start, trees, bounds, rate = self.start, self.trees, self.bounds, self.getStepSize()

        def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                codes, left = coded(batch["x"], bounds), batch["label"].to_numpy() - start
                sums = np.zeros(len(trees))
                for number, tree in enumerate(trees):
                    left = left - rate * values_of(tree, codes)
                    sums[number] = left @ left
                yield pd.DataFrame({"round": np.arange(len(trees)), "error": sums, "rows": len(batch)})

        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"),
                              F.col(self.getLabelCol()).cast("double").alias("label"))
        means = rows.mapInPandas(errors, "round int, error double, rows long").groupBy("round").agg(
            (F.sum("error") / F.sum("rows")).alias("mean"))
        return [row["mean"] for row in means.orderBy("round").collect()]

    def write(self) -> MLWriter:
        return _BoostedWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BoostedReader(cls)


class BoostedClassificationModel(BoostedModel, HasProbabilityCol):
    """Gives the probabilities of classes 0 and 1."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        chance = F.col("__chance")
        return dataset.withColumn("__chance", 1 / (1 + F.exp(-self._score()))).withColumns({
            self.getProbabilityCol(): array_to_vector(F.array(1 - chance, chance)),
            self.getPredictionCol(): (chance > 0.5).cast("double")}).drop("__chance")


class _BoostedWriter(MLWriter):
    def __init__(self, model: BoostedModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        trees = [{name: tree[name].tolist() for name in NODE.names} for tree in self.model.trees]
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={
            "start": self.model.start, "bounds": self.model.bounds, "trees": trees})


class _BoostedReader(MLReader):
    def __init__(self, kind: type[BoostedModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> BoostedModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trees = []
        for saved in metadata["trees"]:
            trees.append(np.zeros(len(saved["left"]), NODE))
            for name, values in saved.items():
                trees[-1][name] = values
        model = self.kind(metadata["start"], trees, metadata["bounds"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class BoostedRegressor(Estimator, _BoostedParams):
    """Boosted trees with squared loss."""

    model_type, classes = BoostedModel, False

    @keyword_only
    def __init__(self, *, maxIter=100, stepSize=0.1, maxDepth=5, minInstancesPerNode=1, featureSubsetStrategy="all",
                 subsamplingRate=1.0, maxBins=64, seed=42, featuresCol="features", labelCol="label", weightCol=None):
        super().__init__()
        self._setDefault(maxIter=100, stepSize=0.1, maxDepth=5, minInstancesPerNode=1, featureSubsetStrategy="all",
                         subsamplingRate=1.0, maxBins=64, seed=42)
        self._set(**{name: value for name, value in self._input_kwargs.items() if value is not None})

    def _fit(self, dataset: DataFrame) -> Model:
        values, label = vector_to_array(self.getFeaturesCol()), F.col(self.getLabelCol()).cast("double")
        weight = F.col(self.getWeightCol()).cast("double") if self.isDefined(self.weightCol) else F.lit(1.0)
        count, features, mean = dataset.agg(
            F.count(F.lit(1)), F.max(F.size(values)), F.sum(label * weight) / F.sum(weight)).first()
        if not count:
            raise ValueError("Boosted trees need at least one training row")
        bounds, kind = bin_bounds(dataset.select(values.alias("x")), features, self.getOrDefault(self.maxBins)), _row_type(features)
        given = Settings(
            rounds=self.getMaxIter(), rate=self.getStepSize(), depth=self.getOrDefault(self.maxDepth),
            leaf_rows=self.getOrDefault(self.minInstancesPerNode), choices=self._choices(features),
            share=self.getOrDefault(self.subsamplingRate), seed=self.getSeed(), classes=self.classes,
            start=float(np.log(max(mean, 1e-9) / max(1 - mean, 1e-9))) if self.classes else mean)

        bins = max(map(len, bounds)) + 1

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                packed = np.zeros(len(batch), kind)
                for name in ("key", "label", "weight"):
                    packed[name] = batch[name]
                packed["codes"], packed["count"] = coded(batch["x"], bounds), 1
                yield pd.DataFrame({"rows": [packed.tobytes()]})

        def plant(parts: pd.DataFrame) -> pd.DataFrame:
            trees = boost(list(blocks_of(parts["rows"], kind, given.start)), bins, features, given)
            return pd.DataFrame({"number": range(len(trees)), "nodes": [tree.tobytes() for tree in trees]})

        rows = dataset.select(F.xxhash64(values, label).alias("key"), label.alias("label"), weight.alias("weight"), values.alias("x"))
        if count > PART_ROWS:
            # Not more than run at once, as each level waits for all of them.
            tasks = min(math.ceil(count / TASK_ROWS), dataset.sparkSession.sparkContext.defaultParallelism)
            packed = rows.repartition(tasks, "key", "label").mapInPandas(pack, "rows binary").rdd
            blocks = packed.mapPartitions(lambda parts: blocks_of((part["rows"] for part in parts), kind, given.start))
            trees = boost_spread(blocks, bins, features, given)
        else:
            grown = rows.mapInPandas(pack, "rows binary").groupBy().applyInPandas(
                plant, "number int, nodes binary").collect()  # a model has some thousand nodes
            trees = [np.frombuffer(row["nodes"], NODE) for row in sorted(grown, key=lambda row: row["number"])]
        return self._copyValues(self.model_type(given.start, trees, bounds))


class BoostedClassifier(BoostedRegressor):
    """Boosted trees with logistic loss for a label of 0 and 1."""

    model_type, classes = BoostedClassificationModel, True
