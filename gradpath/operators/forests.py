"""Random forests whose trees may grow to any depth.

MLlib grows all trees of a forest level by level and keeps them on the driver,
which takes hours once the trees have a leaf for nearly every row.  Here each
tree's rows are dealt out to tasks, and a task finishes what grows on its part:

1. inputs become codes, the bins between quantiles of all training rows;
2. of more than ``PART_ROWS`` rows, MLlib first splits the upper levels of every
   tree, so that no task gets a whole tree's rows;
3. rows are drawn with replacement for each tree and shuffled by (tree, part);
   a task grows the subtree of each part, level by level.

The draws depend on the seed and the row alone, so a fit doesn't change with the
order of its input.  The upper levels have draws of their own.  The trees stay a
distributed table, and rows go to the trees to be scored.

A binary label of 0 and 1 is a number too: the variance of a node is half its
Gini impurity, and its mean is the share of class 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
    HasWeightCol,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 500_000  # of a tree that one task gets, about
PARTS = ["tree", "part"]
NODE = np.dtype([("feature", "i2"), ("code", "u1"), ("left", "i4"), ("value", "f8")])
DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])  # how often a row is drawn


def _row_type(features: int) -> np.dtype:
    return np.dtype([("key", "i8"), ("label", "f8"), ("weight", "f8"), ("count", "u1"), ("codes", "u1", (features,))])


def uniform_of(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """A random number from 0 to 1 for each row and tree, fixed by the row's key (SplitMix64)."""
    mixed = keys.view(np.uint64) + np.uint64(((seed << 20) + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


def _drawn(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row is in a tree's sample: a Poisson number."""
    return np.searchsorted(DRAWS, uniform_of(keys, seed, tree), side="right").astype(np.uint8)


def bin_bounds(inputs: DataFrame, features: int, bins: int) -> list[list[float]]:
    """The greatest values of each feature's bins, from quantiles of the arrays ``x``."""
    shares = [k / bins for k in range(1, bins)]
    found = inputs.agg(*[F.percentile_approx(F.col("x")[f], shares, 10_000) for f in range(features)]).first()
    return [sorted(set(bounds)) for bounds in found]


def coded(inputs: pd.Series, bounds: list[list[float]]) -> np.ndarray:
    """The bin of every value of the arrays ``inputs``."""
    values = np.stack(inputs) if len(inputs) else np.zeros((0, len(bounds)))
    return np.stack([np.searchsorted(bound, values[:, f]) for f, bound in enumerate(bounds)], axis=1).astype(np.uint8)


def best_codes(weights: np.ndarray, pulls: np.ndarray, rows: np.ndarray | None, leaf_rows: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """Gain and greatest code on the left of every node's best split by one feature.

    The arrays hold sums over a node's rows up to each code, ``pulls`` of the
    weighted error.  ``rows`` is only needed for ``leaf_rows`` above 1.
    """
    other = weights[:, -1:] - weights
    gain = pulls**2 * (1 / np.maximum(weights, 1e-300) + 1 / np.maximum(other, 1e-300))
    barred = (weights <= 0) | (other <= 0)
    if leaf_rows > 1:
        barred |= (rows < leaf_rows) | (rows[:, -1:] - rows < leaf_rows)
    gain[barred] = 0
    at = gain.argmax(axis=1)  # the smallest code wins ties
    return gain[np.arange(len(at)), at], at


def _summed_splits(node: np.ndarray, codes: np.ndarray, count: np.ndarray, weight: np.ndarray, error: np.ndarray,
                   allowed: np.ndarray, leaf_rows: int, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_best_splits` by a sum for every node and code, which is faster while nodes have many rows."""
    nodes, pull, first = len(allowed), weight * error, node * bins
    gains, feature, code = np.full(nodes, 1e-12), np.full(nodes, -1, np.int16), np.zeros(nodes, np.uint8)
    for f in range(len(codes)):
        rows = slice(None) if allowed[:, f].all() else np.flatnonzero(allowed[node, f])
        cell = first[rows] + codes[f][rows]

        def left(amount: np.ndarray) -> np.ndarray:
            """Sum of ``amount`` over the node's rows up to each code."""
            return np.bincount(cell, amount[rows], nodes * bins).reshape(nodes, bins).cumsum(axis=1)

        weights = left(weight)
        rows_left = None if leaf_rows <= 1 else weights if count is weight else left(count)
        top, at = best_codes(weights, left(pull), rows_left, leaf_rows)
        better = top > gains
        gains[better], feature[better], code[better] = top[better], f, at[better]
    return feature, code


def _best_splits(node: np.ndarray, codes: np.ndarray, count: np.ndarray, weight: np.ndarray, error: np.ndarray,
                 allowed: np.ndarray, leaf_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature (-1: none) and greatest code of the left side for every node.

    ``error`` is the label less its node's mean, so it sums to 0 in a node, and the
    gain of a split follows from the sum on its left alone.  ``codes`` has a row for each feature.
    """
    nodes, bins = len(allowed), int(codes.max()) + 1
    if nodes * bins <= len(node):
        return _summed_splits(node, codes, count, weight, error, allowed, leaf_rows, bins)
    totals, rows_in = np.bincount(node, weight, nodes), np.bincount(node, count, nodes)
    gains, feature, code = np.full(nodes, 1e-12), np.full(nodes, -1, np.int16), np.zeros(nodes, np.uint8)
    for f in range(len(codes)):
        rows = np.flatnonzero(allowed[node, f])
        ordered = (node[rows] << 8 | codes[f][rows]) << 32 | rows
        ordered.sort()
        at, value = ordered & 0xFFFFFFFF, ordered >> 32
        ends = np.flatnonzero((value[1:] != value[:-1]) & (value[1:] >> 8 == value[:-1] >> 8))
        if not len(ends):
            continue
        of = value >> 8
        first = np.flatnonzero(np.diff(of, prepend=-1))

        def left(amount: np.ndarray) -> np.ndarray:
            """Sum of ``amount`` over the node's rows up to each end."""
            sums, before = np.cumsum(amount[at]), np.zeros(nodes)
            before[of[first]] = sums[first] - amount[at[first]]
            return sums[ends] - before[of[ends]]

        of_end, weights = of[ends], left(weight)
        gain = left(weight * error) ** 2 * (1 / weights + 1 / np.maximum(totals[of_end] - weights, 1e-300))
        if leaf_rows > 1:
            rows_left = left(count)
            gain[(rows_left < leaf_rows) | (rows_in[of_end] - rows_left < leaf_rows)] = 0
        starts = np.flatnonzero(np.diff(of_end, prepend=-1))
        top = np.maximum.reduceat(gain, starts)
        hits = np.flatnonzero(gain == np.repeat(top, np.diff(starts, append=len(gain))))[::-1]
        first_hit = np.zeros(nodes, np.int64)
        first_hit[of_end[hits]] = hits  # the smallest code wins ties
        better = of_end[starts][top > gains[of_end[starts]]]
        gains[better], feature[better] = gain[first_hit[better]], f
        code[better] = value[ends[first_hit[better]]] & 0xFF
    return feature, code


def grow(rows: np.ndarray, depth: int, leaf_rows: int, choices: int, rng: np.random.Generator) -> np.ndarray:
    """A regression tree over ``rows``, as nodes in level order; right children follow the left ones.

    Each node may split on ``choices`` features drawn for it.
    """
    features = rows["codes"].shape[1]
    node, levels, base, nodes = np.zeros(len(rows), np.int64), [], 0, 1
    codes, count, label = np.ascontiguousarray(rows["codes"].T), rows["count"].astype(float), rows["label"]
    weight = count if (rows["weight"] == 1).all() else count * rows["weight"]
    while nodes:
        found = np.zeros(nodes, NODE)
        found["feature"] = -1
        found["value"] = np.bincount(node, weight * label, nodes) / np.bincount(node, weight, nodes)
        error = label - found["value"][node]
        mixed = np.bincount(node, weight * error**2, nodes) > 1e-12
        if len(levels) < depth and mixed.any():
            allowed = np.repeat(mixed[:, None], features, axis=1)
            if choices < features:
                allowed &= rng.random((nodes, features)).argsort(axis=1) < choices
            found["feature"], found["code"] = _best_splits(node, codes, count, weight, error, allowed, leaf_rows)
        split = found["feature"] >= 0
        base += nodes
        nodes = 2 * int(split.sum())
        found["left"][split] = base + np.arange(0, nodes, 2)
        levels.append(found)
        stay = np.flatnonzero(split[node])
        of = node[stay]
        child = 2 * (np.cumsum(split) - 1)[of] + (codes[found["feature"][of], stay] > found["code"][of])
        order = np.argsort(child.astype(np.min_scalar_type(nodes)), kind="stable")  # faster on small numbers
        node, stay = child[order], stay[order]
        equal, codes, count, label = weight is count, codes[:, stay], count[stay], label[stay]
        weight = count if equal else weight[stay]
    return np.concatenate(levels)


def leaf_of(tree: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The number of the leaf that each row of ``codes`` reaches."""
    feature, code, left = (tree[name].copy() for name in ("feature", "code", "left"))
    at, moving = np.zeros(len(codes), np.int64), np.arange(len(codes))
    while True:
        here = at[moving]
        inner = feature[here] >= 0
        if not inner.all():
            moving, here = moving[inner], here[inner]
        if not len(moving):
            return at
        at[moving] = left[here] + (codes[moving, feature[here]] > code[here])


def values_of(tree: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row of ``codes`` reaches."""
    return tree["value"][leaf_of(tree, codes)]


class _ForestParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, HasWeightCol):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "greatest depth of a tree", typeConverter=TypeConverters.toInt)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "drawn rows that each leaf has at least",
                                typeConverter=TypeConverters.toInt)
    featureSubsetStrategy = Param(Params._dummy(), "featureSubsetStrategy",
                                  "features tried at each node: all, sqrt, log2 or a fraction",
                                  typeConverter=TypeConverters.toString)
    maxBins = Param(Params._dummy(), "maxBins", "bins of each feature, 256 at most", typeConverter=TypeConverters.toInt)

    def _choices(self, features: int) -> int:
        strategy = self.getOrDefault(self.featureSubsetStrategy)
        named = {"all": features, "sqrt": math.sqrt(features), "log2": math.log2(features)}
        return max(1, math.ceil(named[strategy] if strategy in named else float(strategy) * features))


class ForestModel(Model, _ForestParams, MLReadable, MLWritable):
    """Predicts the mean of the trees' values.

    ``trees`` has a row for each part of a tree, ``upper`` is the MLlib forest that
    tells a row's parts (None if each tree is one part), and ``bounds`` are the
    greatest values of each feature's bins.  Call :meth:`unpersist` when done.
    """

    def __init__(self, trees: DataFrame | None = None, upper: RandomForestRegressionModel | None = None,
                 bounds: list[list[float]] | None = None):
        super().__init__()
        self.trees, self.upper, self.bounds = trees, upper, bounds

    def unpersist(self) -> None:
        self.trees.unpersist()

    def _dealt(self, rows: DataFrame, drawn: bool) -> DataFrame:
        """The rows of every (tree, part), packed in a few binary values.

        ``rows`` has key, features, label and weight.  With ``drawn``, each tree gets its sample.
        """
        trees, seed, bounds = self.getOrDefault(self.numTrees), self.getSeed(), [np.array(b) for b in self.bounds]
        parts = vector_to_array("parts") if self.upper else F.array().cast("array<double>")
        if self.upper:
            rows = self.upper.setFeaturesCol("features").setPredictionCol("upper").setLeafCol("parts").transform(rows)

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                packed = np.zeros(len(batch), _row_type(len(bounds)))
                for name in ("key", "label", "weight"):
                    packed[name] = batch[name]
                packed["codes"] = coded(batch["x"], bounds)
                part = np.stack(batch["parts"]).astype(int) if len(batch) and len(batch["parts"].iloc[0]) else None
                for tree in range(trees):
                    packed["count"] = _drawn(packed["key"], seed, tree) if drawn else 1
                    own = np.zeros(len(batch), int) if part is None else part[:, tree]
                    order = np.argsort(np.where(packed["count"], own, -1), kind="stable")
                    order = order[np.count_nonzero(packed["count"] == 0):]
                    names, starts = np.unique(own[order], return_index=True)
                    yield pd.DataFrame({"tree": tree, "part": names, "rows": [
                        x.tobytes() for x in np.split(packed[order], starts[1:])][:len(names)]})

        packed = rows.select("key", "label", "weight", vector_to_array("features").alias("x"), parts.alias("parts")
                             ).mapInPandas(pack, "tree int, part int, rows binary")
        # A fixed number, as small parts take long: Spark would put them together by their size.
        return packed.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, *PARTS)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features, kind = self.getFeaturesCol(), _row_type(len(self.bounds))
        keyed = dataset.withColumn("__key", F.xxhash64(vector_to_array(features)))
        asked = keyed.select(F.col("__key").alias("key"), F.col(features).alias("features"), F.lit(0.0).alias("label"),
                             F.lit(1.0).alias("weight")).dropDuplicates(["key"])

        def score(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
            if not (len(rows) and len(trees)):
                return pd.DataFrame({"__key": [], "value": []})
            asked = np.frombuffer(b"".join(rows["rows"]), kind)
            tree = np.frombuffer(trees["nodes"].iloc[0], NODE)
            return pd.DataFrame({"__key": asked["key"], "value": values_of(tree, asked["codes"])})

        values = self._dealt(asked, drawn=False).groupBy(*PARTS).cogroup(self.trees.groupBy(*PARTS)).applyInPandas(
            score, "__key long, value double").groupBy("__key").agg(F.avg("value").alias("__value"))
        return self._with_outputs(keyed.join(values, "__key", "left")).drop("__key", "__value")

    def _with_outputs(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn(self.getPredictionCol(), F.col("__value"))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader(cls)


class ForestClassificationModel(ForestModel, HasProbabilityCol):
    """Also gives the probabilities of classes 0 and 1."""

    def _with_outputs(self, scored: DataFrame) -> DataFrame:
        value = F.col("__value")
        return scored.withColumn(self.getProbabilityCol(), array_to_vector(F.array(1 - value, value))).withColumn(
            self.getPredictionCol(), (value > 0.5).cast("double"))


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        extra = {"bounds": self.model.bounds, "upper": self.model.upper is not None}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata=extra)
        self.model.trees.write.parquet(f"{path}/trees")
        if self.model.upper:
            self.model.upper.save(f"{path}/upper")


class _ForestReader(MLReader):
    def __init__(self, kind: type[ForestModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        upper = RandomForestRegressionModel.load(f"{path}/upper") if metadata["upper"] else None
        model = self.kind(self.sparkSession.read.parquet(f"{path}/trees"), upper, metadata["bounds"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class ForestRegressor(Estimator, _ForestParams):
    """Fits a random forest on a numeric label."""

    model_type = ForestModel

    @keyword_only
    def __init__(self, *, numTrees=100, maxDepth=30, minInstancesPerNode=1, featureSubsetStrategy="all", maxBins=64,
                 seed=42, featuresCol="features", labelCol="label", weightCol=None):
        super().__init__()
        self._setDefault(numTrees=100, maxDepth=30, minInstancesPerNode=1, featureSubsetStrategy="all", maxBins=64, seed=42)
        self._set(**{name: value for name, value in self._input_kwargs.items() if value is not None})

    def _fit(self, dataset: DataFrame) -> ForestModel:
        weight = F.col(self.getWeightCol()).cast("double") if self.isDefined(self.weightCol) else F.lit(1.0)
        values, label = vector_to_array(self.getFeaturesCol()), F.col(self.getLabelCol()).cast("double")
        rows = dataset.select(F.xxhash64(values, label).alias("key"), F.col(self.getFeaturesCol()).alias("features"),
                              label.alias("label"), weight.alias("weight"))
        count, features = dataset.agg(F.count(F.lit(1)), F.max(F.size(values))).first()
        if not count:
            raise ValueError("A forest needs at least one training row")
        depth = self.getOrDefault(self.maxDepth)
        bounds = bin_bounds(dataset.select(values.alias("x")), features, self.getOrDefault(self.maxBins))

        upper, upper_depth = None, 0
        if count > PART_ROWS:
            upper_depth = min(depth, math.ceil(math.log2(count / PART_ROWS)) + 1)
            upper = RandomForestRegressor(
                maxDepth=upper_depth, labelCol="label", weightCol="weight", cacheNodeIds=True, maxMemoryInMB=512,
                **{name: self.getOrDefault(name) for name in (
                    "numTrees", "minInstancesPerNode", "featureSubsetStrategy", "maxBins", "seed")}).fit(rows)
        model = self._copyValues(self.model_type(None, upper, bounds))
        leaf_rows, choices, seed = self.getOrDefault(self.minInstancesPerNode), self._choices(features), self.getSeed()

        def plant(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            rows = np.frombuffer(b"".join(parts["rows"]), _row_type(features))
            rows = rows[np.argsort(rows["key"], kind="stable")]
            tree = grow(rows, depth - upper_depth, leaf_rows, choices, np.random.default_rng([seed, *map(int, key)]))
            return pd.DataFrame({"tree": [key[0]], "part": [key[1]], "nodes": [tree.tobytes()]})

        model.trees = model._dealt(rows, drawn=True).groupBy(*PARTS).applyInPandas(
            plant, "tree int, part int, nodes binary").persist(StorageLevel.MEMORY_AND_DISK)
        model.trees.count()  # grown here, while the caller keeps the training rows
        return model


class ForestClassifier(ForestRegressor):
    """Fits a random forest on a label of 0 and 1."""

    model_type = ForestClassificationModel
