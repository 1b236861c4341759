"""Model factory: named learners with their parameters mapped onto MLlib.

Parameters are given in the vocabulary of the training jobs (``C``,
``n_estimators``, ``num_leaves`` ...) and translated to MLlib's distributed
learners, the forests of :mod:`gradpath.operators.forests` and the boosted trees
of :mod:`gradpath.operators.boosted`.  Parameters a
learner cannot honour as given are returned as ``ignored``, with what takes
their place, so reports can say so instead of silently changing them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression

from gradpath.operators.boosted import BoostedClassifier, BoostedRegressor
from gradpath.operators.forests import ForestClassifier, ForestRegressor

SEED = 42
MAX_DEPTH = 30  # MLlib's deepest tree; stands for "unlimited"
MAX_BINS = 64

PLACEMENT_MODELS = ["logistic_regression", "random_forest", "lightgbm"]
SALARY_MODELS = ["random_forest", "xgboost", "lightgbm"]

# Untuned parameters of each learner.
PLACEMENT_DEFAULTS = {
    "logistic_regression": {"penalty": "l2", "C": 1.0, "class_weight": None,
                            "max_iter": 100, "tol": 1e-4},
    "random_forest": {"n_estimators": 100, "max_depth": None, "min_samples_split": 2,
                      "min_samples_leaf": 1, "max_features": "sqrt", "class_weight": None},
    "lightgbm": {"n_estimators": 100, "learning_rate": 0.1, "max_depth": -1,
                 "num_leaves": 31, "min_child_samples": 20, "class_weight": None},
}
SALARY_DEFAULTS = {
    "random_forest": {"n_estimators": 100, "max_depth": None, "min_samples_split": 2,
                      "min_samples_leaf": 1, "max_features": None},
    "xgboost": {"n_estimators": 100, "max_depth": 6, "learning_rate": 0.3,
                "subsample": 1.0, "colsample_bytree": 1.0},
    "lightgbm": {"n_estimators": 100, "max_depth": -1, "learning_rate": 0.1,
                 "num_leaves": 31, "subsample": 1.0, "colsample_bytree": 1.0,
                 "min_child_samples": 20},
}


@dataclass
class LearnerSpec:
    """An MLlib estimator plus the parameters it could not honour."""

    estimator: object
    ignored: dict = field(default_factory=dict)
    weighted: bool = False


def _depth(value) -> int:
    if value is None or value == -1:
        return MAX_DEPTH
    if int(value) > MAX_DEPTH:
        raise ValueError(f"max_depth {value} is above {MAX_DEPTH}, the deepest tree that MLlib grows")
    return int(value)


def _leaf_depth(max_depth, num_leaves) -> int:
    """The greatest depth at which no tree can have more than ``num_leaves`` leaves."""
    depth = _depth(max_depth)
    if num_leaves is not None:
        depth = min(depth, max(1, int(num_leaves).bit_length() - 1))
    return depth


def _subset(max_features=None, colsample=None) -> str:
    if colsample is not None and float(colsample) < 1.0:
        return str(float(colsample))
    if max_features in (None, "None", "all", 1.0):
        return "all"
    if max_features in ("sqrt", "log2"):
        return max_features
    return str(float(max_features))


def _min_instances(leaf, split) -> int:
    leaf = int(leaf or 1)
    split = int(split or 2)
    return max(leaf, math.ceil(split / 2))


def _adapted(p: dict) -> dict:
    """Tree parameters that MLlib can't honour as given, and what takes their place."""
    found = {}
    if p.get("num_leaves") is not None:
        depth = _leaf_depth(p["max_depth"], p["num_leaves"])
        found["num_leaves"] = f"{p['num_leaves']} (trees of depth {depth} at most)"
    leaf = _min_instances(p.get("min_samples_leaf"), p.get("min_samples_split"))
    if leaf > int(p.get("min_samples_leaf") or 1):
        found["min_samples_split"] = f"{p['min_samples_split']} (at least {leaf} rows in a leaf)"
    return found


def placement_learner(name: str, params: dict, n_rows: int, label: str = "label",
                      features: str = "features", weight: str = "weight") -> LearnerSpec:
    """A placement classifier by name; unknown names raise ValueError."""
    if name not in PLACEMENT_DEFAULTS:
        raise ValueError(f"Unknown classification model: {name!r}")
    p = {**PLACEMENT_DEFAULTS[name], **params}
    weighted = p.get("class_weight") == "balanced"
    common = {"labelCol": label, "featuresCol": features}
    if weighted:
        common["weightCol"] = weight
    ignored = _adapted(p)
    if name == "logistic_regression":
        penalty = p.get("penalty", "l2")
        if penalty not in ("l1", "l2"):
            raise ValueError(f"Unsupported penalty: {penalty!r}")
        if p.get("solver") not in (None, "liblinear"):
            ignored["solver"] = p["solver"]
        est = LogisticRegression(
            regParam=1.0 / (float(p["C"]) * max(n_rows, 1)),
            elasticNetParam=1.0 if penalty == "l1" else 0.0,
            maxIter=int(p["max_iter"]), tol=float(p["tol"]), standardization=False,
            family="binomial", **common,
        )
    elif name == "random_forest":
        est = ForestClassifier(
            numTrees=int(p["n_estimators"]), maxDepth=_depth(p["max_depth"]),
            minInstancesPerNode=_min_instances(p["min_samples_leaf"], p["min_samples_split"]),
            featureSubsetStrategy=_subset(p["max_features"]), maxBins=MAX_BINS,
            seed=SEED, **common,
        )
    else:
        est = BoostedClassifier(
            maxIter=int(p["n_estimators"]), stepSize=float(p["learning_rate"]),
            maxDepth=_leaf_depth(p["max_depth"], p["num_leaves"]),
            minInstancesPerNode=int(p["min_child_samples"]), maxBins=MAX_BINS,
            seed=SEED, **common,
        )
    return LearnerSpec(est, ignored, weighted)


def salary_learner(name: str, params: dict, label: str = "label_log",
                   features: str = "features") -> LearnerSpec:
    """A salary regressor (squared loss on the log target) by name."""
    if name not in SALARY_DEFAULTS:
        raise ValueError(f"Unknown regression model: {name!r}")
    p = {**SALARY_DEFAULTS[name], **params}
    common = {"labelCol": label, "featuresCol": features}
    ignored = _adapted(p)
    if name == "random_forest":
        est = ForestRegressor(
            numTrees=int(p["n_estimators"]), maxDepth=_depth(p["max_depth"]),
            minInstancesPerNode=_min_instances(p["min_samples_leaf"], p["min_samples_split"]),
            featureSubsetStrategy=_subset(p["max_features"]), maxBins=MAX_BINS,
            seed=SEED, **common,
        )
    elif name == "xgboost":
        for k in ("reg_alpha", "reg_lambda"):
            if k in p:
                ignored[k] = p[k]
        est = BoostedRegressor(
            maxIter=int(p["n_estimators"]), maxDepth=_depth(p["max_depth"]),
            stepSize=float(p["learning_rate"]), subsamplingRate=float(p["subsample"]),
            featureSubsetStrategy=_subset(colsample=p["colsample_bytree"]), maxBins=MAX_BINS,
            seed=SEED, **common,
        )
    else:
        est = BoostedRegressor(
            maxIter=int(p["n_estimators"]), maxDepth=_leaf_depth(p["max_depth"], p["num_leaves"]),
            stepSize=float(p["learning_rate"]), subsamplingRate=float(p["subsample"]),
            featureSubsetStrategy=_subset(colsample=p["colsample_bytree"]),
            minInstancesPerNode=int(p["min_child_samples"]), maxBins=MAX_BINS,
            seed=SEED, **common,
        )
    return LearnerSpec(est, ignored, False)
