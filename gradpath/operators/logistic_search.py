"""Cross-validates many logistic regressions in the same passes over the rows.

Each pass adds up, for every candidate and fold at once, what a Newton step
needs, so a whole grid takes as many Spark jobs as its slowest fit has steps.
The objective is the one of :func:`gradpath.operators.models.placement_learner`:
the mean log loss plus a penalty of 1 / (C * rows) on all but the intercept.

Candidates that differ only in when to stop follow one path and leave it at
their own ``tol`` (relative gain of a step) or ``max_iter``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradpath.operators.tuning import Fold, Scored, mean_score

PATH = ["penalty", "C", "class_weight"]


def _blocks(frames: list[DataFrame]) -> DataFrame:
    """Binary blocks of rows: the inputs, 1 for the intercept, the label and the balanced weight."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                values = np.column_stack([np.stack(rows["x"]), np.ones(len(rows)), rows["label"], rows["weight"]])
                yield pd.DataFrame({"fold": [fold], "width": values.shape[1], "rows": [values.tobytes()]})

    tagged = [frame.select(F.lit(f).alias("fold"), vector_to_array("features").alias("x"), "label", (
        F.col("weight") if "weight" in frame.columns else F.lit(1.0)).alias("weight")) for f, frame in enumerate(frames)]
    return reduce(DataFrame.union, tagged).mapInPandas(pack, "fold int, width int, rows binary")


def _summed(blocks: DataFrame, measure) -> dict[int, np.ndarray]:
    """The sum of ``measure(fold, inputs, label, weight)`` over each fold's blocks; tasks add up their own."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for fold, width, rows in zip(batch["fold"], batch["width"], batch["rows"]):
                values = np.frombuffer(rows).reshape(-1, width)
                sums[fold] = sums.get(fold, 0) + measure(fold, values[:, :-2], values[:, -2:-1], values[:, -1:])
        for fold, total in sums.items():
            yield pd.DataFrame({"fold": [fold], "sums": [total.tobytes()]})

    found: dict[int, np.ndarray] = {}
    for row in blocks.mapInPandas(add, "fold int, sums binary").collect():  # some numbers for each candidate and task
        found[row["fold"]] = found.get(row["fold"], 0) + np.frombuffer(row["sums"])
    return found


def _newton_point(point: np.ndarray, slope: np.ndarray, curve: np.ndarray, ridge: float, lasso: float) -> np.ndarray:
    """Where the quadratic model at ``point``, with the penalty, is smallest.  The intercept is last."""
    free = np.append(np.ones(len(point) - 1), 0.0)
    if not lasso:
        return point - np.linalg.lstsq(curve + np.diag(ridge * free), slope + ridge * free * point, rcond=None)[0]
    new, pull = point.copy(), slope.copy()  # pull: slope of the model at new
    for _ in range(500):
        largest = 0.0
        for j in range(len(new)):
            if curve[j, j] < 1e-12:
                continue
            wanted = new[j] - pull[j] / curve[j, j]
            limit = lasso * free[j] / curve[j, j]
            move = np.sign(wanted) * max(abs(wanted) - limit, 0.0) - new[j]
            if move:
                new[j] += move
                pull += move * curve[j]
                largest = max(largest, abs(move))
        if largest < 1e-7:
            break
    return new


def fitted_points(candidates: list[dict], blocks: DataFrame, rows_in: list[int], inputs: int) -> np.ndarray:
    """Coefficients and intercept for every fold and candidate; NaN for a fold without rows."""
    keys = [tuple(c[name] for name in PATH) for c in candidates]
    paths = list(dict.fromkeys(keys))
    balanced = np.array([weight == "balanced" for _, _, weight in paths])
    first, second = np.triu_indices(inputs + 1)
    at = np.zeros((len(rows_in), len(paths), inputs + 1))  # the points to measure next
    best: dict[tuple, tuple] = {}
    found = np.full((len(rows_in), len(candidates), inputs + 1), np.nan)
    waiting = {(f, k): {i for i, key in enumerate(keys) if key == path}
               for f, rows in enumerate(rows_in) if rows for k, path in enumerate(paths)}

    def measure(fold: int, x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
        margin = x @ at[fold].T
        chance, weights = 1 / (1 + np.exp(-np.clip(margin, -500, 500))), np.where(balanced, weight, 1.0)
        loss = weights * (np.logaddexp(0, margin) - label * margin)
        return np.column_stack([weights.sum(axis=0), loss.sum(axis=0), (weights * (chance - label)).T @ x,
                                (weights * chance * (1 - chance)).T @ (x[:, first] * x[:, second])]).ravel()

    step = 0
    while any(waiting.values()):
        sums = _summed(blocks, measure)
        for (f, k), members in waiting.items():
            if not members:
                continue
            total, loss, *rest = sums[f].reshape(len(paths), -1)[k]
            slope, curve = np.array(rest[:inputs + 1]) / total, np.zeros((inputs + 1, inputs + 1))
            curve[first, second] = curve[second, first] = np.array(rest[inputs + 1:]) / total
            penalty, c, _ = paths[k]
            strength, point = 1 / (float(c) * rows_in[f]), at[f, k].copy()
            ridge, lasso = (0.0, strength) if penalty == "l1" else (strength, 0.0)
            value = loss / total + lasso * np.abs(point[:-1]).sum() + ridge / 2 * (point[:-1] ** 2).sum()
            before, start = best.get((f, k), (np.inf, point))
            gain = (before - value) / max(abs(before), 1e-12) if np.isfinite(before) else np.inf
            if gain < -1e-12 and np.abs(point - start).max() > 1e-9:
                at[f, k] = (start + point) / 2  # too long a step
                point = start
            else:
                best[f, k] = value, point
                at[f, k] = _newton_point(point, slope, curve, ridge, lasso)
                for i in [i for i in members if gain <= float(candidates[i]["tol"])]:
                    found[f, i] = point
                    members.discard(i)
            for i in [i for i in members if step >= int(candidates[i]["max_iter"])]:
                found[f, i] = point
                members.discard(i)
        step += 1
    return found


def cross_validate(candidates: list[dict], folds: list[Fold]) -> list[Scored]:
    """F1 of class 1 of every candidate on every fold, fitted on the fold's training rows."""
    for params in candidates:
        if params["penalty"] not in ("l1", "l2"):
            raise ValueError(f"Unsupported penalty: {params['penalty']!r}")
    blocks = _blocks([fold.train for fold in folds]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        one = blocks.select("width").first()
        if one is None:
            raise RuntimeError("A search needs training rows")
        points = fitted_points(candidates, blocks, [fold.n_train for fold in folds], one["width"] - 3)
    finally:
        blocks.unpersist()

    def hits(fold: int, x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
        chosen = x @ points[fold].T > 0
        return np.concatenate([(chosen & (label == 1)).sum(axis=0), chosen.sum(axis=0) + (label == 1).sum()]).astype(float)

    counts = _summed(_blocks([fold.valid for fold in folds]), hits)
    scores = np.zeros((len(folds), len(candidates)))
    for f, found in counts.items():
        right, either = found.reshape(2, -1)
        scores[f] = 2 * right / np.maximum(either, 1)
    scores[np.isnan(points).any(axis=2)] = np.nan
    return [Scored(i, params, scores[:, i].tolist(), mean_score(scores[:, i].tolist())) for i, params in enumerate(candidates)]
