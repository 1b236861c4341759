"""Cross-validated hyper-parameter search over MLlib learners.

* Folds are prepared once: preprocessing is refitted on each training fold
  (so validation rows never leak into scaling or category statistics) and
  the fold's vectors are persisted, then every candidate reuses them.
* Candidates are evaluated concurrently from a thread pool, like
  ``CrossValidator(parallelism=...)``; each fit is itself a distributed job.
* A fold score is an exact metric computed by a Spark aggregate; the driver
  only sees one number per (candidate, fold).
* Random trials are drawn from ``md5('<seed>:<trial>:<parameter>')``, so the
  same seed always proposes the same parameters.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import logging
import math
from collections.abc import Callable, Hashable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradpath.operators import metrics as M
from gradpath.operators.forests import ForestModel
from gradpath.operators.splits import balanced_weights


@dataclass
class Fold:
    train: DataFrame
    valid: DataFrame
    n_train: int


ROWS_PER_PARTITION = 200_000

log = logging.getLogger(__name__)


def sized(df: DataFrame, rows: int) -> DataFrame:
    """Fewer, fuller partitions for training (never more than the input has).

    MLlib runs several jobs per boosting round or tree level, and every task of
    each reports to the driver.  So training rows keep about ROWS_PER_PARTITION
    rows per partition, and large ones two partitions for each core.
    """
    wanted = min(math.ceil(rows / ROWS_PER_PARTITION), 2 * df.sparkSession.sparkContext.defaultParallelism)
    return df.coalesce(max(1, wanted)) if df.rdd.getNumPartitions() > wanted else df


def prepare_folds(rows: DataFrame, make_pre: Callable[[], Pipeline], label: str,
                  fold_col: str = "fold", k: int = 5, weighted: bool = False) -> list[Fold]:
    """Fit preprocessing per training fold and persist both sides' vectors."""
    folds = []
    for f in range(1, k + 1):
        train = rows.filter(F.col(fold_col) != f)
        valid = rows.filter(F.col(fold_col) == f)
        pre = make_pre().fit(train)
        tv = pre.transform(train).select("features", label)
        if weighted:
            weights = balanced_weights(tv, label).select(label, "weight")
            tv = tv.join(F.broadcast(weights), label, "inner")
        n_train = tv.count()
        tv = sized(tv, n_train).persist(StorageLevel.MEMORY_AND_DISK)
        vv = pre.transform(valid).select("features", label)
        vv = sized(vv, n_train).persist(StorageLevel.MEMORY_AND_DISK)
        tv.count()
        vv.count()
        folds.append(Fold(tv, vv, n_train))
    return folds


def release(folds: list[Fold]) -> None:
    for fold in folds:
        fold.train.unpersist()
        fold.valid.unpersist()


def f1_of(predictions: DataFrame, label: str = "label") -> float:
    """F1 of class 1, predicting 1 when the class-1 probability is above 0.5."""
    scored = predictions.select(
        F.col(label).alias("label"),
        (vector_to_array(F.col("probability"))[1] > 0.5).cast("int").alias("prediction"),
    ).withColumn("g", F.lit(0))
    row = M.classification_metrics(scored, ["g"]).select("f1").first()
    return float(row["f1"]) if row is not None else 0.0


def neg_rmse_of(predictions: DataFrame, label: str = "label_log") -> float:
    """Negated RMSE of ``prediction`` against ``label`` (log space for salaries)."""
    err = F.col(label) - F.col("prediction")
    row = predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse")).first()
    return -float(row["rmse"])


def fold_score(estimator: Estimator, fold: Fold, score: Callable[[DataFrame], float]) -> float:
    """Fits on the fold's training rows and scores its validation rows; drops a forest's stored trees."""
    model = estimator.fit(fold.train)
    try:
        return score(model.transform(fold.valid))
    finally:
        if isinstance(model, ForestModel):
            model.unpersist()


def mean_score(scores: list[float]) -> float | None:
    if not scores or any(math.isnan(s) for s in scores):
        return None
    return sum(scores) / len(scores)


def grid_points(space: dict[str, list]) -> list[dict]:
    """Every combination, first key varying slowest, values in the order given."""
    keys = list(space)
    return [dict(zip(keys, values)) for values in itertools.product(*[space[k] for k in keys])]


def uniform(seed: int, trial: int, name: str) -> float:
    digest = hashlib.md5(f"{seed}:{trial}:{name}".encode()).hexdigest()
    return int(digest[:13], 16) / float(16 ** 13)


def draw(spec: tuple, u: float):
    """Map a uniform draw onto a parameter range.

    Specs: ("int", low, high[, step]), ("float", low, high), ("log", low, high),
    ("choice", [values]) - bounds inclusive.
    """
    kind = spec[0]
    if kind == "int":
        low, high = int(spec[1]), int(spec[2])
        step = int(spec[3]) if len(spec) > 3 else 1
        count = (high - low) // step + 1
        return low + step * min(int(u * count), count - 1)
    if kind == "float":
        return float(spec[1]) + u * (float(spec[2]) - float(spec[1]))
    if kind == "log":
        lo, hi = math.log(float(spec[1])), math.log(float(spec[2]))
        return math.exp(lo + u * (hi - lo))
    if kind == "choice":
        values = list(spec[1])
        return values[min(int(u * len(values)), len(values) - 1)]
    if kind == "fixed":
        return spec[1]
    raise ValueError(f"Unknown range kind: {kind!r}")


def trial_points(space: dict[str, tuple], n_trials: int, seed: int) -> list[dict]:
    """``n_trials`` seeded random proposals from ``space``."""
    return [{name: draw(spec, uniform(seed, t, name)) for name, spec in space.items()}
            for t in range(n_trials)]


def params_json(params: dict) -> str:
    return json.dumps(params)


@dataclass
class Scored:
    index: int
    params: dict
    fold_scores: list[float]
    mean: float | None


def _failed(params: dict, fold: int) -> float:
    """Logs why a fit failed; its score is NaN."""
    log.warning("No score for %s on fold %d", params, fold + 1, exc_info=True)
    return float("nan")


def _in_order(candidates: list[dict], n_folds: int, tasks: list, run: Callable, parallelism: int) -> list[Scored]:
    """Runs all tasks, each giving (candidate, fold, score) triples, and sorts the scores by candidate.

    Raises an error when no candidate has a score on every fold, as there is
    nothing to choose from then.
    """
    scores = [[float("nan")] * n_folds for _ in candidates]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for part in pool.map(run, tasks):
            for i, f, score in part:
                scores[i][f] = score
    results = [Scored(i, params, scores[i], mean_score(scores[i])) for i, params in enumerate(candidates)]
    if results and all(r.mean is None for r in results):
        raise RuntimeError(f"All {len(results)} candidates failed; the log has the causes")
    return results


def fit_key(estimator: Estimator, *without: str) -> tuple:
    """What decides the fit of ``estimator``: all its parameters but those named in ``without``.

    Different search parameters can come to the same learner, as when several
    leaf limits allow the same depth.
    """
    return tuple(sorted((p.name, str(v)) for p, v in estimator.extractParamMap().items() if p.name not in without))


def _grouped(candidates: list[dict], key: Callable[[dict], Hashable]) -> list[list[int]]:
    """Indices of the candidates with equal keys, by first appearance."""
    groups: dict[Hashable, list[int]] = {}
    for i, params in enumerate(candidates):
        groups.setdefault(key(params), []).append(i)
    return list(groups.values())


def evaluate_candidates(candidates: list[dict], folds: list[Fold],
                        fit_score: Callable[[dict, Fold], float], parallelism: int,
                        same_fit: Callable[[dict], Hashable] = params_json) -> list[Scored]:
    """Cross-validate every candidate; results keep the candidates' order.

    Every (candidate, fold) fit is its own task in the pool, so even a search
    with few candidates keeps ``parallelism`` fits in flight.  Candidates with
    equal ``same_fit`` keys are fitted once and share their scores.  A failed
    fit scores NaN, which makes its candidate's mean NULL.
    """

    def run(item):
        members, f = item
        try:
            score = float(fit_score(candidates[members[0]], folds[f]))
        except Exception:
            score = _failed(candidates[members[0]], f)
        return [(i, f, score) for i in members]

    tasks = [(members, f) for members in _grouped(candidates, same_fit) for f in range(len(folds))]
    return _in_order(candidates, len(folds), tasks, run, parallelism)


def evaluate_boosted_prefixes(candidates: list[dict], folds: list[Fold],
                              make_estimator: Callable[[dict], object], parallelism: int,
                              rounds_key: str = "n_estimators") -> list[Scored]:
    """Cross-validate boosted regressors, sharing one fit per round count prefix.

    Boosting is sequential and each round's randomness depends only on the
    round number, so the first n rounds of a longer fit are exactly the
    n-round model.  Candidates that differ only in ``rounds_key`` share one
    fit with the largest count, and each candidate's fold score is read from
    ``evaluateEachIteration`` (squared error) at its own count: negated RMSE,
    identical to fitting it on its own.
    """
    groups = _grouped(candidates, lambda params: fit_key(make_estimator(params), "maxIter"))

    def run(item):
        members, f = item
        longest = max(members, key=lambda i: int(candidates[i][rounds_key]))
        try:
            model = make_estimator(candidates[longest]).fit(folds[f].train)
            errors = model.evaluateEachIteration(folds[f].valid, "squared")
            return [(i, f, -math.sqrt(errors[int(candidates[i][rounds_key]) - 1]))
                    for i in members]
        except Exception:
            score = _failed(candidates[longest], f)
            return [(i, f, score) for i in members]

    tasks = [(members, f) for members in groups for f in range(len(folds))]
    return _in_order(candidates, len(folds), tasks, run, parallelism)


def best_of(results: list[Scored]) -> Scored | None:
    """Highest mean score; the earliest candidate wins ties; failed ones cannot win."""
    best = None
    for r in results:
        if r.mean is None:
            continue
        if best is None or r.mean > best.mean:
            best = r
    return best
