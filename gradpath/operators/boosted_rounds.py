"""Rounds of boosted trees, over the rows of one task or of many.

A level of a tree needs the gradients summed by node and code.  Over many tasks
this is one Spark job: each sums its own rows, a shuffle adds the sums up by
feature, and only the best split of each feature comes back to the driver.  What
comes back therefore depends on the number of nodes, not of rows.

Rows keep their score between rounds.  Every ``FRESH_SCORES`` rounds the scores
are computed anew from all trees, as the plan behind them would else grow with
each round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark import RDD, StorageLevel

from gradpath.operators.forests import NODE, best_codes, leaf_of, uniform_of, values_of

BLOCK_ROWS = 250_000  # that a task works on at once
NODES_AT_ONCE = 512  # whose sums a job adds up
FRESH_SCORES = 25


@dataclass
class Block:
    """Some training rows; ``codes`` has a row for each feature."""

    key: np.ndarray
    codes: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    score: np.ndarray


@dataclass
class Settings:
    """Parameters of a fit; ``start`` is the score before the first tree."""

    rounds: int
    rate: float
    depth: int
    leaf_rows: int
    choices: int
    share: float
    seed: int
    classes: bool
    start: float


def blocks_of(packed: Iterable[bytes], kind: np.dtype, start: float) -> Iterator[Block]:
    """The rows of one task in an order that depends on the rows alone."""
    rows = np.frombuffer(b"".join(packed), kind)
    order = np.argsort(rows["key"], kind="stable")
    for at in range(0, len(rows), BLOCK_ROWS):
        part = rows[order[at:at + BLOCK_ROWS]]
        yield Block(part["key"].copy(), np.ascontiguousarray(part["codes"].T), part["label"].copy(),
                    part["weight"].copy(), np.full(len(part), start))


def gradients(label: np.ndarray, weight: np.ndarray, score: np.ndarray, classes: bool) -> tuple[np.ndarray, np.ndarray]:
    """What a round's tree is fitted to, and the weight of each row in it."""
    if not classes:
        return label - score, weight
    chance = 1 / (1 + np.exp(-score))
    curve = np.maximum(chance * (1 - chance), 1e-9)
    return (label - chance) / curve, weight * curve


def with_trees(block: Block, trees: list[np.ndarray], rate: float) -> Block:
    score = block.score
    for tree in trees:
        score = score + rate * values_of(tree, block.codes.T)
    return replace(block, score=score)


def _level_sums(blocks: Iterable[Block], tree: np.ndarray, first: int, nodes: int, number: int, bins: int,
                given: Settings) -> np.ndarray:
    """Sums of weight, weighted gradient and rows by feature, node from ``first`` on, and code."""
    total = np.zeros(0)  # without any rows
    for block in blocks:
        node = leaf_of(tree, block.codes.T) - first
        inside = (node >= 0) & (node < nodes)
        if given.share < 1:
            inside &= uniform_of(block.key, given.seed, number) < given.share
        rows = slice(None) if inside.all() else np.flatnonzero(inside)
        error, weight = gradients(block.label[rows], block.weight[rows], block.score[rows], given.classes)
        pull, cell = weight * error, node[rows] * bins
        equal = (weight == 1).all()
        sums = np.empty((len(block.codes), 3, nodes * bins))
        for feature, codes in enumerate(block.codes):
            at = cell + codes[rows]
            sums[feature, 2] = np.bincount(at, minlength=nodes * bins)
            sums[feature, 0] = sums[feature, 2] if equal else np.bincount(at, weight, nodes * bins)
            sums[feature, 1] = np.bincount(at, pull, nodes * bins)
        total = total + sums if len(total) else sums
    return total


def _best_of_feature(parts: Iterable[tuple[int, np.ndarray]], nodes: int, leaf_rows: int) -> np.ndarray:
    """Gain, code, value on the left, on the right and of the whole node, for every node."""
    total = sum(sums for _, sums in sorted(parts, key=lambda part: part[0]))  # in one order, so equal fits are equal
    weights, pulls, rows = total.reshape(3, nodes, -1).cumsum(axis=2)
    mean = pulls[:, -1:] / np.maximum(weights[:, -1:], 1e-300)
    gain, code = best_codes(weights, pulls - mean * weights, rows, leaf_rows)
    left = np.arange(nodes), code
    ratio = lambda pull, weight: pull / np.maximum(weight, 1e-300)
    return np.stack([gain, code, ratio(pulls[left], weights[left]),
                     ratio(pulls[:, -1] - pulls[left], weights[:, -1] - weights[left]), mean[:, 0]])


def _tree(best_of: Callable[[np.ndarray, int, int], np.ndarray], number: int, features: int, given: Settings) -> np.ndarray:
    """One round's tree, as nodes in level order.

    ``best_of`` gives :func:`_best_of_feature` of every feature for some nodes of an unfinished tree.
    """
    rng = np.random.default_rng([given.seed, number])
    tree, first = np.zeros(1, NODE), 0
    tree["feature"] = -1
    for level in range(given.depth):
        nodes = len(tree) - first
        best = np.concatenate([best_of(tree, at, min(NODES_AT_ONCE, len(tree) - at))
                               for at in range(first, len(tree), NODES_AT_ONCE)], axis=2)
        if not level:
            tree["value"] = best[0, 4]
        gain = best[:, 0].copy()
        if given.choices < features:
            gain[rng.random((nodes, features)).argsort(axis=1).T >= given.choices] = 0
        chosen, split = gain.argmax(axis=0), np.flatnonzero(gain.max(axis=0) > 1e-12)
        if not len(split):
            break
        _, code, left, right, _ = best[chosen[split], :, split].T
        below = np.zeros(2 * len(split), NODE)
        below["feature"], below["value"] = -1, np.stack([left, right], axis=1).ravel()
        at, first = first + split, len(tree)
        tree["feature"][at], tree["code"][at], tree["left"][at] = chosen[split], code, first + np.arange(0, len(below), 2)
        tree = np.concatenate([tree, below])
    return tree


def boost(blocks: list[Block], bins: int, features: int, given: Settings) -> list[np.ndarray]:
    """One tree for each round.

    What a round draws depends on the seed and its number alone, so a shorter fit
    is the beginning of a longer one.
    """
    trees = []
    for number in range(given.rounds):
        def best_of(tree: np.ndarray, first: int, nodes: int) -> np.ndarray:
            sums = _level_sums(blocks, tree, first, nodes, number, bins, given)
            return np.stack([_best_of_feature([(0, part)], nodes, given.leaf_rows) for part in sums])

        trees.append(_tree(best_of, number, features, given))
        blocks = [with_trees(block, trees[-1:], given.rate) for block in blocks]
    return trees


def boost_spread(rows: RDD, bins: int, features: int, given: Settings) -> list[np.ndarray]:
    """:func:`boost` for an RDD of blocks."""
    trees, before = [], None
    scored = rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    groups = min(features, rows.getNumPartitions())
    try:
        for number in range(given.rounds):
            def best_of(tree: np.ndarray, first: int, nodes: int) -> np.ndarray:
                def sums(part: int, blocks: Iterable[Block]) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
                    total = _level_sums(blocks, tree, first, nodes, number, bins, given)
                    return ((feature, (part, own)) for feature, own in enumerate(total))

                found = scored.mapPartitionsWithIndex(sums).groupByKey(groups).mapValues(
                    lambda parts: _best_of_feature(parts, nodes, given.leaf_rows)).collect()
                return np.stack([best for _, best in sorted(found, key=lambda pair: pair[0])])

            trees.append(_tree(best_of, number, features, given))  # stores the new scores, too
            if before not in (None, rows):
                before.unpersist()
            fresh = len(trees) % FRESH_SCORES == 0
            new = list(trees) if fresh else trees[-1:]
            before, scored = scored, (rows if fresh else scored).map(lambda block, new=new: with_trees(block, new, given.rate))
            scored.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        for kept in (before, scored, rows):
            if kept is not None:
                kept.unpersist()
    return trees
