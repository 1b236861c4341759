"""Extracts the main text of web pages by boosted trees over DOM nodes.

The trees score how likely each block element belongs to the main text.  A
hierarchical decoder then labels the whole tree: an element is main text with
all below it, furniture with all below it, or mixed, so that no text of a
rejected element is kept and none of an accepted one gets lost by its own score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.llm.documents import read_table
from gradpath.llm.dom import Node, features, parse
from gradpath.llm.layouts import labelled_pages

TRAINING_PAGES = 500
TREES, DEPTH = 20, 4
MIXED_COST = 1.0  # log-odds that an element must gain by treating its children apart

Model = list[tuple[float, np.ndarray, np.ndarray, np.ndarray]]  # weight, feature, threshold, value


def _flat(tree, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A fitted tree as arrays of a full binary tree; leaves repeat down to the last level."""
    size = 2 ** (depth + 1) - 1
    feature, threshold, value = np.zeros(size, np.int64), np.full(size, np.inf), np.zeros(size)

    def fill(node, at: int) -> None:
        value[at] = node.prediction()
        if 2 * at + 2 < size:
            split = node.split() if node.subtreeDepth() else None
            if split is not None:
                feature[at], threshold[at] = split.featureIndex(), split.threshold()
            fill(node.leftChild() if split is not None else node, 2 * at + 1)
            fill(node.rightChild() if split is not None else node, 2 * at + 2)

    fill(tree._call_java("rootNode"), 0)
    return feature, threshold, value


def fit_main_text_model(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 0) -> Model:
    """Boosted trees fitted on ``pages`` labelled layouts."""
    rows = []
    for page in labelled_pages(pages, seed):
        nodes, runs = parse(page)
        table = features(nodes, runs)
        main = [0] * len(nodes)
        for owner, text in runs:
            main[owner] += len(text) * bool(nodes[owner].label)
        for at in range(len(nodes) - 1, 0, -1):
            main[nodes[at].parent] += main[at]
        rows += [(float(2 * share > node.chars), Vectors.dense(row))
                 for node, row, share in zip(nodes, table, main) if node.chars]
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(table)
    return [(weight, *_flat(tree, DEPTH)) for weight, tree in zip(fitted.treeWeights, fitted.trees)]


def node_scores(model: Model, table: np.ndarray) -> np.ndarray:
    """Log-odds of main text for each row of features."""
    margin, rows = np.zeros(len(table)), np.arange(len(table))
    for weight, feature, threshold, value in model:
        at = np.zeros(len(table), dtype=np.int64)
        while 2 * at[0] + 2 < len(value):
            at = 2 * at + 1 + (table[rows, feature[at]] > threshold[at])
        margin += weight * value[at]
    return 2 * margin


def main_nodes(nodes: list[Node], scores: np.ndarray) -> np.ndarray:
    """Flags for the nodes of the main text, by the best labelling without contradictions."""
    scores = np.where([node.chars > 0 for node in nodes], np.clip(scores, -4, 4), 0).tolist()
    whole, best = list(scores), [0.0] * len(nodes)  # of the subtree: all main, and at its best; all furniture is minus the first
    for at in range(len(nodes) - 1, -1, -1):
        apart = best[at] - MIXED_COST if nodes[at].children else -np.inf
        best[at] = max(whole[at], -whole[at], apart)
        if nodes[at].parent >= 0:
            whole[nodes[at].parent] += whole[at]
            best[nodes[at].parent] += best[at]
    main = np.zeros(len(nodes), dtype=bool)
    settled = [False] * len(nodes)
    for at, node in enumerate(nodes):
        if node.parent >= 0 and settled[node.parent]:
            main[at], settled[at] = main[node.parent], True
        else:
            settled[at] = best[at] == abs(whole[at])
            main[at] = whole[at] > 0 if settled[at] else scores[at] > 0
    return main


def page_text(model: Model, page: str) -> str:
    """The main text's blocks in page order, joined by one space."""
    nodes, runs = parse(page)
    if not runs:
        return ""
    main = main_nodes(nodes, node_scores(model, features(nodes, runs)))
    return " ".join(text for owner, text in runs if main[owner])


def extract_main_text(pages: DataFrame, model: Model) -> DataFrame:
    """``pages`` with the column ``text`` in place of ``html``.

    A null or empty page, or one without main text, has an empty text.  Repeated
    rows are extracted each.  Other columns are kept.
    """
    pages = pages.drop("text").withColumn("html", F.col("html").cast("string"))
    kept = [name for name in pages.columns if name != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [page_text(model, page or "") for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in kept), pa.array(texts, pa.string())], [*kept, "text"])

    return pages.mapInArrow(run, pages.select(*kept).schema.add("text", "string"))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, fit_main_text_model(spark))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
