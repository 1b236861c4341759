"""Removes lines that several documents share, keeping one occurrence of each.

Two Bloom filters find the lines that may repeat; only those are shuffled, to
count their documents exactly and choose the one that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.llm import textbytes as tb
from gradpath.llm.documents import read_table, with_others_apart
from gradpath.llm.repeats import keys_seen_twice, may_repeat
from gradpath.llm.scratch import stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3
_SECOND = tb.U64(0xA0761D6478BD642F)


def _line_keys(texts: tb.Texts, min_chars: int) -> tuple[tb.Lines, np.ndarray, np.ndarray]:
    """(lines, key of each line, is it long enough to count)."""
    lines = tb.lines(texts)
    starts, ends = tb.trimmed(texts, lines)
    points = tb.code_points(texts)
    return lines, tb.span_hashes(texts, starts, ends, lower=True), points[ends] - points[starts] >= min_chars


def _distinct_keys(texts: tb.Texts, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, row) of every distinct long line of each row."""
    lines, keys, counted = _line_keys(texts, min_chars)
    rows = np.repeat(np.arange(len(texts)), np.diff(lines.rows))[counted]
    keys = keys[counted]
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], rows[new]


def deduplicate_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``documents`` with ``text`` rewritten, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line stripped of ASCII white space, with A-Z lower-cased.
    Keys of at least ``min_chars`` code points in at least ``min_documents``
    documents stay only in the largest doc_id that holds them, there on every
    line.  A null text counts as one empty line and becomes empty.  Rows that
    share a doc_id count as one document.  Rows without a doc_id stay as they
    are and count for nothing.  Other columns are kept, except that the two new
    ones replace columns of their names.
    """
    return with_others_apart(
        documents, ("doc_id", "text"), lambda rows: _deduplicated(rows, min_chars, min_documents), ("n_lines", "n_dropped"))


def _deduplicated(documents: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    ids = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in tb.slices(batch.column("text")):
            yield _distinct_keys(texts, min_chars)[0]

    suspects = keys_seen_twice(ids, keys)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for texts in tb.slices(batch.column("text")):
                found, rows = _distinct_keys(texts, min_chars)
                again = may_repeat(suspects.value, found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[again].view(np.int64)), pa.array(doc_ids[texts.first_row + rows[again]])],
                    ["line", "doc_id"])

    held = ids.mapInArrow(occurrences, "line long, doc_id long")
    # Stored, so that the join knows its size and can split the occurrences of a very common line.
    shared = stored(
        held.groupBy("line", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )
    dropped = (
        held.join(shared, "line").where("doc_id < keeper")
        .groupBy("doc_id").agg(F.collect_set("line").alias("_dropped_lines"))
    )

    schema = documents.withColumn("text", F.col("text").cast("string")).schema
    names = [field.name for field in schema]
    out = schema.add("n_lines", "long").add("n_dropped", "long")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tb.slices(batch.column("text")):
                rows = batch.slice(texts.first_row, len(texts))
                lines, found, counted = _line_keys(texts, min_chars)
                row = np.repeat(np.arange(len(texts)), np.diff(lines.rows))
                lists = rows.column("_dropped_lines")
                flat = lists.flatten().to_numpy(zero_copy_only=False).view(tb.U64)
                owner = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy())
                # A line goes if its key is among its own row's.
                salt = lambda r: tb.mix(r.astype(tb.U64) + _SECOND)
                gone = counted & np.isin(found ^ salt(row), flat ^ salt(owner))
                text = tb.joined_spans(texts, lines.starts[~gone], lines.ends[~gone], row[~gone], b"\n")
                counts = np.add.reduceat(gone.astype(np.int64), lines.rows[:-1])
                columns = [text if name == "text" else rows.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.diff(lines.rows)), pa.array(counts)], [*names, "n_lines", "n_dropped"])

    return (
        documents.withColumn("text", F.col("text").cast("string"))
        .join(dropped, "doc_id", "left").select(*names, "_dropped_lines")
        .mapInArrow(rewrite, out)
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every document."""
    kept = deduplicate_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
