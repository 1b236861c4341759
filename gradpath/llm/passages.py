"""Removes passages that an earlier document already holds, by seed and extend.

Winnowing picks a seed in every window of words: the smallest hash of the short
runs inside it.  Equal windows have equal seeds, so only windows around seeds
that several documents hold are extended and compared.  Neighbouring matches
join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.llm import textbytes as tb
from gradpath.llm.documents import read_table
from gradpath.llm.repeats import keys_seen_twice, may_repeat

WINDOW_WORDS = 13
SEED_WORDS = 5
BUCKETS_PER_PARTITION = 4  # keeps what meets in one task well below an input partition

# A batch's windows of one bucket.  Those of document k are the next counts[k]
# entries; with ``decided`` they are known repeats and only need passing on.
_WINDOWS = "bucket int, decided boolean, doc_ids binary, marks binary, counts binary, at binary, windows binary"


def _seeds(words: tb.Words, window: int, seed: int) -> np.ndarray:
    """The seed of the window that starts at each word: its smallest run of ``seed`` words."""
    runs = tb.mix(words.windows(seed)[0])
    least, width = runs, 1
    span = window - seed + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(runs) - span + 1], least[span - width :])


def _windows(texts: tb.Texts, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """(hash, seed, row, word place) of every window that lies in one row."""
    words = tb.words(texts)
    hashes, whole = words.windows(window)
    if not len(hashes):
        return hashes, hashes, np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = words.row_of_word()[: len(hashes)][whole]
    at = np.flatnonzero(whole) - words.rows[row]
    return hashes[whole], _seeds(words, window, seed)[whole], row, at


def _packed(bucket: int, decided: bool, doc: np.ndarray, mark: np.ndarray, at: np.ndarray, windows: np.ndarray) -> tuple:
    """A row of ``_WINDOWS``; entries come sorted by document."""
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])]))
    counts = np.diff(np.append(new, len(doc))).astype(np.uint32)
    return (bucket, decided, doc[new].tobytes(), mark[new].tobytes(), counts.tobytes(),
            at.astype(np.uint32).tobytes(), b"" if decided else windows.tobytes())


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.bool_(), *[pa.binary()] * 5]
    names = [field.split()[0] for field in _WINDOWS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)


def _by_document(doc: np.ndarray, mark: np.ndarray, at: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Known repeats, packed by a hash of their document."""
    bucket = (tb.mix(doc.astype(tb.U64)) % tb.U64(buckets)).astype(np.int64)
    order = np.lexsort((at, mark, doc, bucket))
    parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    return _rows([_packed(int(bucket[own[0]]), True, doc[own], mark[own], at[own], at[:0]) for own in parts])


def _unpacked(batches: list[pa.RecordBatch] | Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """(document, mark, place, window) of every entry of a partition."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, tb.U64))]
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.frombuffer(row["counts"], np.uint32)
            parts.append((
                np.repeat(np.frombuffer(row["doc_ids"], np.int64), counts),
                np.repeat(np.frombuffer(row["marks"], np.int64), counts),
                np.frombuffer(row["at"], np.uint32), np.frombuffer(row["windows"], tb.U64)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _later_holders(windows: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Flags for entries whose window a smaller document holds."""
    order = np.lexsort((doc, windows))
    new = np.ones(len(order), dtype=bool)
    new[1:] = windows[order][1:] != windows[order][:-1]
    smallest = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.zeros(len(order), dtype=bool)
    later[order] = doc[order] > smallest
    return later


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """(doc_id, mark, places): word places where a window starts that a smaller doc_id also holds.

    ``documents`` has doc_id, mark (a hash of the text that tells rows with one doc_id apart) and text.
    """
    buckets = BUCKETS_PER_PARTITION * documents.rdd.getNumPartitions()

    def seeds(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in tb.slices(batch.column("text")):
            _, found, row, _ = _windows(texts, window, seed)
            order = np.lexsort((found, row))
            found, row = found[order], row[order]
            new = np.ones(len(found), dtype=bool)
            new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
            yield tb.mix(found[new])

    shared = keys_seen_twice(documents, seeds)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, marks = batch.column("doc_id").to_numpy(), batch.column("mark").to_numpy()
            parts = []
            for texts in tb.slices(batch.column("text")):
                hashes, found, row, at = _windows(texts, window, seed)
                again = may_repeat(shared.value, tb.mix(found))
                parts.append((hashes[again], texts.first_row + row[again], at[again]))
            hashes, row, at = (np.concatenate(x) for x in zip(*parts))
            if not len(hashes):
                continue
            doc, mark = doc_ids[row], marks[row]
            # What this batch decides by itself needs no comparison elsewhere, so
            # a window that countless documents hold is sent once from each batch.
            later = _later_holders(hashes, doc)
            if later.any():
                yield _by_document(doc[later], mark[later], at[later], buckets)
            doc, mark, at, hashes = (x[~later] for x in (doc, mark, at, hashes))
            bucket = (tb.mix(hashes) % tb.U64(buckets)).astype(np.int64)
            order = np.lexsort((at, mark, doc, bucket))
            parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
            yield _rows([_packed(int(bucket[own[0]]), False, doc[own], mark[own], at[own], hashes[own]) for own in parts])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        undecided = []
        for batch in batches:
            yield batch.filter(batch.column("decided"))
            undecided.append(batch.filter(pc.invert(batch.column("decided"))))
        doc, mark, at, windows = _unpacked(undecided)
        later = _later_holders(windows, doc)
        if later.any():
            yield _by_document(doc[later], mark[later], at[later], buckets)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, mark, at, _ = _unpacked(batches)
        order = np.lexsort((at, mark, doc))
        doc, mark, at = doc[order], mark[order], at[order]
        new = np.flatnonzero(np.concatenate([[len(doc) > 0], (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])]))
        places = pa.ListArray.from_arrays(pa.array(np.append(new, len(doc)), pa.int32()), pa.array(at.astype(np.int32)))
        for start in range(0, len(new), 10_000):
            part = slice(start, start + 10_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[new][part]), pa.array(mark[new][part]), places[part]], ["doc_id", "mark", "places"])

    sent = documents.mapInArrow(spread, _WINDOWS)
    return (
        sent.repartition(buckets, "bucket").mapInArrow(compare, _WINDOWS)
        .repartition(buckets, "bucket").mapInArrow(gather, "doc_id long, mark long, places array<int>")
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS
) -> DataFrame:
    """doc_id, ``text`` without repeated words, ``n_words`` and ``n_removed``.

    A word goes if a window of ``window`` words that covers it also starts in a
    document with a smaller doc_id.  The words left are joined by one space.  A
    null text has no words.  Rows that share a doc_id never repeat each other.
    Rows without a doc_id lose nothing and make nothing go.  Other columns are
    dropped.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("mark", F.xxhash64("text"))
    found = (
        repeated_windows(rows.where("doc_id is not null"), window, seed)
        .groupBy("doc_id", "mark").agg(F.flatten(F.collect_list("places")).alias("places"))
    )

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tb.slices(batch.column("text")):
                own = batch.slice(texts.first_row, len(texts))
                words = tb.words(texts)
                lists = own.column("places")
                at = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                at += np.repeat(words.rows[:-1], lists.value_lengths().fill_null(0).to_numpy())
                at = np.unique(at)  # rows that are exact copies list their places twice
                change = np.bincount(at, minlength=len(words.starts) + window + 1)
                change -= np.bincount(at + window, minlength=len(change))[: len(change)]
                kept = np.cumsum(change)[: len(words.starts)] == 0
                text = tb.joined_spans(texts, words.starts[kept], words.ends[kept], words.row_of_word()[kept], b" ")
                running = np.concatenate([[0], np.cumsum(~kept)])
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), text, pa.array(np.diff(words.rows)), pa.array(np.diff(running[words.rows]))],
                    ["doc_id", "text", "n_words", "n_removed"])

    return rows.join(found, ["doc_id", "mark"], "left").mapInArrow(
        rewrite, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and the digest of what is left of every document."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
