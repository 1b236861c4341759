"""Removes long byte strings that occur more than once, by induced suffix sorting.

A seed is chosen in every window of bytes: the leftmost smallest hash of the
short runs in it.  Equal windows have equal seeds at equal places, so the
suffixes that must be compared meet under their seed.  Each shard of seeds
sorts its suffixes by induction: from the order of the suffixes that start one
byte later and the byte in front of them follows, by one pass through 256
buckets, the order of the present ones, and their common prefixes follow from
the later ones' too.  Suffix texts wait on disk, one column for each distance
from the seed, so that a shard may be far larger than memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.llm import textbytes as tb
from gradpath.llm.documents import read_table
from gradpath.llm.repeats import keys_seen_twice, may_repeat

WINDOW_BYTES = 200
SEED_BYTES = 40
SHARDS_PER_PARTITION = 4
MEMORY_BYTES = 32 << 20  # of suffix texts that a shard keeps out of the disk
GROUP_BYTES = 32 << 20  # of texts whose equal stretches are merged before they are sent

_PAD = 0xFF  # never part of UTF-8
_SUFFIXES = "seed long, doc_id long, mark long, first int, before int, text binary, start int, stop int"
_SPANS = "doc_id long, mark long, start int, stop int"


class SuffixColumns:
    """Texts around seeds, kept on disk by column: column c holds byte c of every text."""

    def __init__(self, width: int):
        self.width, self.count, self._blocks, self._bytes = width, 0, [], 0
        self._file = None

    def add(self, rows: np.ndarray) -> None:
        """Adds texts, one in each row of a (count, width) array of bytes."""
        columns = np.ascontiguousarray(rows.T)
        self._bytes += columns.nbytes
        if self._bytes > MEMORY_BYTES:
            self._file = self._file or tempfile.TemporaryFile(prefix="suffixes-")
            place = self._file.seek(0, 2)
            columns.tofile(self._file)
            self._file.flush()
            columns = np.memmap(self._file, np.uint8, "r", place, columns.shape)
        self._blocks.append(columns)
        self.count += len(rows)

    def column(self, at: int) -> np.ndarray:
        return np.concatenate([block[at] for block in self._blocks])


def induced_repeats(
    texts: SuffixColumns, window: int, seed: int, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every text the least and greatest distance before its seed of a repeated window.

    The seed starts at column ``width - window``; a text has windows at the
    distances ``low`` to ``high`` from it.  Without a repeated one its greatest
    distance is -1.
    """
    nearest, farthest = np.full(texts.count, texts.width), np.full(texts.count, -1)
    order = np.arange(texts.count)
    shared = np.zeros(texts.count + 1, dtype=np.int16)  # common prefix of each suffix and the one before
    for column in range(texts.width - 1, -1, -1):
        heads = texts.column(column)[order]
        moved = np.argsort(heads, kind="stable")
        heads, order = heads[moved], order[moved]
        # Neighbours with one head share a byte more than all that lay between them.
        between = np.empty(2 * len(moved), dtype=np.int64)
        between[0], between[2::2], between[1::2] = 0, moved[:-1] + 1, moved + 1
        least = np.minimum.reduceat(shared, between)[::2] + np.int16(1)
        least[0] = 0
        least[1:][heads[1:] != heads[:-1]] = 0
        shared = np.append(least, np.int16(0))
        distance = texts.width - window - column
        if distance < 0:
            continue
        most = np.maximum(shared[:-1], shared[1:])
        repeated = order[most >= window]
        repeated = repeated[(low[repeated] <= distance) & (distance <= high[repeated])]
        nearest[repeated] = np.minimum(nearest[repeated], distance)
        farthest[repeated] = distance
        # A suffix that shares its seed with no other any more has no repeats further on.
        live = np.flatnonzero(most >= distance + seed)
        if len(live) < len(order):
            if not len(live):
                break
            shared = np.append(np.minimum.reduceat(shared[: live[-1] + 1], np.append(0, live[:-1] + 1)), np.int16(0))
            order = order[live]
    return nearest, farthest


def _seeded_windows(texts: tb.Texts, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """(seed key, row, seed place, first and last window start) of every run of windows with one seed."""
    none = np.zeros(0, np.int64)
    runs = tb.window_hashes(tb.byte_codes(texts), seed)
    span = window - seed + 1
    if len(runs) < span:
        return none.view(tb.U64), none, none, none, none
    places = tb.U64((1 << len(runs).bit_length()) - 1)
    least, width = (runs & ~places) | np.arange(len(runs), dtype=tb.U64), 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(runs) - span + 1], least[span - width :])
    place = (least & places).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[: len(place)]
    whole = np.flatnonzero(np.arange(len(place)) + window <= texts.offsets[1:][row])
    if not len(whole):
        return none.view(tb.U64), none, none, none, none
    new = np.concatenate([[True], (place[whole][1:] != place[whole][:-1]) | (row[whole][1:] != row[whole][:-1])])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(whole)) - 1
    at = place[whole[heads]]
    return runs[at], row[whole[heads]], at, whole[heads], whole[tails]


def _groups(slices: Iterator[tb.Texts]) -> Iterator[list[tb.Texts]]:
    """The slices in lists of about ``GROUP_BYTES``."""
    group, held = [], 0
    for texts in slices:
        group.append(texts)
        held += len(texts.data)
        if held >= GROUP_BYTES:
            yield group
            group, held = [], 0
    if group:
        yield group


def repeated_spans(documents: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """(doc_id, mark, start, stop): byte spans covered by windows that also start elsewhere.

    ``documents`` has doc_id, mark (which tells rows with one doc_id apart) and text.
    """
    shards = SHARDS_PER_PARTITION * documents.rdd.getNumPartitions()
    width = 2 * window - seed

    def seeds(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in tb.slices(batch.column("text")):
            yield _seeded_windows(texts, window, seed)[0]

    shared = keys_seen_twice(documents, seeds)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _SUFFIXES.split(", ")]
        for batch in batches:
            doc_ids, marks = batch.column("doc_id").to_numpy(), batch.column("mark").to_numpy()
            for group in _groups(tb.slices(batch.column("text"))):
                found = []
                for texts in group:
                    runs = _seeded_windows(texts, window, seed)
                    again = may_repeat(shared.value, runs[0])
                    keys, row, at, first, last = (x[again] for x in runs)
                    stretch = (
                        tb.overlapping_hashes(texts, first, last + window) + tb.mix((at - first).astype(tb.U64))
                        if len(keys) else keys)
                    found.append((keys, row, at, first, last, stretch))
                # Of equal stretches in a group one is sent; all of them, that one too, are repeats already.
                _, one, place, copies = np.unique(
                    np.concatenate([x[-1] for x in found]), return_index=True, return_inverse=True, return_counts=True)
                all_known, all_twin = np.ones(len(place), dtype=bool), copies[place] > 1
                all_known[one] = False
                cuts = np.cumsum([len(x[0]) for x in found])[:-1]
                for texts, runs, known, twin in zip(group, found, np.split(all_known, cuts), np.split(all_twin, cuts)):
                    keys, row, at, first, last, _ = runs
                    if not len(keys):
                        continue
                    begin = texts.offsets[row]
                    sizes = np.where(known, 0, last + window - first)
                    bounds = np.concatenate([[0], np.cumsum(sizes)])
                    data = texts.data[np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], sizes)]
                    spread_keys = np.where(known, tb.mix(keys + np.arange(len(keys), dtype=tb.U64)), keys)
                    integers = lambda x: pa.array(x.astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(spread_keys.view(np.int64)), pa.array(doc_ids[texts.first_row + row]),
                         pa.array(marks[texts.first_row + row]), integers(first - begin), integers(at - first),
                         tb.binary_column(data, bounds),
                         integers(np.where(twin, first - begin, 0)), integers(np.where(twin, last + window - begin, 0))], names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, kept = SuffixColumns(width), []
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            decided = np.flatnonzero(column["stop"].to_numpy() > 0)
            if len(decided):
                yield batch.select(["doc_id", "mark", "start", "stop"]).take(pa.array(decided))
            for part in tb.slices(column["text"]):
                sizes = np.diff(part.offsets)
                own = np.flatnonzero(sizes)
                if not len(own):
                    continue
                first, before, doc, mark = (
                    column[x].to_numpy()[part.first_row + own] for x in ("first", "before", "doc_id", "mark"))
                rows = np.full((len(own), width), _PAD, dtype=np.uint8)
                at = np.arange(len(part.data)) - np.repeat(part.offsets[own], sizes[own])
                rows[np.repeat(np.arange(len(own)), sizes[own]), at + np.repeat(width - window - before, sizes[own])] = part.data
                texts.add(rows)
                kept.append((doc, mark, first + before, before, before + window - sizes[own]))
        if not kept:
            return
        doc, mark, at, high, low = (np.concatenate(x) for x in zip(*kept))
        nearest, farthest = induced_repeats(texts, window, seed, low, high)
        found = np.flatnonzero(farthest >= 0)
        for start in range(0, len(found), 50_000):
            own = found[start : start + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[own]), pa.array(mark[own]), pa.array((at - farthest)[own].astype(np.int32)),
                 pa.array((at - nearest + window)[own].astype(np.int32))], ["doc_id", "mark", "start", "stop"])

    return documents.mapInArrow(spread, _SUFFIXES).repartition(shards, "seed").mapInArrow(sort, _SPANS)


def remove_repeated_substrings(
    documents: DataFrame, window: int = WINDOW_BYTES, seed: int = SEED_BYTES
) -> DataFrame:
    """doc_id, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``window`` bytes that covers it also starts
    elsewhere, in the same document or another.  ``n_spans`` counts the maximal
    removed runs.  A null text has no bytes.  Repeated rows repeat each other.
    Rows without a doc_id lose nothing and make nothing go.  Other columns are
    dropped.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("mark", F.xxhash64("text"))
    spans = (
        repeated_spans(rows.where("doc_id is not null"), window, seed)
        .groupBy("doc_id", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    )

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tb.slices(batch.column("text")):
                own = batch.slice(texts.first_row, len(texts))
                change = np.zeros(len(texts.data) + 1, dtype=np.int64)
                for name, sign in (("starts", 1), ("stops", -1)):
                    lists = own.column(name)
                    row = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy())
                    at = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                    change += sign * np.bincount(at + texts.offsets[row], minlength=len(change))
                gone = np.cumsum(change)[:-1] > 0
                new = gone.copy()
                new[1:] &= ~gone[:-1]
                heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
                new[heads] = gone[heads]
                count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[texts.offsets])
                kept = np.concatenate([[0], np.cumsum(~gone)])[texts.offsets]
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), tb.binary_column(texts.data[~gone], kept),
                     pa.array(np.diff(texts.offsets)), pa.array(count(gone)), pa.array(count(new))],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return rows.join(spans, ["doc_id", "mark"], "left").mapInArrow(
        rewrite, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts and the digest of what is left of every document."""
    kept = remove_repeated_substrings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
