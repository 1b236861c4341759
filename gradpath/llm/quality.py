"""Quality rules with cross-document line frequency.

Lines that many different documents of one source carry are page furniture and
leave the text.  A document that consists mostly of such lines is depleted and
rejected, as are very short and very repetitive documents.  A Bloom filter of
the furniture finds the documents that may hold some; only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gradpath.llm import textbytes as tb
from gradpath.llm.documents import read_table, with_others_apart
from gradpath.llm.repeats import keys_seen_twice, may_repeat
from gradpath.llm.scratch import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # words in three-word runs that occur twice or more
LINE_LIMIT = 50  # different documents of a source that make a line furniture
MIN_LEFT_PERCENT = 30  # words that must be left without such lines

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "furniture_words"]


def _per_row(flags_or_counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags_or_counts, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for keys that equal an earlier one, and for keys that occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order], shared[order] = same[:-1], same[:-1] | same[1:]
    return later, shared


@dataclass
class _SourceLines:
    """Lines with their row, number of words and key, which stands for source and lower-cased words."""

    spans: tb.Lines
    rows: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray


def _source_lines(texts: tb.Texts, sources: pa.Array, words: tb.Words, folded: np.ndarray) -> _SourceLines:
    """``folded`` has the hashes of the lower-cased words."""
    spans = tb.lines(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(spans.rows))
    first, last = np.searchsorted(words.starts, np.stack([spans.starts, spans.ends]))
    used = last > first
    (names,) = tb.slices(sources, 1 << 40)
    names = tb.mix(tb.span_hashes(names, names.offsets[:-1], names.offsets[1:]) + tb.U64(1))
    keys = np.zeros(len(rows), dtype=tb.U64)
    keys[used] = tb.mix(tb.sequence_hashes(folded, np.append(first[used], len(folded))) + names[rows[used]])
    return _SourceLines(spans, rows, last - first, keys)


def _measure(texts: tb.Texts, sources: pa.Array) -> tuple[list[np.ndarray], _SourceLines]:
    """(all measures but the furniture words, lines)."""
    words = tb.words(texts)
    n_words, row = np.diff(words.rows), words.row_of_word()
    points = tb.code_points(texts)
    word_chars = _per_row(points[words.ends] - points[words.starts], words.rows)
    n_symbols = _per_row(_SYMBOLS[texts.data], texts.offsets)

    runs, whole = words.windows(3)
    runs = np.where(whole, tb.mix(runs + row[: len(runs)].astype(tb.U64)), tb.U64(0))
    _, shared = _seen_before(runs)
    shared &= whole
    covered = np.zeros(len(words.starts), dtype=bool)
    for k in range(3 if len(runs) else 0):
        covered[k : k + len(runs)] |= shared

    lines = _source_lines(texts, sources, words, tb.span_hashes(texts, words.starts, words.ends, lower=True))
    exact = tb.mix(tb.span_hashes(texts, lines.spans.starts, lines.spans.ends) + lines.rows.astype(tb.U64))
    used = lines.sizes > 0
    repeats = np.zeros(len(exact), dtype=bool)
    repeats[used], _ = _seen_before(exact[used])
    return [n_words, word_chars, n_symbols, _per_row(repeats, lines.spans.rows), _per_row(covered, words.rows)], lines


def _lines_of(batch: pa.RecordBatch) -> Iterator[tuple[tb.Texts, _SourceLines]]:
    for texts in tb.slices(batch.column("text")):
        words = tb.words(texts, lower=True)
        yield texts, _source_lines(texts, batch.column("source").slice(texts.first_row, len(texts)), words, words.hashes)


def judge_documents(
    documents: DataFrame,
    line_limit: int = LINE_LIMIT,
    min_left_percent: int = MIN_LEFT_PERCENT,
) -> DataFrame:
    """``documents`` without furniture lines, their measures, ``base_failed``, ``furniture_words`` and ``kept``.

    Needs doc_id, text and source; other columns are kept, except that the new
    ones replace columns of their names.  The measures are those of the whole text.  A line, compared by its lower-cased words, is
    furniture if at least ``line_limit`` documents of the source hold it; exact
    copies of a text count once.  A null or empty text has no words and fails.
    A null source counts as an empty one.  Each row is judged by itself, also if
    its doc_id is repeated.  Rows without a doc_id count for nothing, keep their
    lines and are judged by the base rules alone.
    """
    return with_others_apart(
        documents, ("doc_id", "text", "source"), lambda rows: _judged(rows, line_limit, min_left_percent),
        (*_MEASURES, "base_failed", "kept"))


def _judged(documents: DataFrame, line_limit: int, min_left_percent: int) -> DataFrame:
    rows = documents.withColumns({
        "doc_id": F.col("doc_id").cast("long"), "source": F.col("source").cast("string"),
        "text": F.col("text").cast("string")})
    names = rows.columns
    marked = rows.withColumn("_mark", F.xxhash64("text"))
    known = marked.where("doc_id is not null").select("doc_id", "source", "text", "_mark")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("_mark").to_numpy()
            for texts, lines in _lines_of(batch):
                used = lines.sizes > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines.keys[used].view(np.int64)), pa.array(marks[texts.first_row + lines.rows[used]])],
                    ["line", "mark"])

    # Stored, so that the join knows its size and can split the documents of a very common line.
    furniture = stored(
        known.mapInArrow(holders, "line long, mark long").distinct()
        .groupBy("line").agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= line_limit).select("line")
    )

    def twice(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Each line is there once, but the filter holds what it sees twice."""
        yield np.repeat(batch.column("line").to_numpy().view(tb.U64), 2)

    common = keys_seen_twice(furniture, twice)

    def suspects(lines: _SourceLines) -> np.ndarray:
        return may_repeat(common.value, lines.keys) & (lines.sizes > 0)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, lines in _lines_of(batch):
                own = suspects(lines)
                at = pa.array(texts.first_row + lines.rows[own])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("_mark").take(at),
                     pa.array(lines.keys[own].view(np.int64))], ["doc_id", "_mark", "line"])

    lost = (
        known.mapInArrow(found, "doc_id long, _mark long, line long").join(furniture, "line")
        .groupBy("doc_id", "_mark").agg(F.collect_set("line").alias("_furniture"))
    )

    def carriers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = [_per_row(suspects(lines), lines.spans.rows) > 0 for _, lines in _lines_of(batch)]
            if flags:
                yield batch.filter(pa.array(np.concatenate(flags)))

    def judged(part: pa.RecordBatch, text: pa.Array, measures: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*(text if name == "text" else part.column(name) for name in names),
             *(pa.array(x.astype(np.int64)) for x in measures)], [*names, *_MEASURES])

    def measure_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows that ``carriers`` leaves out."""
        for batch in batches:
            for texts in tb.slices(batch.column("text")):
                part = batch.slice(texts.first_row, len(texts))
                measures, lines = _measure(texts, part.column("source"))
                other = _per_row(suspects(lines), lines.spans.rows) == 0
                other |= part.column("doc_id").is_null().to_numpy(zero_copy_only=False)
                yield judged(part, part.column("text"), [*measures, np.zeros(len(texts))]).filter(pa.array(other))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tb.slices(batch.column("text")):
                part = batch.slice(texts.first_row, len(texts))
                measures, lines = _measure(texts, part.column("source"))
                lists = part.column("_furniture")
                flat = lists.flatten().to_numpy(zero_copy_only=False).view(tb.U64)
                # The keys name the source, so a line that is furniture for one row is so for all that hold it.
                gone = np.isin(lines.keys, flat) & (lines.sizes > 0)
                text = tb.joined_spans(
                    texts, lines.spans.starts[~gone], lines.spans.ends[~gone], lines.rows[~gone], b"\n")
                yield judged(part, text, [*measures, _per_row(np.where(gone, lines.sizes, 0), lines.spans.rows)])

    schema = StructType([*rows.schema, *(StructField(name, LongType()) for name in _MEASURES)])
    held = marked.where("doc_id is not null").mapInArrow(carriers, marked.schema)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("furniture_words")
    return (
        rows.mapInArrow(measure_others, schema)
        .union(held.join(lost, ["doc_id", "_mark"], "left").select(*names, "_furniture").mapInArrow(clean, schema))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (100 * left >= min_left_percent * F.col("n_words")))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures, verdict and text without furniture lines of every document."""
    return judge_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "furniture_words", "text",
    )
