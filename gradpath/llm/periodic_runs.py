"""Finds stretches of words that repeat with a period, and keeps one period of each.

Scraped tables, menus and looping generators repeat a few words or whole
paragraphs back to back.  A *run* is a stretch that equals itself moved by its
period and cannot be made longer.  Every run of period p covers a neighbouring
pair of points on the grid 0, p, 2p, ..., so only those pairs are looked at:
about n log n for n words.  How far two places agree is read from the sorted
suffixes of a difference cover: any two places reach sampled ones together
after a few words, and a sparse table of common prefixes answers the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradpath.llm import textbytes as tb

MIN_WORDS = 12  # shortest run
RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"

_BLOCK = 13
_COVER = np.array([0, 1, 3, 9])  # every difference modulo 13 is one of two members
_SHORT_PERIODS = 1024  # up to here all texts of a batch are searched at once
_HELD_PAIRS = 1 << 19


def _steps_to_cover() -> np.ndarray:
    """Entry (a, b): how many steps bring places that are a and b modulo 13 to sampled places."""
    a, b, step = np.ogrid[:_BLOCK, :_BLOCK, :_BLOCK]
    reached = np.isin((a + step) % _BLOCK, _COVER) & np.isin((b + step) % _BLOCK, _COVER)
    return reached.argmax(axis=2)


_STEPS = _steps_to_cover()


def _equal_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
    """For how many words places ``a`` and ``b`` agree, up to ``most``; backwards if ``step`` is -1."""
    equal = np.zeros(len(a), dtype=np.int64)
    left = np.flatnonzero(most > 0)
    while len(left):
        moved = step * equal[left]
        left = left[words[a[left] + moved] == words[b[left] + moved]]
        equal[left] += 1
        left = left[equal[left] < most[left]]
    return equal


class _Agreement:
    """For how many words the texts at two places of one document agree, reading forwards."""

    def __init__(self, words: np.ndarray, stops: np.ndarray):
        """``stops`` holds, for every word, where its document ends."""
        self.words, self.stops = words, stops
        n = len(words)
        places = np.flatnonzero(np.isin(np.arange(n) % _BLOCK, _COVER))
        self.sample = np.zeros(n, dtype=np.int64)
        self.sample[places] = np.arange(len(places))

        # Each level names blocks twice as long.  A block belongs to its document, and
        # made-up words behind the last one tell the last blocks apart.
        behind = tb.mix(np.arange(1, _BLOCK + 1, dtype=tb.U64))
        blocks = tb.window_hashes(np.concatenate([words, behind]), _BLOCK)[places]
        levels = [np.unique(blocks + tb.mix(stops[places].astype(tb.U64)), return_inverse=True)[1]]
        while levels[-1].max() + 1 < len(places):
            names, width = levels[-1], _BLOCK << (len(levels) - 1)
            pairs = names * (len(places) + 1) + self._names_at(names, places + width)
            levels.append(np.unique(pairs, return_inverse=True)[1])
        order = np.argsort(levels[-1])
        self.rank = levels[-1]

        left, right = places[order[:-1]], places[order[1:]]
        shared = np.zeros(len(left), dtype=np.int64)
        for k in reversed(range(len(levels))):
            name = self._names_at(levels[k], left + shared)
            same = (name > 0) & (name == self._names_at(levels[k], right + shared))
            shared[same] += _BLOCK << k
        self.table = [shared]
        while 2 ** len(self.table) <= len(shared):
            last, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _names_at(self, names: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Names of the blocks at sampled places, from 1; 0 behind the last word."""
        found = np.zeros(len(places), dtype=np.int64)
        inside = places < len(self.sample)
        found[inside] = names[self.sample[places[inside]]] + 1
        return found

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from places ``a`` < ``b`` on, to the end of their document at most."""
        room = self.stops[b] - b
        steps = _STEPS[a % _BLOCK, b % _BLOCK]
        equal = _equal_words(self.words, a, b, np.minimum(steps, room))
        far = np.flatnonzero((equal == steps) & (steps < room))
        a, b, room = a[far] + steps[far], b[far] + steps[far], room[far] - steps[far]
        ranks = np.sort([self.rank[self.sample[a]], self.rank[self.sample[b]]], axis=0)
        level = np.frexp(ranks[1] - ranks[0])[1] - 1
        shared = np.empty(len(far), dtype=np.int64)
        for k in np.unique(level):
            low, high = ranks[:, level == k]
            shared[level == k] = np.minimum(self.table[k][low], self.table[k][high - 2**k])
        shared = np.minimum(shared, room)
        rest = _equal_words(self.words, a + shared, b + shared, np.minimum(_BLOCK, room - shared))
        equal[far] += shared + rest
        return equal


def _needed(period: np.ndarray | int, min_words: int) -> np.ndarray | int:
    """How many neighbouring words of a run equal the word a period later."""
    return np.maximum(period, min_words - period)


def _equal_pairs(words: np.ndarray, bounds: np.ndarray, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods) of equal words a period apart on the period's grid.

    Documents lie between ``bounds``, the longest first.
    """
    sizes = np.diff(bounds)
    longest = int(sizes[0]) if len(sizes) else 0
    for period in range(1, min(longest // 2, _SHORT_PERIODS) + 1):
        stop = bounds[np.searchsorted(-sizes, -max(2 * period, min_words), side="right")]
        step = int(_needed(period, min_words))
        places = step * np.flatnonzero(words[: max(stop - period, 0) : step] == words[period:stop:step])
        yield places, np.full(len(places), period)
    for start, size in zip(bounds[:-1], sizes):
        if size // 2 <= _SHORT_PERIODS:
            break
        for k in range(size // _SHORT_PERIODS):
            periods = np.arange(_SHORT_PERIODS + 1, min(size // 2, (size - 1) // (k + 1)) + 1)
            places = start + k * periods
            same = words[places] == words[places + periods]
            yield places[same], periods[same]


def _gathered(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part[0])
        if count >= _HELD_PAIRS:
            yield tuple(np.concatenate(x) for x in zip(*held))
            held, count = [], 0
    if count:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of the runs (start, length, period) with equal bounds the one of smallest period, in order."""
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs (start, length, period) of at least ``min_words`` words and two periods.

    ``words`` are 64-bit hashes; document k lies between ``bounds[k]`` and
    ``bounds[k + 1]``, and no run crosses these.  Starts count from the first word of all.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    sorted_bounds = np.concatenate([[0], np.cumsum(sizes[order])])
    moved = np.repeat(bounds[:-1][order] - sorted_bounds[:-1], sizes[order])
    words = words[np.arange(len(words)) + moved]
    begins = np.repeat(sorted_bounds[:-1], sizes[order])
    stops = np.repeat(sorted_bounds[1:], sizes[order])
    found = np.zeros((0, 3), dtype=np.int64)
    n, forwards, backwards = len(words), None, None
    for places, periods in _gathered(_equal_pairs(words, sorted_bounds, min_words)):
        inside = places + periods < stops[places]
        places, periods = places[inside], periods[inside]
        later, needed = places + periods, _needed(periods, min_words)
        # Most pairs agree for a word or two only, which needs no index.
        close = _equal_words(words, places, later, np.minimum(stops[places] - later, _BLOCK))
        close += _equal_words(words, places - 1, later - 1, np.minimum(places - begins[places], _BLOCK), -1)
        promising = close >= np.minimum(needed, _BLOCK)
        if not promising.any():
            continue
        places, later, periods, needed = (x[promising] for x in (places, later, periods, needed))
        if forwards is None:
            forwards, backwards = _Agreement(words, stops), _Agreement(words[::-1], n - begins[::-1])
        equal, before = forwards.lengths(places, later), np.zeros(len(places), dtype=np.int64)
        inner = places > begins[places]
        before[inner] = backwards.lengths(n - later[inner], n - places[inner])
        equal += before
        runs = np.stack([places - before, equal + periods, periods], axis=1)[equal >= needed]
        found = _smallest_periods(np.concatenate([found, runs]))
    found[:, 0] += moved[found[:, 0]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with ``runs``, and in ``text`` each run cut down to its first period.

    Words are separated by ASCII white space.  ``runs`` lists every stretch of
    at least ``min_words`` words and two periods (first word's number from 0,
    words, smallest period), by start, then period.  A word goes if any run
    holds it behind that run's first period; the others are joined by one space.
    Needs ``text``; other columns are kept, but for one called ``runs``, which is
    replaced.  A null, empty or blank text has no runs and becomes empty.  Rows
    are handled one by one, so repeated rows and keys stay.
    """
    documents = documents.withColumns({"text": F.col("text").cast("string"), "runs": F.lit(None).cast(RUN_TYPE)})
    schema: StructType = documents.schema

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in tb.slices(batch.column("text")):
                part = batch.slice(texts.first_row, len(texts))
                words = tb.words(texts)
                runs = find_runs(words.hashes, words.rows, min_words)
                edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(edges[:-1]) == 0
                text = tb.joined_spans(
                    texts, words.starts[kept], words.ends[kept], words.row_of_word()[kept], b" ")
                bounds = np.searchsorted(runs[:, 0], words.rows)
                bounds[-1] = len(runs)
                runs[:, 0] -= np.repeat(words.rows[:-1], np.diff(bounds))
                structs = pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(x)) for x in runs.T], ["start", "length", "period"])
                own = {"text": text, "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)}
                yield pa.RecordBatch.from_arrays(
                    [own.get(name, column) for name, column in zip(schema.names, part.columns)], schema.names)

    return documents.mapInArrow(collapse, schema)


def run_report(collapsed: DataFrame) -> DataFrame:
    """One row per document of ``collapse_runs``: its runs, the longest one and digests of the result.

    Of equally long runs the first counts, then the one of smallest period; all
    four of its columns are null if there is none.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    listed = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return collapsed.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
