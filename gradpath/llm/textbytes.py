"""Vectorised word, shingle and window hashing over Arrow string columns.

A batch of texts is one UTF-8 buffer with offsets, so words are found and
hashed for the whole batch with a few NumPy passes and no Python string per
word.  Words are maximal runs of bytes other than space and U+0009..U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 2 << 20  # text handled at once, so temporary arrays stay small

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_GOLDEN = U64(0x9E3779B97F4A7C15)
_MULTIPLIER = U64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values; equal inputs give equal outputs."""
    values = (values ^ (values >> U64(32))) * _MULTIPLIER
    return (values ^ (values >> U64(32))) * _MULTIPLIER


_BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * _GOLDEN)
_LOWER_CODES = _BYTE_CODES[_LOWER]


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring 64-bit values, by doubling."""
    if size < 1 or len(values) < size:
        return np.zeros(0, dtype=U64)
    done, taken, power, width = None, 0, values, 1
    while True:
        if size & width:
            if done is None:
                done = power
            else:
                n = len(values) - taken - width + 1
                done = mix(done[:n] + _GOLDEN) + power[taken : taken + n]
            taken += width
        if taken == size:
            return done
        n = len(power) - width
        power = mix(power[:n]) + power[width : width + n]
        width *= 2


@dataclass
class Texts:
    """A slice of texts: row i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word k is ``data[starts[k]:ends[k]]``; row i has words ``rows[i]..rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash, in_one_row) of the window of ``size`` words at each word index."""
        hashes = window_hashes(self.hashes, size)
        row_end = np.repeat(self.rows[1:], np.diff(self.rows))[: len(hashes)]
        return hashes, np.arange(len(hashes)) + size <= row_end


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts (null: empty) in slices of about ``most`` bytes of whole rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
        last = min(last, len(column))
        yield Texts(row, everything[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row])
        row = last


def span_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of each byte span; the spans are in order and don't overlap."""
    lengths = ends - starts
    hashes = np.zeros(len(starts), dtype=U64)
    full = lengths > 0
    if not full.any():
        return hashes
    sizes = lengths[full]
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(firsts, sizes)
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[texts.data[place + np.repeat(starts[full], sizes)]]
    # Each byte's code is weighed by its place in the span.
    codes *= _place_weights(int(sizes.max()))[place]
    hashes[full] = mix(np.add.reduceat(codes, firsts) + sizes.astype(U64))
    return hashes


def _place_weights(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=U64) * _MULTIPLIER) | U64(1)


def sequence_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[bounds[i]:bounds[i + 1]]``; 0 for an empty run."""
    sizes = np.diff(bounds)
    hashes = np.zeros(len(sizes), dtype=U64)
    full = sizes > 0
    if full.any():
        place = np.arange(bounds[0], bounds[-1]) - np.repeat(bounds[:-1], sizes)
        weighed = mix(values[bounds[0] : bounds[-1]]) * _place_weights(int(sizes.max()))[place]
        hashes[full] = mix(np.add.reduceat(weighed, (bounds[:-1] - bounds[0])[full]) + sizes[full].astype(U64))
    return hashes


def words(texts: Texts, lower: bool = False) -> Words:
    """Finds and hashes the words of every row; ``lower`` folds A-Z first."""
    solid = ~_SPACE[texts.data]
    inside = np.zeros(len(solid) + 1, dtype=bool)  # inside[i]: bytes i-1 and i are in one word
    inside[1:-1] = solid[1:] & solid[:-1]
    inside[texts.offsets] = False
    starts = np.flatnonzero(solid & ~inside[:-1])
    ends = np.flatnonzero(solid & ~inside[1:]) + 1
    rows = np.searchsorted(starts, texts.offsets)
    return Words(starts, ends, rows, span_hashes(texts, starts, ends, lower))


@dataclass
class Lines:
    """Line k is ``data[starts[k]:ends[k]]``, without its newline; every row has at least one."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def lines(texts: Texts) -> Lines:
    """The lines of every row, split at newlines; an empty row is one empty line."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([texts.offsets[1:], breaks]), kind="stable")
    counts = np.diff(np.searchsorted(breaks, texts.offsets)) + 1
    return Lines(starts, ends, np.concatenate([[0], np.cumsum(counts)]))


def trimmed(texts: Texts, spans: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of every line without white space at its ends (equal bounds: nothing left)."""
    solid = np.flatnonzero(~_SPACE[texts.data])
    low, high = np.searchsorted(solid, spans.starts), np.searchsorted(solid, spans.ends)
    full = high > low
    starts, ends = spans.starts.copy(), spans.starts.copy()
    starts[full], ends[full] = solid[low[full]], solid[high[full] - 1] + 1
    return starts, ends


def code_points(texts: Texts) -> np.ndarray:
    """Running number of code points: entry i counts those that start before byte i."""
    return np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column over ``data`` cut at ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.binary())


def joined_spans(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, separator: bytes
) -> pa.Array:
    """For each row its spans joined by a one-byte separator, as an Arrow string column.

    ``rows`` names the row of every span, in order.
    """
    sizes = ends - starts
    last = np.ones(len(sizes), dtype=bool)
    last[:-1] = rows[1:] != rows[:-1]
    wide = sizes + ~last
    stops = np.cumsum(wide)
    data = np.full(int(wide.sum()), separator[0], dtype=np.uint8)
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    data[place + np.repeat(stops - wide, sizes)] = texts.data[place + np.repeat(starts, sizes)]
    bounds = np.concatenate([[0], stops])[np.searchsorted(rows, np.arange(len(texts) + 1))]
    return binary_column(data, bounds).cast(pa.string())


def byte_codes(texts: Texts) -> np.ndarray:
    """A scrambled 64-bit value for every byte."""
    return _BYTE_CODES[texts.data]


def overlapping_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of byte spans that may overlap, from the hashes of eight-byte runs at both ends and between."""
    eighths = window_hashes(byte_codes(texts), 8)
    sizes = ends - starts
    counts = -(-sizes // 8)
    bounds = np.cumsum(counts) - counts
    place = np.arange(int(counts.sum())) - np.repeat(bounds, counts)
    at = np.minimum(8 * place, np.repeat(sizes - 8, counts)) + np.repeat(starts, counts)
    return sequence_hashes(eighths[at], np.append(bounds, len(at))) + mix(sizes.astype(U64))
