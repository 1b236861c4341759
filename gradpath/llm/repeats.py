"""Two Bloom filters that tell which 64-bit keys may occur more than once.

The first filter holds keys seen once, the second those seen again.  Both are
cut into segments by the keys' top bits, so that segments fill in parallel,
and their size is fixed whatever the corpus: 32 MB at most for the second
filter, the only part that reaches the driver and the executors.  It travels
compressed and is unpacked where it is used.  A false positive costs work,
never a wrong result, as callers confirm each suspect exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gradpath.llm.textbytes import U64, mix

SEGMENTS = 64
SEGMENT_BITS = 1 << 22
HELD_KEYS = 1 << 20  # keys that a task packs at once

Keys = Callable[[pa.RecordBatch], Iterator[np.ndarray]]


class RepeatedKeys:
    """The second filter, packed by segment; ``bits`` unpacks it once in each process."""

    def __init__(self, segments: dict[int, bytes]):
        self.segments = segments

    @cached_property
    def bits(self) -> np.ndarray:
        bits = np.zeros((SEGMENTS, SEGMENT_BITS // 8), dtype=np.uint8)
        for segment, packed in self.segments.items():
            bits[segment] = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
        return bits


def _codes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's segment and the 32 bits that stand for it there."""
    keys = mix(keys)
    return (keys >> U64(58)).astype(np.int64), keys.astype(np.uint32)


def _places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a segment that belong to a code."""
    spread = mix(codes.astype(U64) + U64(1))
    return (spread & U64(SEGMENT_BITS - 1)).astype(np.int64), (spread >> U64(42)).astype(np.int64)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the codes of each segment to its two filters; returns the second one."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, packed in zip(batch.column("segment").to_pylist(), batch.column("codes")):
            if segment not in once:
                once[segment], twice[segment] = np.zeros((2, SEGMENT_BITS), dtype=bool)
            codes, counts = np.unique(np.frombuffer(packed.as_buffer(), np.uint32), return_counts=True)
            first, second = _places(codes)
            again = (counts > 1) | (once[segment][first] & once[segment][second])
            once[segment][first] = once[segment][second] = True
            twice[segment][first[again]] = twice[segment][second[again]] = True
    for segment, bits in twice.items():
        packed = zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([segment], pa.int32()), pa.array([packed])], ["segment", "bits"])


def keys_seen_twice(rows: DataFrame, keys: Keys) -> Broadcast:
    """The second filter over the keys that ``keys`` takes from Arrow batches of ``rows``.

    ``keys`` yields arrays; a key that one owner has several times counts each time.
    """

    def packed_codes(found: list[np.ndarray]) -> pa.RecordBatch:
        segments, codes = _codes(np.concatenate(found))
        order = np.argsort(segments, kind="stable")
        bounds = np.searchsorted(segments[order], np.arange(SEGMENTS + 1))
        codes = codes[order]
        full = [s for s in range(SEGMENTS) if bounds[s] < bounds[s + 1]]
        return pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()),
             pa.array([codes[bounds[s] : bounds[s + 1]].tobytes() for s in full], pa.binary())],
            ["segment", "codes"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for own in keys(batch):
                found.append(own)
                held += len(own)
                if held >= HELD_KEYS:
                    yield packed_codes(found)
                    found, held = [], 0
        if held:
            yield packed_codes(found)

    packed = rows.mapInArrow(spread, "segment int, codes binary")
    folded = packed.repartition(SEGMENTS, "segment").mapInArrow(_fold, "segment int, bits binary")
    segments = {row.segment: bytes(row.bits) for row in folded.collect()}  # one row for each segment
    return rows.sparkSession.sparkContext.broadcast(RepeatedKeys(segments))


def may_repeat(repeated: RepeatedKeys, keys: np.ndarray) -> np.ndarray:
    """Flags for keys that the second filter holds: every repeated key, and few others."""
    bits, (segments, codes) = repeated.bits, _codes(keys)
    first, second = _places(codes)
    found = bits[segments, first >> 3] >> (first & 7) & bits[segments, second >> 3] >> (second & 7)
    return (found & 1).astype(bool)
