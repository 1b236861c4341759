"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A pre-token's bytes form a linked list.  Every neighbouring pair that the
vocabulary can merge waits in the bucket of its merge rank; a two-level bitmap
of non-empty buckets gives the lowest rank by find-first-set.  Entries that
earlier merges made stale are skipped when taken out.  Each merge costs a few
steps whatever the pre-token's length, so very long pre-tokens stay cheap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.llm.documents import read_table
from gradpath.llm.pieces import LONGEST, Memory, PieceEncoder, gathered, joined
from gradpath.llm.textbytes import SLICE_BYTES, binary_column, slices

# How the rank files' vocabularies split a text into pre-tokens.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_BITS = 256  # buckets that one word of the lower bitmap covers


class BytePairEncoding:
    """Encoder and decoder for a rank file (base64 token and rank on each line)."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}
        self._split = regex.compile(pattern).findall
        tokens = sorted(self.ranks, key=self.ranks.get)
        sizes = np.zeros(self.ranks[tokens[-1]] + 1, dtype=np.int64)
        sizes[[self.ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self._token_sizes = sizes
        self._token_starts = np.cumsum(sizes) - sizes
        self._token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._known = Memory(400_000)

    def encode_token(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: merges by rising rank, leftmost first."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        size, rank_of = len(piece), ranks.get
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # Rank of the pair that starts at a position; -1 if it can't merge.
        pair_rank = [rank_of(piece[i : i + 2], -1) for i in range(size - 1)] + [-1]
        buckets: dict[int, list[int]] = {}
        lower: dict[int, int] = {}
        upper = 0
        waiting = range(size - 1)
        while True:
            for at in waiting:
                rank = pair_rank[at]
                if rank in buckets:
                    heappush(buckets[rank], at)
                elif rank >= 0:
                    buckets[rank] = [at]
                    word = rank // _WORD_BITS
                    lower[word] = lower.get(word, 0) | 1 << rank % _WORD_BITS
                    upper |= 1 << word
            if not upper:
                break
            word = (upper & -upper).bit_length() - 1
            bits = lower[word]
            rank = word * _WORD_BITS + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                del buckets[rank]
                lower[word] = bits = bits & (bits - 1)
                if not bits:
                    upper &= upper - 1
            if pair_rank[at] != rank:
                waiting = ()
                continue  # stale: an earlier merge changed or took this pair
            gone, left = after[at], before[at]
            merged = parts[at] = parts[at] + parts[gone]
            parts[gone], pair_rank[gone] = None, -1
            right = after[at] = after[gone]
            pair_rank[at] = -1
            if right < size:
                before[right] = at
                pair_rank[at] = rank_of(merged + parts[right], -1)
            waiting = (at,)
            if left >= 0:
                pair_rank[left] = rank_of(parts[left] + merged, -1)
                waiting = (left, at)
        return [ranks[part] for part in parts if part is not None]

    def encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all strings, ids in each), each pattern match encoded by itself."""
        known, split = self._known, self._split
        known.age()
        done = []
        for string in strings:
            ids = []
            for token in split(string):
                found = known.get(token) or known.old(token)
                if found is None:
                    found = np.array(self.encode_token(token.encode()), dtype="<i4").tobytes()
                    if len(token) <= LONGEST:
                        known[token] = found
                ids.append(found)
            done.append(b"".join(ids))
        return joined(done)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, byte bounds) of the id sequences ``ids[bounds[i]:bounds[i + 1]]``."""
        data, ends = gathered(self._token_bytes, self._token_starts, self._token_sizes, ids)
        return data, ends[bounds]


@lru_cache(maxsize=2)
def _encoding(rank_file: str) -> tuple[BytePairEncoding, PieceEncoder]:
    """One encoding for each worker process, so that its memory of pieces lasts."""
    encoding = BytePairEncoding(rank_file)
    return encoding, PieceEncoder(encoding.encode_strings)


def encode_and_decode(documents: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``token_ids`` (array<int>) and ``decoded`` (binary, made from the ids).

    Returns doc_id and the two columns; other columns are dropped.  A null text
    counts as empty and gives no ids.  Repeated rows are encoded each.
    ``rank_file`` is a path that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, pieces = _encoding(rank_file)
        for batch in batches:
            for part in slices(batch.column("text"), SLICE_BYTES):
                rows = batch.slice(part.first_row, len(part))
                ids, bounds = pieces.column(rows.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                decoded = binary_column(*encoding.decode(ids, bounds))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), lists, decoded], ["doc_id", "token_ids", "decoded"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, token_ids array<int>, decoded binary")


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Token count and SHA-256 digests of every document's ids and decoded bytes."""
    return encode_and_decode(documents, rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token digests of the corpus, by the multilingual rank file unless another is named."""
    return token_digests(read_table(spark, tables_dir, "documents"), rank_file or default_rank_file())


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
