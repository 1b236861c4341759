"""Token-id files: patched frame-of-reference blocks with an index.

A file row holds whole documents.  Their ids are cut into blocks; a block
stores its smallest id, the other ids' distances from it packed at a width that
fits most of them, and a list of exceptions for the rest.  ``block_starts``
finds any block without reading those before it.  Parquet carries the rows, so
Spark commits files safely and reads them from any store.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradpath.llm.documents import read_table
from gradpath.llm.pieces import PieceEncoder, joined
from gradpath.llm.scratch import shared_folder
from gradpath.llm.textbytes import slices

BLOCK = 512  # ids in a block
LANES = BLOCK // 32
PACKED_SHARE = 0.95  # of a block's distances that its width must fit
HEADER = np.dtype([("low", "<u4"), ("width", "u1"), ("unused", "u1"), ("exceptions", "<u2")])
END_OF_TEXT = 2
SPACE = "\u0120"  # how byte-level vocabularies write a space
RUN = 1000  # words that the tokenizer gets as one string

_FILE = (
    "part int, first long, doc_ids array<long>, sizes array<int>, n_ids int, "
    "block_starts array<int>, blocks binary"
)


def _scatter(target: np.ndarray, starts: np.ndarray, values: np.ndarray) -> None:
    """Writes each row of ``values`` as bytes from its start on."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(starts), -1)
    target[starts[:, None] + np.arange(data.shape[1])] = data


def _gather(source: np.ndarray, starts: np.ndarray, kind: str, count: int = 1) -> np.ndarray:
    size = np.dtype(kind).itemsize * count
    return np.ascontiguousarray(source[starts[:, None] + np.arange(size)]).view(kind).reshape(len(starts), count)


def _shifts(width: int) -> Iterator[tuple[int, int, int]]:
    """(place in a lane, word, bit) of the 32 values that a lane packs in ``width`` words."""
    return ((k, k * width // 32, k * width % 32) for k in range(32))


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, start of each block) of unsigned 32-bit ids."""
    if not len(ids):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    n = -(-len(ids) // BLOCK)
    values = np.concatenate([ids.astype(np.uint32), np.full(n * BLOCK - len(ids), ids[-1], np.uint32)]).reshape(n, BLOCK)
    low = values.min(axis=1)
    far = values - low[:, None]
    at = int(PACKED_SHARE * (BLOCK - 1))
    width = np.frexp(np.partition(far, at, axis=1)[:, at].astype(np.float64))[1]
    block, place = np.nonzero(far.astype(np.uint64) >> width[:, None].astype(np.uint64))
    counts = np.bincount(block, minlength=n)
    sizes = HEADER.itemsize + width * LANES * 4 + counts * 6
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), dtype=np.uint8)

    header = np.zeros(n, dtype=HEADER)
    header["low"], header["width"], header["exceptions"] = low, width, counts
    _scatter(out, starts, header)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        lanes = far[own].reshape(len(own), 32, LANES) & np.uint32((1 << int(w)) - 1)
        words = np.zeros((len(own), int(w), LANES), dtype=np.uint32)
        for k, word, bit in _shifts(int(w)):
            words[:, word] |= lanes[:, k] << np.uint32(bit)
            if bit + w > 32:
                words[:, word + 1] |= lanes[:, k] >> np.uint32(32 - bit)
        _scatter(out, starts[own] + HEADER.itemsize, words)
    if len(block):
        rank = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
        lists = (starts + HEADER.itemsize + width * LANES * 4)[block]
        _scatter(out, lists + 2 * rank, place.astype("<u2"))
        _scatter(out, lists + 2 * counts[block] + 4 * rank, far[block, place].astype("<u4"))
    return out, starts


def unpack_ids(data: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks at ``starts``."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint32)
    header = _gather(data, starts, "u1", HEADER.itemsize).view(HEADER)[:, 0]
    width, counts = header["width"].astype(np.int64), header["exceptions"].astype(np.int64)
    far = np.zeros((len(starts), 32, LANES), dtype=np.uint32)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        words = _gather(data, starts[own] + HEADER.itemsize, "<u4", int(w) * LANES).reshape(len(own), int(w), LANES)
        mask = np.uint32((1 << int(w)) - 1)
        for k, word, bit in _shifts(int(w)):
            value = words[:, word] >> np.uint32(bit)
            if bit + w > 32:
                value = value | words[:, word + 1] << np.uint32(32 - bit)
            far[own, k] = value & mask
    far = far.reshape(len(starts), BLOCK)
    if counts.any():
        block = np.repeat(np.arange(len(starts)), counts)
        rank = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
        lists = (starts + HEADER.itemsize + width * LANES * 4)[block]
        place = _gather(data, lists + 2 * rank, "<u2")[:, 0]
        far[block, place] = _gather(data, lists + 2 * counts[block] + 4 * rank, "<u4")[:, 0]
    return (far + header["low"][:, None]).reshape(-1)[:count]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return joined([np.array(x.ids, dtype="<i4").tobytes() for x in found])

    after_space = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    after_space[[i for token, i in tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes many words in one string; a word starts where a token starts with a space."""
        ids, _ = encode(["".join(words[i : i + RUN]) for i in range(0, len(words), RUN)])
        return ids, np.diff(np.append(np.flatnonzero(after_space[ids]), len(ids)))

    return PieceEncoder(encode, encode_words)


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = END_OF_TEXT) -> None:
    """Writes the documents' ids, each followed by ``end_id``, in ascending doc_id order.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library that
    every executor can open.  A null text has no ids but the last.  Rows without
    a doc_id come first, rows that share one follow each other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, first = _tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in slices(batch.column("text")):
                rows = batch.slice(texts.first_row, len(texts))
                ids, bounds = pieces.column(rows.column("text"))
                ids = np.insert(ids, bounds[1:], end_id)
                blocks, starts = pack_ids(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([first]),
                     pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(bounds) + 1], pa.list_(pa.int32())), pa.array([len(ids)], pa.int32()),
                     pa.array([starts], pa.list_(pa.int32())), pa.array([blocks.tobytes()])],
                    [field.split()[0] for field in _FILE.split(", ")])
                first += len(ids)

    (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, _FILE)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document's doc_id, ``start`` (ids before it) and ``token_ids`` (array<long>)."""
    return _read(spark, path, "token_ids array<long>", lambda ids: pa.array([ids], pa.list_(pa.int64())))


def _read(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    files = spark.read.schema(_FILE).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids"))  # a row for each file
    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    offsets = parts.select("part", before.alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                data = np.frombuffer(row["blocks"].as_buffer(), dtype=np.uint8)
                starts = row["block_starts"].values.to_numpy().astype(np.int64)
                ids = unpack_ids(data, starts, row["n_ids"].as_py())
                sizes = row["sizes"].values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                values = [value(ids[end - size : end]) for size, end in zip(sizes, ends)]
                start = row["before"].as_py() + row["first"].as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(start), pa.array(sizes),
                     pa.concat_arrays(values)], ["doc_id", "start", "n_tokens", column.split()[0]])

    return files.join(offsets, "part").mapInArrow(decode, f"doc_id long, start long, n_tokens long, {column}")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Every document's place in the files and the CRC-32 of its ids as little-endian uint32."""
    return _read(spark, path, "ids_crc32 long", lambda ids: pa.array([zlib.crc32(ids.astype("<u4"))], pa.int64()))


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes the corpus as token files and returns what they hold for each document."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = shared_folder(spark)
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file, path)
    return token_checksums(spark, path)
