"""Turns a corpus of documents into token ids, in five stages.

Each stage takes (spark, documents, tables_dir) and works on all that the one
before it kept.  ``run`` writes every stage's result to the shared checkpoint
folder and reads it back, so a lost executor costs one stage's tasks at most.
It then deletes the result of the stage before.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.llm.bpe import default_rank_file, encode_and_decode
from gradpath.llm.decontamination import find_benchmark_leaks
from gradpath.llm.documents import read_table, with_others_apart
from gradpath.llm.jaccard_join import near_duplicates
from gradpath.llm.line_dedup import deduplicate_lines
from gradpath.llm.quality import judge_documents
from gradpath.llm.scratch import discard, stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def _without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``ids``, which is written first so that its size is known."""
    return documents.join(stored(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(documents.columns)


def _rewritten(documents: DataFrame, rewrite: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows and texts of ``rewrite(documents)`` with the columns of ``documents`` and an ``n_chars`` that fits."""
    kept = with_others_apart(
        documents, ("doc_id", "text", "source"), lambda rows: rewrite(rows).select(rows.columns))
    if "n_chars" not in documents.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Removes furniture lines, rejected documents, and rows without a doc_id, which later stages can't place."""
    return _rewritten(documents.where("doc_id is not null"), lambda rows: judge_documents(rows).where("kept"))


def line_dedup(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that several documents share from all but one of them."""
    return _rewritten(documents, deduplicate_lines)


def near_duplicate_join(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the smallest doc_id of each group of near duplicates.

    Documents without a word go too: their lines live on in other documents.
    Of rows that share a doc_id one stays.
    """
    groups = near_duplicates(documents, SHINGLE_WORDS, SIMILARITY_PERCENT)
    kept = _without(documents, groups.where("doc_id != component_id or n_shingles = 0"))
    repeated = stored(documents.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    once = kept.join(repeated, "doc_id", "left_semi").select(documents.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(documents.columns).union(once)


def decontamination(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item or a variant of one."""
    return _without(documents, find_benchmark_leaks(documents, read_table(spark, tables_dir, "benchmark")))


def byte_level_bpe(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of the text that they decode to."""
    return encode_and_decode(documents, default_rank_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate join", near_duplicate_join),
    ("decontamination", decontamination),
    ("byte-level BPE", byte_level_bpe),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``tables_dir``."""
    documents = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        before, documents = documents, stored(stage(spark, documents, tables_dir))
        discard(before)
    return documents
