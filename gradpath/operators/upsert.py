"""Incremental upsert of export files into a keyed snapshot table.

The stored state keeps, per student, every distinct valid row of its newest
version: one row normally, several when the newest version is a conflict.
Keeping the tied rows (instead of deleting the student) means an older row
arriving later cannot resurrect a conflicting student, and re-merging a file
is a no-op, so the result equals the one-shot snapshot whatever the order or
grouping of files.

Each merged file is committed with a log entry that names it and the tables
that make up the state from then on; a restarted job reads the log and continues
with the first file not yet committed.  Only the last file of a run rewrites the
whole state: the others add a table of their own newest rows, so a run writes
each row twice at most, however many files it merges.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from gradpath.functions.validation import record_valid
from gradpath.operators.snapshot import KEY, latest_versions
from gradpath.sources.schema import STUDENT_COLUMNS, STUDENTS_SCHEMA


def valid_distinct(rows: DataFrame) -> DataFrame:
    return rows.filter(record_valid()).select(*STUDENT_COLUMNS).distinct()


def merge_batch(state: DataFrame, batch: DataFrame) -> DataFrame:
    """New state after merging one batch of raw rows into ``state``."""
    candidates = state.select(*STUDENT_COLUMNS).unionByName(valid_distinct(batch)).distinct()
    top = latest_versions(candidates).select(
        F.col(KEY).alias("t_key"),
        F.col("recorded_at").alias("t_recorded_at"),
        F.col("source_file").alias("t_source_file"),
    )
    cond = (
        (F.col(KEY) == F.col("t_key"))
        & F.col("recorded_at").eqNullSafe(F.col("t_recorded_at"))
        & (F.col("source_file") == F.col("t_source_file"))
    )
    return candidates.join(top, cond, "inner").select(*STUDENT_COLUMNS)


def current_from_state(state: DataFrame) -> DataFrame:
    """Students whose newest version is a single row (conflicts left out)."""
    counts = state.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    single = counts.filter(F.col("n") == 1).select(KEY)
    return state.join(single, KEY, "left_semi").select(*STUDENT_COLUMNS)


# ``content`` is a digest of the file's rows; ``fresh`` marks the first file of a new state;
# ``state`` has the path of one table in each line.
LOG_SCHEMA = "seq long, source_file string, content string, fresh boolean, state string"


def file_contents(raw: DataFrame, files: list[str]) -> dict[str, str]:
    """A digest of each file's rows, whatever their order: one short text per file."""
    rows = raw.filter(F.col("source_file").isin(files)).groupBy("source_file").agg(
        F.concat_ws("-", F.count(F.lit(1)), F.sum(F.xxhash64(*STUDENT_COLUMNS).cast("decimal(20, 0)"))).alias("content")
    )
    return {r["source_file"]: r["content"] for r in rows.collect()}


class MergeLog:
    """Commit log of merged files: one small JSON table per committed version.

    Entries are written through Spark, so the log works on any file system
    the cluster shares (HDFS, object stores, mounted folders).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_dir = os.path.join(root, "_log")

    def entries(self) -> list[dict]:
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).json(
                os.path.join(self.log_dir, "*")
            ).collect()
        except AnalysisException:
            return []
        return sorted((r.asDict() for r in rows), key=lambda e: e["seq"])

    def commit(self, seq: int, source_file: str, content: str, fresh: bool, state_path: str) -> None:
        entry = self.spark.createDataFrame([(seq, source_file, content, fresh, state_path)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("overwrite").json(os.path.join(self.log_dir, f"{seq:08d}"))


def merge_files(spark: SparkSession, raw: DataFrame, root: str, files: list[str]) -> DataFrame:
    """Merge ``files`` (values of source_file) one at a time into the state under ``root``.

    Already committed files are skipped, so a rerun or a restart after a stop
    continues with the first unmerged file.  If a merged file has other rows
    now, the state is built anew from all files.  Returns the current snapshot.
    """
    log = MergeLog(spark, root)
    entries = log.entries()
    seq = entries[-1]["seq"] if entries else 0
    tables = entries[-1]["state"].split("\n") if entries else []
    contents = file_contents(raw, files)
    done: dict[str, str] = {}
    for entry in entries:
        done = {**({} if entry["fresh"] else done), entry["source_file"]: entry["content"]}
    if any(contents.get(name, content) != content for name, content in done.items()):
        done, tables = {}, []

    def stored_rows(paths: list[str]) -> DataFrame:
        return spark.read.schema(STUDENTS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STUDENTS_SCHEMA)

    pending = sorted(set(files) - done.keys())
    for source_file in pending:
        last, fresh = source_file == pending[-1], not tables
        batch = raw.filter(F.col("source_file") == F.lit(source_file))
        new_rows = merge_batch(stored_rows(tables if last else []), batch)
        seq += 1
        new_path = os.path.join(root, f"state-{seq:08d}")
        (new_rows.repartition(F.col(KEY)).sortWithinPartitions(KEY)
         .write.mode("overwrite").parquet(new_path))
        tables = [new_path] if last else [*tables, new_path]
        log.commit(seq, source_file, contents.get(source_file, ""), fresh, "\n".join(tables))

    state = stored_rows(tables)
    # A run that stopped halfway and has no file left to merge leaves several tables.
    return current_from_state(merge_batch(state, stored_rows([])) if len(tables) > 1 else state)
