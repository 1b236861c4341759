"""Tables that jobs write to the shared checkpoint folder to cut lineage."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below ``spark.checkpoint.dir``, which all executors share.

    Only a local session without that setting gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="gradpath-llm-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/gradpath-llm/{uuid.uuid4().hex}"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that this process wrote


def stored(frame: DataFrame) -> DataFrame:
    """Writes ``frame`` as Parquet to the shared folder and reads it back.

    The shuffle files of the write go at its end, as nothing reads them again.
    """
    spark, path = frame.sparkSession, shared_folder(frame.sparkSession)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Deletes the files of a table that ``stored`` returned; any other table stays as it is."""
    folder = _folders.pop(table, None)
    if folder is not None:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
