"""Where jobs keep the tables, models and checkpoints they write.

Outputs live under the shared folder named by ``spark.checkpoint.dir``, so
every executor of a cluster sees them and lineage can be cut with a written
table.  Only a local session without that setting gets a fresh folder of its
own, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The configured shared folder itself, so that a later session finds earlier work.

    A local session without the setting gets a folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a "
                "folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradpath-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's shared work folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "gradpath", *parts)
