"""Reads the tables of a training corpus and keeps their other columns out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_others_apart(
    documents: DataFrame, used: Collection[str], run: Callable[[DataFrame], DataFrame], replaced: Collection[str] = ()
) -> DataFrame:
    """``run(documents)``, where all columns but those ``used`` have names that can't clash with the operator's.

    They get their own names back in the result.  Columns named like one of
    ``replaced`` are left out, as the operator makes columns of these names.
    """
    names = [name for name in documents.columns if name not in replaced]
    apart = [name if name in used else f"_other_{k}" for k, name in enumerate(names)]
    own = dict(zip(apart, names))
    result = run(documents.drop(*replaced).toDF(*apart))
    return result.select(*(F.col(name).alias(own.get(name, name)) for name in result.columns))
