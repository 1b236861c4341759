"""Typed reads of the input tables.

Every table is read from ``<tables_dir>/<name>.parquet`` with its declared
schema, so a drifted file fails at the scan instead of deep inside a job and
Catalyst can push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradpath.sources.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def nan_to_null(col: Column) -> Column:
    """Treat a floating-point NaN as a missing value."""
    return F.nanvl(col, F.lit(None).cast("double"))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column.

    Spark orders NaN above every number and counts it in aggregates, whereas
    the data model treats it as missing, so this runs right after the scan.
    """
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(nan_to_null(F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def read_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw student exports, typed, with NaN turned into NULL."""
    return nans_to_nulls(read_table(spark, tables_dir, "students"))
