"""Reads student exports from the headered CSV files they arrive in.

Export tools order their columns as they like, so each file's header says where
a column is.  Files with the same header are read together; there are few
different ones, and one file comes a month, so looking at the headers is cheap.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradpath.sources.csv_sink import READ_OPTIONS
from gradpath.sources.schema import STUDENTS_SCHEMA
from gradpath.sources.tables import nan_to_null

FILE_COLUMN = "source_file"
WHOLE_ROW = "row"  # named as unreadable when a row has too few or too many fields
_BROKEN = "_broken_row"
_READERS = 8


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the CSV files in ``folder``, by name; their contents aren't read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    return sorted(row.path for row in files.select("path").collect())


def _headers(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files that share each header."""
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    with ThreadPoolExecutor(_READERS) as pool:
        for path, columns in zip(paths, pool.map(lambda p: spark.read.options(**READ_OPTIONS).csv(p).columns, paths)):
            groups[tuple(columns)].append(path)
    return groups


def _typed(field: T.StructField) -> Column:
    """The text of a field as its declared type; null if it can't be read."""
    value = F.col(f"raw.{field.name}")
    value = value if isinstance(field.dataType, T.StringType) else value.try_cast(field.dataType)
    return value


def read_student_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all CSV files in ``folder``, with the columns and types of the student table.

    ``source_file`` is the file's name.  Two columns follow: ``raw`` has the
    fields as text, and ``unreadable`` names those that don't fit their type, or
    ``row`` if the number of fields is wrong.  Empty fields and NaN are null, a
    column that a file lacks is null in all its rows, and further columns are
    left out.  Timestamps without an offset are in the session's time zone.  A
    folder without CSV files gives an empty table.
    """
    fields = [field for field in STUDENTS_SCHEMA if field.name != FILE_COLUMN]
    rows = None
    for header, paths in _headers(spark, csv_files(spark, folder)).items():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in [*header, _BROKEN]])
        # With column pruning the reader wouldn't notice a wrong number of fields.
        text = (spark.read.options(**READ_OPTIONS, columnNameOfCorruptRecord=_BROKEN, columnPruning=False)
                .schema(schema).csv(paths))
        part = text.select(
            F.struct(*[(F.col(f"`{f.name}`") if f.name in header else F.lit(None).cast("string")).alias(f.name)
                       for f in fields]).alias("raw"),
            F.col(_BROKEN).isNotNull().alias("broken"), F.col("_metadata.file_name").alias(FILE_COLUMN))
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        raw = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
        return spark.createDataFrame([], T.StructType(
            [*STUDENTS_SCHEMA, T.StructField("raw", raw), T.StructField("unreadable", T.ArrayType(T.StringType()))]))
    misfits = [F.when(F.col(f"raw.{f.name}").isNotNull() & _typed(f).isNull(), F.lit(f.name))
               for f in fields if not isinstance(f.dataType, T.StringType)]
    unreadable = F.array_compact(F.array(F.when(F.col("broken"), F.lit(WHOLE_ROW)), *misfits))
    columns = {f.name: nan_to_null(_typed(f)) if isinstance(f.dataType, T.DoubleType) else _typed(f) for f in fields}
    return rows.select(
        *[(columns[name] if name in columns else F.col(name)).alias(name) for name in STUDENTS_SCHEMA.names],
        "raw", unreadable.alias("unreadable"))
