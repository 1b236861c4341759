"""How far the values of one group of rows lie from those of a reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _value_counts(rows: DataFrame, keys: list[str], fields: list[str], kind: str) -> DataFrame:
    """Rows per field and non-null value; one row for each distinct value leaves a task."""
    typed = rows.select(*keys, *[F.col(c).cast(kind).alias(c) for c in fields])
    long = typed.unpivot(keys, fields, "field", "value").filter(F.col("value").isNotNull())
    return long.groupBy(*keys, "field", "value").agg(F.count(F.lit(1)).alias("n"))


def _shares(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Each value's share of its group."""
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    return counts.join(totals, keys).withColumn("share", F.col("n") / F.col("total"))


def numeric_distance(rows: DataFrame, reference: DataFrame, group: str, fields: list[str]) -> DataFrame:
    """Largest difference between the two cumulative distributions per group and field.

    Between two values of a group its distribution is flat, so the largest
    difference lies at one of these values or just before it.
    """
    counts = _value_counts(rows, [group], fields, "double")
    known = _value_counts(reference, [], fields, "double")
    points = known.unionByName(counts.select("field", "value", F.lit(0).cast("bigint").alias("n")))
    points = points.groupBy("field", "value").agg(F.sum("n").alias("n"))
    up_to = Window.partitionBy("field").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    totals = known.groupBy("field").agg(F.sum("n").alias("known"))
    points = points.withColumn("up_to", F.sum("n").over(up_to)).join(totals, "field").select(
        "field", "value", (F.col("up_to") / F.col("known")).alias("reference_at"),
        ((F.col("up_to") - F.col("n")) / F.col("known")).alias("reference_before"))

    totals = counts.groupBy(group, "field").agg(F.sum("n").alias("total"))
    so_far = Window.partitionBy(group, "field").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    own = counts.withColumn("up_to", F.sum("n").over(so_far)).join(totals, [group, "field"]).select(
        group, "field", "value", (F.col("up_to") / F.col("total")).alias("at"),
        ((F.col("up_to") - F.col("n")) / F.col("total")).alias("before"))
    return own.join(points, ["field", "value"]).groupBy(group, "field").agg(
        F.max(F.greatest(F.abs(F.col("at") - F.col("reference_at")),
                         F.abs(F.col("before") - F.col("reference_before")))).alias("distance"))


def text_distance(rows: DataFrame, reference: DataFrame, group: str, fields: list[str]) -> DataFrame:
    """Half the summed differences between the shares of all spellings, per group and field."""
    own = _shares(_value_counts(rows, [group], fields, "string"), [group, "field"])
    known = _shares(_value_counts(reference, [], fields, "string"), ["field"])
    known = known.select("field", "value", F.col("share").alias("reference"))
    share, other = F.col("share"), F.coalesce("reference", F.lit(0.0))
    sums = own.join(known, ["field", "value"], "left").groupBy(group, "field").agg(
        F.sum(F.abs(share - other)).alias("differences"), F.sum(other).alias("shared"))
    # Spellings that only the reference has add their whole share.
    return sums.join(known.select("field").distinct(), "field").select(
        group, "field", ((F.col("differences") + 1 - F.col("shared")) / 2).alias("distance"))
