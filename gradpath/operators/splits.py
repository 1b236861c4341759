"""Repeatable, exactly sized train/test splits and cross-validation folds.

Rows are ordered by ``(md5('<salt>:<seed>:<key>'), key)``, which depends only
on the seed and the row's key, never on input order or partitioning.  The
rank of a row in that order (optionally within a stratum) is computed in two
levels so no window ever sees the whole table:

1. rows are counted per (stratum, hash bucket), where the bucket is the first
   ``BUCKET_HEX`` hex digits of the hash, so buckets follow the sort order;
2. a running sum over those counts (a few thousand rows per stratum) gives
   each bucket's offset, broadcast back to the rows;
3. a window partitioned by (stratum, bucket) ranks rows inside one bucket.

Hash buckets are uniform, so every window partition holds about
``n / 16**BUCKET_HEX`` rows whatever the skew of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_HEX = 3  # 4096 buckets per stratum
TEST_FRACTION_DENOMINATOR = 5  # a 20% holdout: ceil(n / 5) test rows
SEED = 42
SPLIT_SALT = "holdout"
FOLD_SALT = "fold"


def hash_key(key: str, salt: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{salt}:{seed}:"), F.col(key).cast("string")))


def hash_rank(df: DataFrame, key: str, strata: list[str], salt: str, seed: int) -> DataFrame:
    """Add ``rank``: 0-based position within the stratum in hash order."""
    hashed = df.withColumn("__h", hash_key(key, salt, seed)).withColumn(
        "__b", F.substring("__h", 1, BUCKET_HEX)
    )
    counts = hashed.groupBy(*strata, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy(*strata).orderBy("__b")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        *strata, "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off")
    )
    # At most (strata values x 4096) rows: bounded, so broadcast.
    joined = hashed.join(F.broadcast(offsets), [*strata, "__b"], "inner")
    inside = Window.partitionBy(*strata, "__b").orderBy("__h", key)
    ranked = joined.withColumn("rank", F.col("__off") + F.row_number().over(inside) - 1)
    return ranked.drop("__h", "__b", "__off")


def test_size(n: Column) -> Column:
    """ceil(0.2 n) in exact integer arithmetic."""
    return F.floor((n + (TEST_FRACTION_DENOMINATOR - 1)) / TEST_FRACTION_DENOMINATOR).cast("bigint")


def holdout_split(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add ``split``: exactly ceil(0.2 n) 'test' rows, the rest 'train'."""
    ranked = hash_rank(df, key, [], SPLIT_SALT, seed)
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    joined = ranked.crossJoin(F.broadcast(total))
    split = F.when(F.col("rank") < test_size(F.col("__total")), "test").otherwise("train")
    return joined.withColumn("split", split).drop("rank", "__total")


def stratified_quotas(df: DataFrame, label: str) -> DataFrame:
    """Test rows per class: floor shares of ceil(0.2 n), leftovers by largest remainder.

    One row per class; leftover rows go one per class in descending order of
    the dropped fraction, ties to the smaller label.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    all_rows = Window.partitionBy()
    k = test_size(F.sum("n_c").over(all_rows))
    n = F.sum("n_c").over(all_rows)
    product = "(cast(k as decimal(19, 0)) * cast(n_c as decimal(19, 0)))"  # too large for a bigint
    with_share = counts.select(
        label, "n_c", k.alias("k"), n.alias("n"),
    ).select(
        label, "n_c", "k", "n",
        F.expr(f"{product} div n").alias("base"),
        F.expr(f"{product} % n").alias("remainder"),
    )
    leftover = F.col("k") - F.sum("base").over(all_rows)
    order = Window.partitionBy().orderBy(F.col("remainder").desc(), F.col(label).asc())
    return with_share.select(
        label,
        (F.col("base") + F.when(F.row_number().over(order) <= leftover, 1).otherwise(0))
        .cast("bigint").alias("quota"),
    )


def stratified_holdout_split(df: DataFrame, key: str, label: str, seed: int = SEED) -> DataFrame:
    """Add ``split`` with ceil(0.2 n) test rows shared among classes by quota."""
    ranked = hash_rank(df, key, [label], SPLIT_SALT, seed)
    # One row per class: bounded broadcast.
    joined = ranked.join(F.broadcast(stratified_quotas(df, label)), label, "inner")
    split = F.when(F.col("rank") < F.col("quota"), "test").otherwise("train")
    return joined.withColumn("split", split).drop("rank", "quota")


def kfold(df: DataFrame, key: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``fold`` 1..k in hash order; fold sizes differ by at most one."""
    ranked = hash_rank(df, key, [], FOLD_SALT, seed)
    return ranked.withColumn("fold", (F.pmod(F.col("rank"), F.lit(k)) + 1).cast("int")).drop("rank")


def stratified_kfold(df: DataFrame, key: str, label: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``fold`` 1..k balanced within every class and over all rows.

    Each class deals its rows round-robin in hash order, starting where the
    previous class's remainder stopped, so the extra rows of different
    classes land in different folds.
    """
    ranked = hash_rank(df, key, [label], FOLD_SALT, seed)
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    earlier = Window.partitionBy().orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        label, F.coalesce(F.sum(F.pmod("n_c", F.lit(k))).over(earlier), F.lit(0)).alias("start")
    )
    joined = ranked.join(F.broadcast(starts), label, "inner")
    fold = F.pmod(F.col("rank") + F.col("start"), F.lit(k)) + 1
    return joined.withColumn("fold", fold.cast("int")).drop("rank", "start")


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: row count and the balanced weight n / (k n_c)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    all_rows = Window.partitionBy()
    n = F.sum("rows").over(all_rows)
    k = F.count(F.lit(1)).over(all_rows)
    return counts.select(label, F.col("rows").cast("bigint").alias("rows"),
                         (n / (k * F.col("rows"))).cast("double").alias("weight"))
