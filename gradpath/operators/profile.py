"""Dataset profile aggregates: headline figures, defaults, histograms, correlations.

Each profile is one or two global aggregations with partial (map-side)
aggregation, so only small buffers meet in the final task.  The exact
quantiles keep one counter per distinct value; the marks and salaries here
have a bounded number of distinct values, and the ``approx_`` variants use
Spark's bounded-memory quantile sketch for unbounded domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradpath.functions.labels import decode_label
from gradpath.sources.schema import (
    CATEGORICAL_COLUMNS,
    COUNT_COLUMNS,
    FALLBACK_PROFILE,
    INPUT_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    SALARY,
)

HISTOGRAM_BINS = 30
APPROX_ACCURACY = 10000  # relative rank error 1e-4
CORRELATION_COLUMNS = NUMERIC_COLUMNS + [LABEL, SALARY]


def kpis(snap: DataFrame) -> DataFrame:
    """Record count, placement rate, mean salary overall and among the placed."""
    placed = F.col(LABEL) == 1
    agg = snap.agg(
        F.count(F.lit(1)).alias("students"),
        (F.avg(F.col(LABEL).cast("double")) * 100).alias("placement_rate"),
        F.avg(SALARY).alias("mean_salary_all"),
        F.count_if(placed).alias("n_placed"),
        F.avg(F.when(placed, F.col(SALARY))).alias("placed_mean"),
    )
    return agg.select(
        F.col("students").cast("bigint").alias("students"),
        "placement_rate",
        "mean_salary_all",
        F.when(F.col("students") == 0, F.lit(None).cast("double"))
        .when(F.col("n_placed") == 0, F.lit(0.0))
        .otherwise(F.col("placed_mean"))
        .alias("mean_salary_placed"),
    )


def _median(col: str, approx: bool) -> Column:
    if approx:
        return F.percentile_approx(F.col(col).cast("double"), 0.5, APPROX_ACCURACY)
    return F.median(F.col(col).cast("double"))


def default_profile(snap: DataFrame, approx: bool = False) -> DataFrame:
    """Modes of the categories (ties to the smallest) and medians of the numbers.

    Count columns take their median truncated toward zero.  Without rows the
    fixed fallback profile is returned.
    """
    aggs = []
    for c in INPUT_COLUMNS:
        if c in CATEGORICAL_COLUMNS:
            aggs.append(F.mode(F.col(c), deterministic=True).alias(c))
        else:
            aggs.append(_median(c, approx).alias(c))
    agg = snap.agg(*aggs)
    out = []
    for c in INPUT_COLUMNS:
        fallback = F.lit(FALLBACK_PROFILE[c])
        if c in CATEGORICAL_COLUMNS:
            out.append(F.coalesce(F.col(c), fallback).alias(c))
        elif c in COUNT_COLUMNS:
            out.append(F.coalesce(F.col(c).cast("bigint"), fallback.cast("bigint")).alias(c))
        else:
            out.append(F.coalesce(F.col(c), fallback.cast("double")).alias(c))
    return agg.select(*out)


def salary_values(placed: DataFrame) -> DataFrame:
    return placed.filter(F.col(SALARY).isNotNull()).select(F.col(SALARY).alias("x"))


def salary_histogram(placed: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of placed salaries, empty bins included.

    The bounds are one global aggregate; bin counts are a grouped count on a
    bin number, so the shuffle carries at most ``bins`` rows per task.
    """
    values = salary_values(placed)
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n"))
    bounds = bounds.filter(F.col("n") > 0).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )
    # One row of bounds: broadcasting it is bounded by construction.
    binned = values.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("w") == 0, F.lit(0))
        .otherwise(F.least(F.lit(bins - 1), F.floor((F.col("x") - F.col("lo")) / F.col("w"))))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    frame = bounds.select(
        "lo",
        "w",
        F.explode(
            F.when(F.col("w") == 0, F.array(F.lit(0)))
            .otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))
        ).alias("bin"),
    )
    joined = frame.join(F.broadcast(counts), "bin", "left")
    return joined.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def scatter_points(snap: DataFrame) -> DataFrame:
    """Counts of (cgpa, technical skill, outcome) points behind the scatter chart."""
    labelled = snap.filter(F.col(LABEL).isin(0, 1)).select(
        "cgpa", "technical_skill_score", decode_label(F.col(LABEL)).alias("placement_label")
    )
    return labelled.groupBy("cgpa", "technical_skill_score", "placement_label").agg(
        F.count(F.lit(1)).alias("points")
    )


def correlation_matrix(df: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson matrix with pairwise null handling, as (col_a, col_b, corr) rows.

    Each row is unpivoted into its (i, j) value pairs for i <= j and grouped
    moments run per pair; partial aggregation leaves one buffer per pair and
    task, so the shuffle is tiny whatever the table size.  Rows where either
    side is null are skipped; a constant column or fewer than two complete
    rows give null.  The correlation is covariance over the product of the
    population deviations (ANSI-safe: no division by zero is evaluated).
    The lower triangle mirrors the upper one.
    """
    pairs = []
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            b = columns[j]
            pairs.append(F.struct(
                F.lit(i).alias("i"), F.lit(j).alias("j"),
                F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"),
            ))
    long = df.select(F.inline(F.array(*pairs)))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    stats = long.groupBy("i", "j").agg(
        F.covar_pop(F.when(both, F.col("x")), F.when(both, F.col("y"))).alias("cov"),
        F.count_if(both).alias("n"),
        F.stddev_pop(F.when(both, F.col("x"))).alias("sx"),
        F.stddev_pop(F.when(both, F.col("y"))).alias("sy"),
    )
    constant = (F.col("sx") == 0) | (F.col("sy") == 0)
    value = (
        F.when((F.col("n") < 2) | constant, F.lit(None).cast("double"))
        .when(F.col("i") == F.col("j"), F.lit(1.0))
        .otherwise(F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    )
    names = F.array(*[F.lit(c) for c in columns])
    cell = stats.select("i", "j", value.alias("corr"))
    here = F.struct(F.col("i").alias("a"), F.col("j").alias("b"), F.col("corr"))
    mirror = F.struct(F.col("j").alias("a"), F.col("i").alias("b"), F.col("corr"))
    both = F.when(F.col("i") == F.col("j"), F.array(here)).otherwise(F.array(here, mirror))
    return cell.select(F.inline(both)).select(
        names[F.col("a")].alias("col_a"), names[F.col("b")].alias("col_b"), "corr"
    )


def salary_quartiles(placed: DataFrame, approx: bool = False) -> DataFrame:
    """Count and 25th/50th/75th percentiles of placed salaries (linear interpolation)."""
    values = salary_values(placed)
    if approx:
        q = F.percentile_approx("x", [0.25, 0.5, 0.75], APPROX_ACCURACY)
    else:
        q = F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = values.agg(F.count(F.lit(1)).alias("placed"), q.alias("q"))
    return agg.select(
        F.col("placed").cast("bigint").alias("placed"),
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("median"),
        F.col("q")[2].cast("double").alias("q75"),
    )


def salary_center(placed: DataFrame) -> DataFrame:
    """Mean and exact median of placed salaries; no row when there are none."""
    values = salary_values(placed)
    agg = values.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
                     F.median("x").alias("median"))
    return agg.filter(F.col("n") > 0).select("mean", "median")
