"""Dataset profile jobs over the student snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradpath.operators import profile as P
from gradpath.plans.students import placed_cohort_of, snapshot


def dataset_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count, placement rate and mean salaries of the snapshot."""
    return P.kpis(snapshot(spark, tables_dir))


def default_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical student: modes of the categories, exact medians of the numbers."""
    return P.default_profile(snapshot(spark, tables_dir))


def approx_default_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical student with sketch-based medians for very large snapshots."""
    return P.default_profile(snapshot(spark, tables_dir), approx=True)


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 equal-width bins of placed students' salaries."""
    return P.salary_histogram(placed_cohort_of(snapshot(spark, tables_dir)))


def scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted (cgpa, technical skill, outcome) points."""
    return P.scatter_points(snapshot(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15 x 15 Pearson matrix of the numeric inputs and both targets."""
    return P.correlation_matrix(snapshot(spark, tables_dir))


def placed_salary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and median of placed salaries."""
    return P.salary_quartiles(placed_cohort_of(snapshot(spark, tables_dir)))


def approx_salary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of placed salaries, with an exact count."""
    return P.salary_quartiles(placed_cohort_of(snapshot(spark, tables_dir)), approx=True)


def dataset_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole dataset overview in one long table: (section, item, value, text).

    The snapshot is computed once and persisted; every section is a small
    aggregate over it: headline figures, default profile, class counts,
    salary histogram, scatter counts, correlations, quartiles and the placed
    mean and median that predicted salaries are compared with.
    """
    from pyspark import StorageLevel
    from pyspark.sql import functions as F

    from gradpath.functions.labels import decode_label
    from gradpath.sources.schema import CATEGORICAL_COLUMNS, INPUT_COLUMNS, LABEL

    snap = snapshot(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    placed = placed_cohort_of(snap)

    def long(df: DataFrame, section: str, items: list[str], text: bool = False) -> DataFrame:
        cells = F.array(*[
            F.struct(F.lit(c).alias("item"),
                     (F.lit(None).cast("double") if text else F.col(c).cast("double")).alias("value"),
                     (F.col(c).cast("string") if text else F.lit(None).cast("string")).alias("text"))
            for c in items
        ])
        return df.select(F.lit(section).alias("section"), F.inline(cells))

    kpi = long(P.kpis(snap), "kpis", ["students", "placement_rate", "mean_salary_all",
                                      "mean_salary_placed"])
    prof = P.default_profile(snap)
    numeric = [c for c in INPUT_COLUMNS if c not in CATEGORICAL_COLUMNS]
    defaults = long(prof, "default_profile", numeric).unionByName(
        long(prof, "default_profile", CATEGORICAL_COLUMNS, text=True))
    classes = snap.filter(F.col(LABEL).isin(0, 1)).groupBy(LABEL).count().select(
        F.lit("class_distribution").alias("section"), decode_label(F.col(LABEL)).alias("item"),
        F.col("count").cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
    hist = P.salary_histogram(placed).select(
        F.lit("salary_histogram").alias("section"), F.col("bin").cast("string").alias("item"),
        F.col("rows").cast("double").alias("value"),
        F.format_string("%s..%s", "lower", "upper").alias("text"))
    scatter = P.scatter_points(snap).select(
        F.lit("scatter_points").alias("section"),
        F.concat_ws("|", F.col("cgpa").cast("string"), F.col("technical_skill_score").cast("string"),
                    "placement_label").alias("item"),
        F.col("points").cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
    corr = P.correlation_matrix(snap).select(
        F.lit("correlation").alias("section"), F.concat_ws("|", "col_a", "col_b").alias("item"),
        F.col("corr").alias("value"), F.lit(None).cast("string").alias("text"))
    quart = long(P.salary_quartiles(placed), "salary_quartiles", ["placed", "q25", "median", "q75"])
    center = long(P.salary_center(placed), "salary_comparison", ["mean", "median"])
    return (kpi.unionByName(defaults).unionByName(classes).unionByName(hist)
            .unionByName(scatter).unionByName(corr).unionByName(quart).unionByName(center))
