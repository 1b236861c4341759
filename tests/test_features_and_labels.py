"""Golden values of engineered features, labels, bands and transforms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gradpath.functions import labels as L
from gradpath.functions.features import add_serving_features, add_training_features
from gradpath.sources.schema import FALLBACK_PROFILE, INPUT_COLUMNS, input_type
from pyspark.sql import types as T


def _profile_row(spark, **overrides):
    values = {**FALLBACK_PROFILE, **overrides}
    schema = T.StructType([T.StructField(c, input_type(c)) for c in INPUT_COLUMNS])
    return spark.createDataFrame([tuple(values[c] for c in INPUT_COLUMNS)], schema)


def test_training_and_serving_formulas_on_the_fallback_profile(spark):
    row = add_training_features(_profile_row(spark)).first()
    assert row["improvement_degree"] == pytest.approx(3)
    assert row["improvement_cgpa"] == pytest.approx(0)
    assert row["avg_skill"] == pytest.approx(71)
    assert row["skill_score_total"] == pytest.approx(142)
    assert row["avg_academic"] == pytest.approx(73)
    assert row["weighted_score"] == pytest.approx(73.4)
    assert row["total_experience"] == 9
    assert row["academic_skill"] == pytest.approx(51.83)
    assert row["skill_experience"] == pytest.approx(426)
    assert row["employability_score"] == pytest.approx(43.1)
    serving = add_serving_features(_profile_row(spark)).first()
    assert serving["academic_skill"] == pytest.approx(72.333333, abs=1e-6)
    assert serving["skill_experience"] == 3


def test_improvement_cgpa_differs_between_formulas(spark):
    train = add_training_features(_profile_row(spark, cgpa=8.0)).first()
    serve = add_serving_features(_profile_row(spark, cgpa=8.0)).first()
    assert train["improvement_cgpa"] == pytest.approx(5.0)
    assert serve["improvement_cgpa"] == pytest.approx(0.5)


def test_labels_bands_and_flooring(spark):
    df = spark.createDataFrame([(0, 4.99), (1, 5.0), (2, 9.0), (None, -1.0), (1, None)],
                               "code int, salary double")
    got = df.select(
        L.decode_label(F.col("code")).alias("label"),
        L.fixed_band(F.col("salary")).alias("band"),
        L.floor_at_zero(F.col("salary")).alias("floored"),
    ).collect()
    assert [r["label"] for r in got] == ["Not Placed", "Placed", "2", None, "Placed"]
    assert [r["band"] for r in got][:3] == ["Low", "Medium", "High"]
    assert got[3]["floored"] == 0.0 and got[4]["floored"] is None


def test_quartile_band_bounds_are_within(spark):
    df = spark.createDataFrame([(5.0, 5.0, 9.0), (9.0, 5.0, 9.0), (4.9, 5.0, 9.0), (9.1, 5.0, 9.0),
                                (7.0, None, None)], "s double, q25 double, q75 double")
    bands = [r[0] for r in df.select(L.quartile_band(F.col("s"), F.col("q25"), F.col("q75"))).collect()]
    assert bands == [L.WITHIN_RANGE, L.WITHIN_RANGE, L.BELOW_RANGE, L.ABOVE_RANGE, L.NO_RANGE]
