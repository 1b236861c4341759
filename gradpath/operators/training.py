"""Fitting and scoring named models on feature sets of the student snapshot.

A fitted model is always a ``PipelineModel`` of preprocessing stages plus
the learner, so scoring applies exactly the training-time feature formulas.
Training vectors are persisted for the duration of a fit because MLlib's
learners pass over them many times.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradpath.functions.features import PLACEMENT_ENGINEERED, SALARY_ENGINEERED
from gradpath.operators.models import placement_learner, salary_learner
from gradpath.operators.preprocess import preprocessor
from gradpath.operators.splits import balanced_weights
from gradpath.operators.tuning import sized
from gradpath.sources.schema import (
    CATEGORICAL_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    PLACEMENT_NUMERIC_COLUMNS,
)

# Numeric inputs of each named feature set, in model order (one-hot
# gender and extracurricular_activities follow in every set).
PLACEMENT_FEATURE_SETS = {
    "original_features": PLACEMENT_NUMERIC_COLUMNS,
    "with_feature_engineering": PLACEMENT_NUMERIC_COLUMNS + PLACEMENT_ENGINEERED,
}
SALARY_FEATURE_SETS = {
    "original_features": NUMERIC_COLUMNS,
    "selected_fe_features": NUMERIC_COLUMNS + SALARY_ENGINEERED,
}


def placement_frame(rows: DataFrame) -> DataFrame:
    """Student rows with the classification label as a double ``label`` column."""
    return rows.withColumn("label", F.col(LABEL).cast("double"))


def with_balanced_weights(rows: DataFrame, label: str = "label") -> DataFrame:
    """Attach the balanced weight of each row's class (a bounded, per-class table)."""
    weights = balanced_weights(rows, label).select(label, F.col("weight"))
    return rows.join(F.broadcast(weights), label, "inner")


def fit_placement(train: DataFrame, model: str, feature_set: str, params: dict | None = None
                  ) -> PipelineModel:
    """Fit preprocessing and a named classifier on the given training rows."""
    params = params or {}
    pre = preprocessor(PLACEMENT_FEATURE_SETS[feature_set], CATEGORICAL_COLUMNS,
                       scaled=(model == "logistic_regression")).fit(train)
    vectors = pre.transform(train)
    spec = placement_learner(model, params, n_rows=0)
    cols = ["features", "label"]
    if spec.weighted:
        vectors = with_balanced_weights(vectors)
        cols.append("weight")
    n_rows = train.count()
    vectors = sized(vectors.select(*cols), n_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spec = placement_learner(model, params, n_rows=n_rows)
        learner = spec.estimator.fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel(stages=[*pre.stages, learner])


def fit_salary(train: DataFrame, model: str, feature_set: str, params: dict | None = None
               ) -> PipelineModel:
    """Fit preprocessing and a named regressor on ``label_log``."""
    pre = preprocessor(SALARY_FEATURE_SETS[feature_set], CATEGORICAL_COLUMNS, scaled=False).fit(train)
    vectors = sized(pre.transform(train).select("features", "label_log"), train.count()).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        learner = salary_learner(model, params or {}).estimator.fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel(stages=[*pre.stages, learner])


def predict_placement(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus probability_placed and prediction (1 when above 0.5)."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, prob.alias("probability_placed")).withColumn(
        "prediction", (F.col("probability_placed") > 0.5).cast("int")
    )


def predict_salary_log(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the model's log-space prediction ``prediction_log``."""
    return model.transform(rows).select(*keep, F.col("prediction").alias("prediction_log"))
