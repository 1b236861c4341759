"""Single-model jobs: fit one named learner on a split and predict its test rows.

Also the feature-vector jobs that show exactly what the learners see.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.operators import metrics as M
from gradpath.operators.preprocess import PopulationScaler, preprocessor
from gradpath.operators.training import (
    PLACEMENT_FEATURE_SETS,
    fit_placement,
    fit_salary,
    placement_frame,
    predict_placement,
    predict_salary_log,
)
from gradpath.plans.splits import placement_split_of, salary_split_of
from gradpath.plans.students import snapshot
from gradpath.sources.schema import CATEGORICAL_COLUMNS, LABEL, NUMERIC_COLUMNS

REPORT_COLUMNS = ["Accuracy", "Balanced_Accuracy", "Precision_Class_1", "Recall_Class_1",
                  "F1_Class_1", "ROC_AUC", "PR_AUC"]


def placement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot with its stratified split, persisted for repeated passes."""
    snap = snapshot(spark, tables_dir)
    return placement_frame(placement_split_of(snap)).persist(StorageLevel.MEMORY_AND_DISK)


def salary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-salary cohort with features and its split, persisted."""
    snap = snapshot(spark, tables_dir)
    split = salary_split_of(snap).select("student_id", "split", "label_log")
    return snap.join(split, "student_id", "inner").persist(StorageLevel.MEMORY_AND_DISK)


def classification_report(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """E1-E7 per group of (label, prediction, probability_placed) rows."""
    base = M.classification_metrics(predictions, keys)
    curves = M.curve_metrics(predictions, keys, score="probability_placed")
    joined = base.join(curves, keys, "left")
    return joined.select(
        *keys,
        "rows",
        F.col("accuracy").alias("Accuracy"),
        F.col("balanced_accuracy").alias("Balanced_Accuracy"),
        F.col("precision").alias("Precision_Class_1"),
        F.col("recall").alias("Recall_Class_1"),
        F.col("f1").alias("F1_Class_1"),
        F.col("roc_auc").alias("ROC_AUC"),
        F.col("average_precision").alias("PR_AUC"),
    )


def _placement_test_predictions(spark: SparkSession, tables_dir: str, model: str,
                                feature_set: str = "original_features",
                                params: dict | None = None) -> DataFrame:
    rows = placement_rows(spark, tables_dir)
    fitted = fit_placement(rows.filter(F.col("split") == "train"), model, feature_set, params)
    test = rows.filter(F.col("split") == "test")
    preds = predict_placement(fitted, test, ["student_id", LABEL])
    return preds.select("student_id", F.col(LABEL).alias("label"), "prediction",
                        "probability_placed")


def holdout_logistic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well L2 logistic regression predicts placement on held-out students."""
    preds = _placement_test_predictions(spark, tables_dir, "logistic_regression")
    preds = preds.withColumn("Model", F.lit("logistic_regression")).withColumn(
        "Feature_Set", F.lit("original_features"))
    report = classification_report(preds, ["Model", "Feature_Set"])
    return report.select("Model", "Feature_Set", F.col("rows").cast("bigint").alias("rows"),
                         *REPORT_COLUMNS)


def logistic_regression_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalised logistic regression fitted on the training split, test rows predicted."""
    return _placement_test_predictions(spark, tables_dir, "logistic_regression")


def random_forest_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest of classification trees; test rows with class-1 probabilities."""
    return _placement_test_predictions(spark, tables_dir, "random_forest")


def boosted_trees_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf-limited gradient-boosted trees with logistic loss; test rows predicted."""
    return _placement_test_predictions(spark, tables_dir, "lightgbm")


def _salary_test_predictions(spark: SparkSession, tables_dir: str, model: str,
                             feature_set: str = "original_features",
                             params: dict | None = None) -> DataFrame:
    rows = salary_rows(spark, tables_dir)
    fitted = fit_salary(rows.filter(F.col("split") == "train"), model, feature_set, params)
    test = rows.filter(F.col("split") == "test")
    return predict_salary_log(fitted, test, ["student_id", "label_log"])


def random_forest_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest of regression trees on the log salary; test rows predicted."""
    return _salary_test_predictions(spark, tables_dir, "random_forest")


def boosted_salary_depthwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-limited boosted trees (depth 6, rate 0.3) on the log salary."""
    return _salary_test_predictions(spark, tables_dir, "xgboost")


def boosted_salary_leafwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf-limited boosted trees (31 leaves, rate 0.1) on the log salary."""
    return _salary_test_predictions(spark, tables_dir, "lightgbm")


MIN_PLACEMENT_AUC = 0.85


def learned_model_laws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every learner has learned: one row for each single-model job, measured on its test rows.

    Classifiers need a ROC AUC of ``MIN_PLACEMENT_AUC``; regressors must beat the
    log error of the training rows' mean.
    """
    classifiers = [logistic_regression_placement, random_forest_placement, boosted_trees_placement]
    regressors = [random_forest_salary, boosted_salary_depthwise, boosted_salary_leafwise]
    with ThreadPoolExecutor(max_workers=len(classifiers + regressors)) as pool:  # the fits wait for each other's tasks only
        named = list(pool.map(lambda job: job(spark, tables_dir).withColumn("learner", F.lit(job.__name__)), classifiers + regressors))
    # Kept, as each measure would else score the test rows anew.
    placed = reduce(DataFrame.union, named[:len(classifiers)]).persist(StorageLevel.MEMORY_AND_DISK)
    salaries = reduce(DataFrame.union, named[len(classifiers):])
    mean = salary_rows(spark, tables_dir).where("split = 'train'").agg(F.avg("label_log").alias("mean"))
    rmse = lambda predicted: F.sqrt(F.avg(F.pow(F.col("label_log") - predicted, 2)))
    measured = M.curve_metrics(placed, ["learner"], score="probability_placed").join(
        placed.groupBy("learner").agg(F.count("*").alias("rows")), "learner").select(
        "learner", "rows", F.col("roc_auc").alias("value"), F.lit(MIN_PLACEMENT_AUC).alias("bound"),
    ).union(salaries.crossJoin(F.broadcast(mean)).groupBy("learner").agg(  # one row of the mean
        F.count("*").alias("rows"), rmse(F.col("prediction_log")).alias("value"), rmse(F.col("mean")).alias("bound")))
    learners = [(job.__name__, metric) for jobs, metric in ((classifiers, "roc_auc"), (regressors, "rmse_log")) for job in jobs]
    holds = F.when(F.col("metric") == "roc_auc", F.col("value") >= F.col("bound")).otherwise(F.col("value") < F.col("bound"))
    return spark.createDataFrame(learners, "learner string, metric string").join(measured, "learner", "left").select(
        "learner", "metric", F.coalesce("rows", F.lit(0)).alias("rows"), "value", "bound", holds.alias("holds"))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 numeric inputs standardised with snapshot means and population deviations."""
    snap = snapshot(spark, tables_dir)
    out = [f"{c}__scaled" for c in NUMERIC_COLUMNS]
    scaled = PopulationScaler(inputCols=NUMERIC_COLUMNS, outputCols=out).fit(snap).transform(snap)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(o).alias("value"))
                      for c, o in zip(NUMERIC_COLUMNS, out)])
    return scaled.select("student_id", F.inline(pairs))


def _feature_vectors(spark: SparkSession, tables_dir: str, scaled: bool) -> DataFrame:
    snap = snapshot(spark, tables_dir)
    pre = preprocessor(PLACEMENT_FEATURE_SETS["original_features"], CATEGORICAL_COLUMNS,
                       scaled=scaled).fit(snap)
    return pre.transform(snap).select(
        "student_id", vector_to_array(F.col("features")).alias("features"),
        F.col(LABEL).alias("label"),
    )


def scaled_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input vector of the linear classifier: standardised numerics, then one-hot."""
    return _feature_vectors(spark, tables_dir, scaled=True)


def tree_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input vector of the tree models: raw numerics, then one-hot."""
    return _feature_vectors(spark, tables_dir, scaled=False)
