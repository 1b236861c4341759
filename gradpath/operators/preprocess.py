"""Fitted preprocessing stages: engineered features, scaling, one-hot, assembly.

All stages are ``pyspark.ml`` stages, so they sit inside a saved
``PipelineModel`` and the training-time formulas travel with the model.
Transforms are plain column expressions (JVM-side, whole-stage codegen).

* :class:`TrainingFeatures` adds the engineered training features.
* :class:`PopulationScaler` standardises with the mean and the *population*
  standard deviation (divisor n) of the fitted rows; a constant column gets
  scale 1.  MLlib's StandardScaler uses the sample deviation instead.
* One-hot encoding learns the sorted categories of the fitted rows; values
  not seen while fitting (and NULL) give all-zero indicators.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradpath.functions.features import ENGINEERED_COLUMNS, training_feature_exprs


class TrainingFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the ten engineered training features (keeps every column)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = training_feature_exprs()
        return dataset.withColumns(
            {c: exprs[c].cast("double") for c in ENGINEERED_COLUMNS}
        )


class _ScalerParams(HasInputCols, HasOutputCols):
    pass


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of per-column mean and population standard deviation."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = dataset.agg(*aggs).first()
        means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0
                 for i in range(len(cols))]
        scales = []
        for i in range(len(cols)):
            s = row[f"s{i}"]
            scales.append(float(s) if s is not None and s > 0 else 1.0)
        model = PopulationScalerModel(inputCols=cols, outputCols=self.getOutputCols(),
                                      means=means, scales=scales)
        return model


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies ``(x - mean) / scale`` per column."""

    means = Param(Params._dummy(), "means", "fitted means", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted scales",
                   typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, scales=None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.means)
        scales = self.getOrDefault(self.scales)
        return dataset.withColumns({
            out: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            for c, out, m, s in zip(self.getInputCols(), self.getOutputCols(), means, scales)
        })


def one_hot_stages(categorical: list[str]) -> list:
    """StringIndexer (sorted categories, unseen kept apart) and a one-hot encoder.

    The indexer puts unseen values (and NULL) in one extra last slot; the
    encoder drops only that slot, so every learned category keeps its
    indicator and unseen values encode as all zeros.
    """
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}__idx", stringOrderType="alphabetAsc",
                      handleInvalid="keep")
        for c in categorical
    ]
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                            outputCols=[f"{c}__ohe" for c in categorical],
                            dropLast=True, handleInvalid="error")
    return [*indexers, encoder]


def preprocessor(numeric: list[str], categorical: list[str], scaled: bool,
                 output: str = "features") -> Pipeline:
    """Numeric block (scaled or raw), then one-hot block, assembled into ``output``."""
    stages = [TrainingFeatures(), *one_hot_stages(categorical)]
    if scaled:
        scaled_cols = [f"{c}__scaled" for c in numeric]
        stages.append(PopulationScaler(inputCols=numeric, outputCols=scaled_cols))
        num_cols = scaled_cols
    else:
        num_cols = numeric
    stages.append(VectorAssembler(inputCols=[*num_cols, *[f"{c}__ohe" for c in categorical]],
                                  outputCol=output, handleInvalid="error"))
    return Pipeline(stages=stages)
