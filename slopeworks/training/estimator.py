"""Spark ML estimator for gradient descent, compatible with ``Pipeline`` and the tuning classes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasHandleInvalid,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasRegParam,
    HasStepSize,
    HasTol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from slopeworks.functions.losses import LOSSES
from slopeworks.model import MAX_BROADCAST_WIDTH, LinearModel
from slopeworks.operators.examples import Examples, NoExamplesError, has_sparse_features
from slopeworks.operators.scoring import with_validated_score
from slopeworks.operators.weight_table import WeightTable
from slopeworks.sources.folders import Folder, workspace
from slopeworks.training.descent import fit
from slopeworks.training.settings import Settings


def _param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _SharedParams(
    HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    link = _param(
        "link", "a Link from the score to the prediction; by default they are equal"
    )

    def setParams(self, **params):
        """Set parameters by name, ignoring ``None`` values."""
        return self._set(
            **{name: value for name, value in params.items() if value is not None}
        )

    def _optional(self, param: Param):
        return self.getOrDefault(param) if self.isDefined(param) else None

    def _vectors(self, dataset: DataFrame) -> Column:
        """Convert array, struct or Spark ML vector features to the internal representation."""
        features = F.col(self.getFeaturesCol())
        data_type = dataset.select(features).schema[0].dataType
        if isinstance(data_type, ArrayType):
            return features.cast("array<double>")
        if isinstance(data_type, VectorUDT):
            features = F.unwrap_udt(features)
        values = features["values"].cast("array<double>")
        is_dense = features["indices"].isNull()
        size = F.when(is_dense, F.size(values)).otherwise(features["size"])
        indices = F.when(is_dense, F.sequence(F.lit(0), size - 1)).otherwise(
            features["indices"]
        )
        return F.struct(
            size.alias("size"), indices.alias("indices"), values.alias("values")
        )


class GradientDescent(
    Estimator,
    _SharedParams,
    HasLabelCol,
    HasMaxIter,
    HasStepSize,
    HasRegParam,
    HasTol,
    HasHandleInvalid,
):
    """Fits a linear model by full-batch gradient descent. See :class:`Settings` for parameters.

    If ``tol`` is unset, exactly ``maxIter`` steps run. ``handleInvalid`` is ``error`` or ``skip``.
    The logistic and hinge losses expect 1 for the positive class and 0 or -1 for the negative.
    The estimator can be saved as long as its options are specified by name rather than as objects.
    """

    penalty = _param("penalty", "none, l1, l2 or an update rule")
    schedule = _param("schedule", "constant, inv_sqrt, power or a function")
    decay = _param(
        "decay", "the exponent of the power schedule", TypeConverters.toFloat
    )
    loss = _param("loss", "squared, logistic, hinge, huber or a Loss")
    numFeatures = _param(
        "numFeatures", "the width; by default the commonest", TypeConverters.toInt
    )
    initialWeights = _param(
        "initialWeights", "the weights to start at", TypeConverters.toListFloat
    )
    initialTable = _param(
        "initialTable", "a saved table to start at", TypeConverters.toString
    )
    initialIntercept = _param(
        "initialIntercept", "the first intercept", TypeConverters.toFloat
    )

    def __init__(self, **params):
        super().__init__()
        defaults = Settings()
        self._setDefault(
            maxIter=defaults.max_iterations,
            stepSize=defaults.step_size,
            regParam=defaults.reg_constant,
            penalty=defaults.penalty,
            schedule=defaults.schedule,
            decay=defaults.decay,
            loss="squared",
            handleInvalid="error",
            initialIntercept=0.0,
        )
        self.setParams(**params)

    def _fit(self, dataset: DataFrame) -> GradientDescentModel:
        settings = Settings(
            step_size=self.getStepSize(),
            max_iterations=self.getMaxIter(),
            threshold=self._optional(self.tol),
            penalty=self.getOrDefault(self.penalty),
            reg_constant=self.getRegParam(),
            schedule=self.getOrDefault(self.schedule),
            decay=self.getOrDefault(self.decay),
        )
        loss = self.getOrDefault(self.loss)
        if isinstance(loss, str):
            loss = _resolve_choice("loss", loss, LOSSES)
        examples = self._examples(dataset)
        initial_model = self._start(dataset.sparkSession, examples.width)
        result = fit(
            examples,
            settings,
            loss=loss,
            prediction=self._optional(self.link),
            start=initial_model,
        )
        if isinstance(result.model, WeightTable):
            folder = workspace(dataset.sparkSession, "weights")
            model_params = {
                "table": folder.path,
                "intercept": result.model.save(folder).intercept,
            }
        else:
            model_params = result.model.to_dict()
        return self._copyValues(
            GradientDescentModel(
                **model_params,
                iterations=result.iterations,
                finalLoss=result.loss,
                stopReason=result.stop_reason,
            )
        )

    def _start(self, spark: SparkSession, width: int) -> LinearModel | WeightTable:
        intercept = self.getOrDefault(self.initialIntercept)
        if path := self._optional(self.initialTable):
            return WeightTable.load(Folder(spark, path))
        if self.isDefined(self.initialWeights):
            return LinearModel.of(self.getOrDefault(self.initialWeights), intercept)
        exceeds_broadcast_limit = width > MAX_BROADCAST_WIDTH
        zero_model = (
            WeightTable.zeros(spark, width)
            if exceeds_broadcast_limit
            else LinearModel.zeros(width)
        )
        return replace(zero_model, intercept=intercept)

    def _examples(self, dataset: DataFrame) -> Examples:
        builders = {"error": Examples.strict, "skip": Examples.usable}
        build_examples = _resolve_choice(
            "handleInvalid", self.getHandleInvalid(), builders
        )
        rows = dataset.select(
            F.col(self.getLabelCol()).cast("double").alias("label"),
            self._vectors(dataset).alias("features"),
        )
        return build_examples(
            rows, self._optional(self.numFeatures) or _infer_width(rows)
        )


class GradientDescentModel(Model, _SharedParams):
    """A fitted linear model. Predictions are null for rows with invalid features."""

    weights = _param("weights", "the weights", TypeConverters.toListFloat)
    table = _param(
        "table", "where weights too many for a list are saved", TypeConverters.toString
    )
    intercept = _param("intercept", "the intercept", TypeConverters.toFloat)
    useIntercept = _param(
        "useIntercept", "whether scores include it", TypeConverters.toBoolean
    )
    iterations = _param(
        "iterations", "the steps that training took", TypeConverters.toInt
    )
    finalLoss = _param("finalLoss", "the mean training loss", TypeConverters.toFloat)
    stopReason = _param("stopReason", "why training ended", TypeConverters.toString)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(useIntercept=True)
        self.setParams(**params)

    @property
    def linear_model(self) -> LinearModel | WeightTable:
        if path := self._optional(self.table):
            return WeightTable.load(Folder(SparkSession.active(), path))
        return LinearModel.of(
            self.getOrDefault(self.weights), self.getOrDefault(self.intercept)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.linear_model
        if not self.getOrDefault(self.useIntercept):
            model = replace(model, intercept=0.0)
        prediction_column = self.getPredictionCol()
        passthrough = F.struct(
            *(
                f"`{column}`"
                for column in dataset.columns
                if column != prediction_column
            )
        )
        rows = dataset.select(
            passthrough.alias("row"), self._vectors(dataset).alias("features")
        )
        prediction = F.col("score")
        if link := self._optional(self.link):
            prediction = F.when(prediction.isNotNull(), link.value(prediction))
        return with_validated_score(rows, model).select(
            "row.*", prediction.alias(prediction_column)
        )


def _resolve_choice(name: str, choice: str, options: dict):
    if choice not in options:
        raise ValueError(f"unknown {name} {choice!r}; choose from {', '.join(options)}")
    return options[choice]


def _infer_width(rows: DataFrame) -> int:
    width_expr = "features.size" if has_sparse_features(rows) else "size(features)"
    width_counts = (
        rows.selectExpr(f"{width_expr} AS width")
        .where("width > 0")
        .groupBy("width")
        .count()
    )
    most_common = width_counts.orderBy(F.desc("count"), "width").first()
    if most_common is None:
        raise NoExamplesError
    return most_common.width
