"""Score rows with a model, and evaluate many stored models against one dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.numbers import array_sql, double_sql, is_finite
from slopeworks.functions.vectors import (
    broadcast_weights,
    dense_to_sparse,
    is_valid_vector,
    sparse_dot,
    weighted_sum_sql,
)
from slopeworks.model import MAX_BROADCAST_WIDTH, LinearModel
from slopeworks.operators.examples import Examples, has_sparse_features
from slopeworks.operators.moments import Moments
from slopeworks.operators.weight_table import WeightTable

Model = LinearModel | WeightTable


def dense_score(model: LinearModel, features_col: str = "features") -> Column:
    """Return ``w @ x + b`` for valid dense vectors, inlining the model to avoid a join."""
    return F.expr(
        f"{weighted_sum_sql(features_col, model.weights)} + {double_sql(model.intercept)}"
    )


def with_validated_score(df: DataFrame, model: Model) -> DataFrame:
    """Add a ``score`` column, which is null for rows with invalid ``features``."""
    return _with_score(
        df, model, is_valid_vector("features", model.width, has_sparse_features(df))
    )


def scored(examples: Examples, model: Model) -> DataFrame:
    """Return the examples with a ``score`` column."""
    require_same_width(model, examples.width)
    return _with_score(examples.rows, model, F.lit(True))


def _with_score(df: DataFrame, model: Model, is_valid: Column) -> DataFrame:
    is_sparse = has_sparse_features(df)
    if isinstance(model, LinearModel) and model.width > MAX_BROADCAST_WIDTH:
        model = WeightTable.of(df.sparkSession, model)
    if isinstance(model, WeightTable):
        sparse_features = (
            F.col("features") if is_sparse else dense_to_sparse("features", model.width)
        )
        df = model.scored(df, F.when(is_valid, sparse_features))
        score = F.col("score")
    elif is_sparse:
        dot_product = sparse_dot(
            F.when(is_valid, F.col("features")), broadcast_weights(model.weights)
        )
        score = dot_product + float(model.intercept)
    else:
        score = dense_score(model)
    return df.withColumn("score", F.when(is_valid, score))


def predict(df: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` and squared ``loss`` columns, each null where its inputs are invalid."""
    loss = F.when(is_finite("label"), F.expr("(score - label) * (score - label) / 2"))
    return with_validated_score(df, model).withColumn("loss", loss)


def stored_model_loss(moments: Moments, intercept: str = "intercept") -> Column:
    """Return the mean squared loss on a dataset for each row of a model table.

    The loss is computed from the dataset's moments, avoiding a cross join of examples and models.
    """

    def model_dot_sql(vector_sql: str) -> str:
        products_sql = (
            f"zip_with({vector_sql}, concat(weights, array(-1D)), (c, w) -> c * w)"
        )
        return f"aggregate({products_sql}, 0D, (total, product) -> total + product)"

    root_sql = f"array({', '.join(map(array_sql, moments.root))})"
    variance_sql = f"aggregate({root_sql}, 0D, (spread, axis) -> spread + pow({model_dot_sql('axis')}, 2))"
    mean_sql, residue_sql = (
        model_dot_sql(array_sql(vector)) for vector in (moments.mean, moments.residue)
    )
    return F.expr(
        f"({variance_sql} + pow({mean_sql} + {intercept} + {residue_sql}, 2)) / 2"
    )


def l1_penalty(reg_constant: float) -> Column:
    """Return ``reg_constant * sum(abs(w))`` for each row of a model table."""
    return F.expr("aggregate(weights, 0D, (total, w) -> total + abs(w))") * reg_constant


def l2_penalty(reg_constant: float) -> Column:
    """Return ``reg_constant * sum(w**2) / 2`` for each row of a model table."""
    return (
        F.expr("aggregate(weights, 0D, (total, w) -> total + w * w) / 2") * reg_constant
    )


def require_same_width(model: Model, width: int) -> None:
    if model.width != width:
        raise ValueError(
            f"the model has {model.width} weights but the examples {width} features"
        )
