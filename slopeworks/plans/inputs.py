"""Shared helpers that load examples and models and format results for the built-in jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from slopeworks.model import LinearModel
from slopeworks.operators.examples import Examples, from_mixed
from slopeworks.sources.models import get_latest_model
from slopeworks.sources.tables import read_table, create_literal_df

DENSE_WIDTH = 20
MIXED_WIDTH = 48
EMBEDDING_WIDTH = 64
SPARSE_WIDTH = 65536
WIDE_WIDTH = 1 << 30

TERMS_SCHEMA = "feature_index int, weight double"


def dense_examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.usable(read_table(spark, data_dir, "dense_examples"), DENSE_WIDTH)


def sparse_examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.usable(read_table(spark, data_dir, "sparse_examples"), SPARSE_WIDTH)


def mixed_examples(spark: SparkSession, data_dir: str) -> Examples:
    examples_df = from_mixed(read_table(spark, data_dir, "mixed_examples"), MIXED_WIDTH)
    return Examples.usable(examples_df, MIXED_WIDTH)


def load_latest_model(
    spark: SparkSession, data_dir: str, width: int = DENSE_WIDTH
) -> LinearModel:
    """Load the latest valid model with ``width`` features."""
    return get_latest_model(read_table(spark, data_dir, "weight_vectors"), width)[1]


def build_term_table(
    spark: SparkSession,
    model: LinearModel,
    schema: str = TERMS_SCHEMA,
    extra_values: Sequence = (),
) -> DataFrame:
    """Return one row per model term (intercept at index -1), with ``extra_values`` appended."""
    return create_literal_df(
        spark, ((*term, *extra_values) for term in model.terms()), schema
    )


def zip_model_terms(
    first: LinearModel, second: LinearModel
) -> Iterable[tuple[int, float, float]]:
    """Yield each feature index with its weight in both models."""
    return ((*term, weight) for term, (_, weight) in zip(first.terms(), second.terms()))


def explode_terms(
    models: DataFrame, leading_col: str, *trailing_cols: str
) -> DataFrame:
    """Explode ``weights`` and ``intercept`` into one row per term, like :func:`build_term_table`."""
    terms = models.selectExpr(
        leading_col,
        "posexplode(array_prepend(weights, intercept)) AS (place, weight)",
        *trailing_cols,
    )
    return terms.selectExpr(
        leading_col, "place - 1 AS feature_index", "weight", *trailing_cols
    )
