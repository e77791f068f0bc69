"""Jobs that validate, convert and profile training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopeworks.operators.examples import densify, validate
from slopeworks.operators.profiles import correlate_features, summarize_features
from slopeworks.plans.inputs import (
    DENSE_WIDTH,
    MIXED_WIDTH,
    SPARSE_WIDTH,
    dense_examples,
)
from slopeworks.sources.folders import workspace
from slopeworks.sources.tables import read_table


def validate_examples(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid dense and sparse examples, and count rows by validation result."""
    quarantine_dir = workspace(spark, "rejected-examples")

    def validate_table(table: str, width: int) -> DataFrame:
        counts = validate(
            read_table(spark, data_dir, table), width, quarantine_dir / table, strict
        )
        return counts.selectExpr(f"'{table}' AS table_name", "*")

    return validate_table("dense_examples", DENSE_WIDTH).union(
        validate_table("sparse_examples", SPARSE_WIDTH)
    )


def densify_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mixed examples as dense vectors and return one row per vector element."""
    dense_df = densify(read_table(spark, data_dir, "mixed_examples"), MIXED_WIDTH)
    published_df = workspace(spark, "densified").publish(dense_df)
    return published_df.selectExpr(
        "example_id", "posexplode(features) AS (feature_index, value)"
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dense feature to detect poor scaling, missing values and constant features."""
    return summarize_features(
        read_table(spark, data_dir, "dense_examples"), DENSE_WIDTH
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the dense features and label pairwise to find redundant or uninformative features."""
    return correlate_features(dense_examples(spark, data_dir))
