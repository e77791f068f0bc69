"""Jobs that apply stored models, by default the latest valid model of the matching width."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopeworks.model import INTERCEPT_INDEX
from slopeworks.operators import metrics
from slopeworks.operators.examples import NoExamplesError
from slopeworks.operators.moments import compute_moments
from slopeworks.operators.scoring import (
    l1_penalty,
    l2_penalty,
    predict,
    scored,
    stored_model_loss,
)
from slopeworks.plans.inputs import (
    DENSE_WIDTH,
    SPARSE_WIDTH,
    dense_examples,
    sparse_examples,
    load_latest_model,
    build_term_table,
)
from slopeworks.sources.folders import workspace
from slopeworks.sources.models import get_latest_model, filter_valid_models
from slopeworks.sources.tables import read_table, create_literal_df
from slopeworks.training.objectives import evaluate


def _publish_predictions(
    spark: SparkSession, data_dir: str, table: str, width: int
) -> DataFrame:
    model_id, model = get_latest_model(
        read_table(spark, data_dir, "weight_vectors"), width
    )
    predictions = predict(read_table(spark, data_dir, table), model)
    return workspace(spark, "predictions").publish(
        predictions.selectExpr(
            "example_id", f"{model_id}L AS model_id", "score", "loss"
        )
    )


def _score_dense_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(dense_examples(spark, data_dir), load_latest_model(spark, data_dir))


def predict_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a score for every dense example, and its squared loss where the label is known."""
    return _publish_predictions(spark, data_dir, "dense_examples", DENSE_WIDTH)


def predict_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a score for every sparse example, and its squared loss where the label is known."""
    return _publish_predictions(spark, data_dir, "sparse_examples", SPARSE_WIDTH)


def mean_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid dense model's mean squared loss and L1/L2 objectives (strength 0.2)."""
    moments = compute_moments(dense_examples(spark, data_dir))
    models = filter_valid_models(
        read_table(spark, data_dir, "weight_vectors"), DENSE_WIDTH
    )
    loss = F.col("mean_loss")
    return models.withColumn("mean_loss", stored_model_loss(moments)).select(
        "model_id",
        F.expr(f"{moments.count}L AS row_count"),
        loss,
        (loss + l1_penalty(0.2)).alias("l1_objective"),
        (loss + l2_penalty(0.2)).alias("l2_objective"),
    )


def mean_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's mean squared-loss gradient over all dense examples."""
    evaluation = evaluate(
        dense_examples(spark, data_dir), load_latest_model(spark, data_dir)
    )
    schema = "feature_index int, gradient double, row_count bigint"
    return build_term_table(spark, evaluation.gradient, schema, [evaluation.row_count])


def mean_gradient_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gradient over the sparse examples, including indices absent from the data."""
    evaluation = evaluate(
        sparse_examples(spark, data_dir),
        load_latest_model(spark, data_dir, SPARSE_WIDTH),
    )
    return build_term_table(
        spark, evaluation.gradient, "feature_index int, gradient double"
    )


def sampled_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean gradient from a seeded 10% sample of the dense examples."""
    model = load_latest_model(spark, data_dir)
    try:
        evaluation = evaluate(
            dense_examples(spark, data_dir).sample(0.1, seed=0), model
        )
        rows = [
            (index, evaluation.row_count, gradient)
            for index, gradient in evaluation.gradient.terms()
        ]
    except NoExamplesError:
        rows = [(index, 0, None) for index in range(INTERCEPT_INDEX, model.width)]
    return create_literal_df(
        spark, rows, "feature_index int, sample_rows bigint, gradient double"
    )


def high_loss_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the examples whose loss under the latest model exceeds ten times the mean loss."""
    outliers = metrics.filter_high_loss_rows(
        _score_dense_examples(spark, data_dir), factor=10
    )
    return outliers.select("example_id", "source_id", "label", "score", "loss_ratio")


def error_metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and error metrics per source to show where the latest model underperforms."""
    return metrics.error_metrics(_score_dense_examples(spark, data_dir), "source_id")


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of the latest model's absolute error per source."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return metrics.error_quantiles(
        _score_dense_examples(spark, data_dir), "source_id", quantiles
    )


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest model's scores with the labels in each score decile."""
    deciles = metrics.calibration(
        _score_dense_examples(spark, data_dir), tiebreak="example_id", bands=10
    )
    return deciles.withColumnRenamed("band", "decile")
