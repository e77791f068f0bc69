"""Advertising jobs that model an outcome from TV, radio and newspaper spend by market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopeworks.functions.losses import EXPONENTIAL, POISSON
from slopeworks.model import LinearModel
from slopeworks.operators import metrics
from slopeworks.operators.ad_csv import CHANNELS, AdCsvTable, validate_files
from slopeworks.operators.ad_reports import (
    ScoreTable,
    is_test_market,
    market_examples,
    write_split,
    with_market_id,
)
from slopeworks.operators.examples import Examples, NoExamplesError, assemble_features
from slopeworks.operators.moments import compute_moments
from slopeworks.operators.ordering import with_prefix_sums
from slopeworks.operators.scoring import scored, stored_model_loss
from slopeworks.plans.inputs import TERMS_SCHEMA, load_latest_model, build_term_table
from slopeworks.sources.folders import workspace
from slopeworks.sources.models import filter_valid_models
from slopeworks.sources.tables import read_table, create_literal_df
from slopeworks.training.ad_regression import (
    AD_SETTINGS,
    TEST_MARKETS,
    run_ad_regression,
)
from slopeworks.training.ad_versions import ModelVersions
from slopeworks.training.descent import fit, fit_moments
from slopeworks.training.estimator import GradientDescent
from slopeworks.training.least_squares import (
    find_influential_rows,
    solve_least_squares,
    standard_errors,
)
from slopeworks.training.many_models import fit_per_group
from slopeworks.training.selection import evaluate_feature_subsets, learning_curve
from slopeworks.training.settings import Settings

REPORT_MODEL = LinearModel.of([0.09375, 0.0625, 0.015625], 1.0)
"""The fixed model used to score submitted reports."""


def _market_examples(spark: SparkSession, data_dir: str) -> Examples:
    return market_examples(read_table(spark, data_dir, "ad_reports"))


def ad_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV lines, train to convergence on markets up to 150, and evaluate on the rest."""
    lines = read_table(spark, data_dir, "ad_csv_lines")
    return run_ad_regression(lines, workspace(spark, "ad-regression") / "quarantine")


def ad_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV lines into a typed table and quarantine the invalid ones."""
    table = AdCsvTable(workspace(spark, "ad-csv"), file_id_type="bigint")
    table.load(read_table(spark, data_dir, "ad_csv_lines"))
    return table.rows()


def ad_csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file passes strict validation, with errors and their locations."""
    return validate_files(read_table(spark, data_dir, "ad_csv_lines"))


def parse_quoted_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw market value with its parsed ID (null if invalid) and row count."""
    market_counts = read_table(spark, data_dir, "ad_reports").groupBy("market").count()
    return with_market_id(market_counts).selectExpr(
        "market", "market_id", "count AS row_count"
    )


def ad_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reports by market and write them as labeled vectors to train and test folders."""
    split_df = write_split(
        _market_examples(spark, data_dir), workspace(spark, "ad-split")
    )
    feature_exprs = (f"features[{i}] AS x{i}" for i in range(len(CHANNELS)))
    return split_df.selectExpr(
        "report_id", "market_id", "split", "label", *feature_exprs
    )


def holdout_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored model and its loss per test market, scored without the intercept."""
    model = load_latest_model(spark, data_dir, len(CHANNELS))
    test_examples = _market_examples(spark, data_dir).where(is_test_market())
    loss = metrics.holdout_loss(
        scored(test_examples, model.without_intercept()), divisor=TEST_MARKETS
    )
    weights = {
        f"w_{name}": F.lit(weight) for name, weight in zip(CHANNELS, model.weights)
    }
    return loss.withColumns(weights | {"intercept": F.lit(model.intercept)})


def ad_holdout_loss_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored advertising models by their loss on the test markets."""
    try:
        test_moments = compute_moments(
            _market_examples(spark, data_dir).where(is_test_market())
        )
    except NoExamplesError:
        return create_literal_df(
            spark,
            [],
            "model_id bigint, test_rows bigint, holdout_loss double,"
            " holdout_loss_no_intercept double, rank int",
        )
    losses = filter_valid_models(
        read_table(spark, data_dir, "weight_vectors"), len(CHANNELS)
    ).select(
        "model_id",
        stored_model_loss(test_moments).alias("holdout_loss"),
        stored_model_loss(test_moments, intercept="0").alias(
            "holdout_loss_no_intercept"
        ),
    )
    ranked_df, _ = with_prefix_sums(
        losses.selectExpr("*", "round(holdout_loss, 6) AS level"),
        ["level", "model_id"],
        better="1",
    )
    return ranked_df.selectExpr(
        "model_id",
        f"{test_moments.count}L AS test_rows",
        "holdout_loss",
        "holdout_loss_no_intercept",
        "int(better + 1) AS rank",
    )


def ad_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scores for all reports to a table, then merge each day's corrections and deletes."""
    table = ScoreTable(workspace(spark, "ad-scores"), REPORT_MODEL)
    table.create(read_table(spark, data_dir, "ad_reports"))
    table.merge(read_table(spark, data_dir, "ad_corrections"))
    return table.read()


def ad_refit_on_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the regression and save a model version for each day with report corrections."""
    versions = ModelVersions(workspace(spark, "ad-versions"))
    reports = read_table(spark, data_dir, "ad_reports")
    versions.update(reports, read_table(spark, data_dir, "ad_corrections"))
    return versions.read()


def ad_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact least-squares solution on the training markets, with standard errors."""
    train_moments = compute_moments(
        _market_examples(spark, data_dir).where(~is_test_market())
    )
    std_errors = standard_errors(train_moments)
    model = solve_least_squares(train_moments)
    rows = [
        *zip(CHANNELS, model.weights, std_errors.weights),
        ("intercept", model.intercept, std_errors.intercept),
    ]
    schema = "term string, coefficient double, std_error double, best_loss double"
    return create_literal_df(
        spark, [(*row, train_moments.loss(model)) for row in rows], schema
    )


def ad_influential_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training reports with the most influence on the fitted model, for review."""
    influential_df = find_influential_rows(
        _market_examples(spark, data_dir).where(~is_test_market())
    )
    return influential_df.select(
        "report_id", "label", "score", "leverage", "cooks_distance"
    )


def ad_channel_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test loss of the optimal fit for every subset of channels."""
    subsets = evaluate_feature_subsets(
        _market_examples(spark, data_dir), is_test_market()
    )
    rows = [
        ("+".join(CHANNELS[i] for i in subset), *losses) for subset, *losses in subsets
    ]
    return create_literal_df(
        spark, rows, "channels string, train_loss double, test_loss double"
    )


def ad_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test loss for increasing numbers of training markets."""
    examples = _market_examples(spark, data_dir)
    curve = learning_curve(examples, "market_id", (10, 25, 50, 100, 150), AD_SETTINGS)
    return create_literal_df(
        spark,
        [
            (
                cutoff,
                trial.train_rows,
                trial.fit.iterations,
                trial.fit.loss,
                trial.test_loss,
            )
            for cutoff, trial in curve.items()
        ],
        "cut int, train_rows bigint, iterations int, train_loss double, test_loss double",
    )


def fit_per_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate regression for each advertiser with at least 20 valid reports."""
    examples = assemble_features(read_table(spark, data_dir, "ad_reports"), CHANNELS)
    advertiser_examples = examples.where("advertiser_id IS NOT NULL")
    fits = fit_per_group(advertiser_examples, "advertiser_id", AD_SETTINGS, min_rows=20)
    weight_exprs = (
        f"weights[{i}] AS w_{channel}" for i, channel in enumerate(CHANNELS)
    )
    return fits.selectExpr(
        "advertiser_id",
        "row_count",
        "iterations",
        *weight_exprs,
        "intercept",
        "final_loss",
    )


def step_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on unscaled spend for ten iterations per step size and flag the runs that diverge."""
    moments = compute_moments(
        assemble_features(read_table(spark, data_dir, "ad_reports"), CHANNELS)
    )
    initial_loss = float(moments.loss(LinearModel.zeros(len(CHANNELS))))
    rows = []
    for step_size in (0.000001, 0.00001, 0.0001, 0.001):
        final_loss = fit_moments(moments, Settings(step_size=step_size)).loss
        rows.append(
            (
                step_size,
                initial_loss,
                final_loss,
                not (final_loss <= initial_loss and final_loss < float("inf")),
            )
        )
    schema = "step_size double, start_loss double, final_loss double, diverged boolean"
    return create_literal_df(spark, rows, schema)


def fit_custom_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson regression on spend in hundreds, using custom prediction and loss functions."""
    reports = read_table(spark, data_dir, "ad_reports")
    examples = assemble_features(reports, CHANNELS, unit=100).where("label >= 0")
    result = fit(
        examples, Settings(step_size=0.02), loss=POISSON, prediction=EXPONENTIAL
    )
    return build_term_table(
        spark, result.model, f"{TERMS_SCHEMA}, final_loss double", [result.loss]
    )


def fit_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the advertising regression as a Spark ML estimator and predict on the test markets."""
    reports = _market_examples(spark, data_dir).rows
    estimator = GradientDescent(
        numFeatures=len(CHANNELS),
        stepSize=AD_SETTINGS.step_size,
        maxIter=AD_SETTINGS.max_iterations,
        tol=AD_SETTINGS.threshold,
    )
    model = estimator.fit(reports.where(~is_test_market()))
    predictions = model.transform(reports.where(is_test_market()))
    return predictions.select("report_id", "market_id", "label", "prediction")
