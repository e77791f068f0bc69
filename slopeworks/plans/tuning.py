"""Hyperparameter tuning and model evaluation jobs. A quarter of the IDs are held out for testing."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import astuple
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopeworks.functions.losses import LOGISTIC
from slopeworks.functions.numbers import is_finite
from slopeworks.functions.vectors import is_valid_vector
from slopeworks.operators.examples import NoExamplesError, is_held_out
from slopeworks.operators.metrics import (
    classifier_metrics,
    conformal_radius,
    with_intervals,
)
from slopeworks.operators.profiles import curvature
from slopeworks.operators.scoring import dense_score, scored
from slopeworks.plans.inputs import (
    DENSE_WIDTH,
    TERMS_SCHEMA,
    dense_examples,
    explode_terms,
    sparse_examples,
)
from slopeworks.sources.folders import workspace
from slopeworks.sources.models import ModelStore
from slopeworks.sources.tables import read_table, create_literal_df
from slopeworks.training import selection
from slopeworks.training.descent import fit
from slopeworks.training.many_models import fit_per_group
from slopeworks.training.settings import Settings


def grid_search_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank twelve combinations of penalty, regularization strength and step size by test loss."""
    grid = [
        Settings(penalty=penalty, reg_constant=reg_constant, step_size=step_size)
        for penalty in ("l1", "l2")
        for reg_constant in (0.002, 0.02, 0.2)
        for step_size in (0.1, 0.4)
    ]
    ranked_trials = selection.grid_search(
        dense_examples(spark, data_dir), is_held_out("example_id"), grid
    )
    return create_literal_df(
        spark,
        [
            (
                settings.penalty,
                settings.reg_constant,
                settings.step_size,
                trial.fit.loss,
                trial.test_loss,
                rank,
            )
            for rank, (settings, trial) in enumerate(ranked_trials, 1)
        ],
        "penalty string, reg_constant double, step_size double,"
        " train_loss double, test_loss double, rank int",
    )


def cross_validate_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation over three L2 regularization strengths."""
    grid = [
        Settings(step_size=0.4, penalty="l2", reg_constant=value)
        for value in (0.0, 0.02, 0.2)
    ]
    results = selection.cross_validate(
        dense_examples(spark, data_dir), "example_id", 5, grid
    )
    rows = []
    for settings, trials in results.items():
        cv_loss = fmean(trial.test_loss for trial in trials)
        for fold, trial in enumerate(trials):
            rows.append(
                (settings.reg_constant, fold, trial.test_rows, trial.test_loss, cv_loss)
            )
    schema = "reg_constant double, fold int, test_rows bigint, test_loss double, cv_loss double"
    return create_literal_df(spark, rows, schema)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining: test on each arrival day after training on all earlier days."""
    examples = dense_examples(spark, data_dir)
    arrival_date = F.expr("date(arrived_at)")
    trials_by_day = selection.walk_forward(
        examples, arrival_date, Settings(step_size=0.3)
    )
    return create_literal_df(
        spark,
        [
            (day, t.train_rows, t.test_rows, t.fit.loss, t.test_loss)
            for day, t in trials_by_day.items()
        ],
        "test_day date, train_rows bigint, test_rows bigint, train_loss double, test_loss double",
    )


def weight_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model per arrival day to track weight drift."""
    examples = dense_examples(spark, data_dir).with_column(
        "day", F.expr("date(arrived_at)")
    )
    daily_models_df = fit_per_group(examples, "day", Settings(step_size=0.3))
    return explode_terms(daily_models_df, "day", "row_count", "final_loss")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in test loss when the model is trained without each feature."""
    examples = dense_examples(spark, data_dir)
    settings = Settings(step_size=0.4)
    baseline, ablations = selection.ablate_features(
        examples, is_held_out("example_id"), settings
    )
    rows = [
        (index, trial.test_loss, trial.test_loss - baseline.test_loss)
        for index, trial in enumerate(ablations)
    ]
    return create_literal_df(
        spark, rows, "feature_index int, test_loss double, loss_increase double"
    )


def l1_regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso weights at five decreasing regularization strengths."""
    settings = Settings(step_size=0.4, max_iterations=4, penalty="l1")
    reg_constants = (1.0, 0.5, 0.2, 0.05, 0.01)
    path = selection.regularization_path(
        dense_examples(spark, data_dir), settings, reg_constants
    )
    rows = [
        (stage, reg_constant, *term)
        for stage, (reg_constant, model) in enumerate(path, 1)
        for term in model.terms()
    ]
    return create_literal_df(
        spark, rows, f"stage int, reg_constant double, {TERMS_SCHEMA}"
    )


def fit_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return losses and gradient norm per iteration to monitor convergence and overfitting."""
    examples = dense_examples(spark, data_dir)
    return create_literal_df(
        spark,
        selection.loss_history(
            examples, is_held_out("example_id"), Settings(step_size=0.4)
        ),
        "iteration int, train_loss double, test_loss double,"
        " gradient_norm double, relative_change double",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the stored model for five more iterations and promote it only if test loss improves."""
    promotion = selection.retrain(
        dense_examples(spark, data_dir),
        is_held_out("example_id"),
        Settings(step_size=0.4, max_iterations=5),
        read_table(spark, data_dir, "weight_vectors"),
        ModelStore(workspace(spark, "models")),
    )
    return create_literal_df(
        spark,
        [astuple(promotion)],
        "old_model_id bigint, old_loss double, new_loss double,"
        " promoted boolean, live_model_id bigint",
    )


def classifier_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic classifier and return its holdout confusion matrix, log loss and exact AUC."""
    examples = dense_examples(spark, data_dir).with_signed_labels()
    is_test = is_held_out("example_id")
    fit_result = fit(
        examples.where(~is_test),
        Settings(step_size=1.0),
        loss=LOGISTIC,
        final_loss=False,
    )
    return classifier_metrics(scored(examples.where(is_test), fit_result.model))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a score and a 90% conformal interval for each held-out or unlabeled example.

    Half of the IDs are used for training. Residuals on another quarter calibrate the interval width.
    """
    examples = dense_examples(spark, data_dir)
    split_bucket = F.expr("pmod(example_id, 4)")
    model = fit(
        examples.where(split_bucket >= 2), Settings(step_size=0.4), final_loss=False
    ).model
    radius = conformal_radius(
        scored(examples.where(split_bucket == 1), model), percent=90
    )
    valid_df = read_table(spark, data_dir, "dense_examples").where(
        is_valid_vector("features", DENSE_WIDTH)
    )
    predictions_df = valid_df.where(
        (split_bucket == 0) | ~is_finite("label")
    ).withColumn("score", dense_score(model))
    return with_intervals(predictions_df, radius).select(
        "example_id", "score", "lower_bound", "upper_bound", "covered"
    )


def stable_step_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the largest stable constant step size for dense and sparse regression."""
    rows = []
    for table_name, load_examples in (
        ("dense_examples", dense_examples),
        ("sparse_examples", sparse_examples),
    ):
        with suppress(NoExamplesError):
            row_count, eigenvalue = curvature(load_examples(spark, data_dir))
            rows.append((table_name, row_count, eigenvalue, 2 / eigenvalue))
    schema = "table_name string, row_count bigint, top_eigenvalue double, max_step_size double"
    return create_literal_df(spark, rows, schema)
