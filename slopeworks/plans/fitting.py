"""Training jobs. By default, each runs ten steps from zero weights at rate step_size / sqrt(t)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopeworks.functions.losses import HINGE, LOGISTIC, SATURATING, Loss, huber
from slopeworks.operators.examples import Examples, is_held_out, require_rows
from slopeworks.operators.metrics import SQUARED_LOSS
from slopeworks.operators.moments import compute_moments
from slopeworks.operators.scoring import scored
from slopeworks.operators.weight_table import WeightTable
from slopeworks.plans.inputs import (
    EMBEDDING_WIDTH,
    TERMS_SCHEMA,
    WIDE_WIDTH,
    dense_examples,
    explode_terms,
    mixed_examples,
    zip_model_terms,
    sparse_examples,
    load_latest_model,
    build_term_table,
)
from slopeworks.sources.folders import CheckpointStore, workspace
from slopeworks.sources.tables import read_table, create_literal_df
from slopeworks.training.descent import fit, fit_moments, fit_resumably
from slopeworks.training.many_models import fit_requested_runs, store_runs
from slopeworks.training.objectives import evaluate
from slopeworks.training.one_vs_rest import OneVsRest
from slopeworks.training.scaling import fit_on_standard_scale
from slopeworks.training.settings import (
    PENALTIES,
    Settings,
    elastic_net_step,
    nonnegative_step,
)
from slopeworks.training.stochastic import fit_in_one_pass, fit_on_minibatches


def _fit_weights(examples: Examples, settings: Settings) -> DataFrame:
    return build_term_table(
        examples.rows.sparkSession, fit(examples, settings, final_loss=False).model
    )


def _fit_weights_with_loss(
    examples: Examples, settings: Settings, loss: Loss
) -> DataFrame:
    result = fit(examples, settings, loss=loss)
    schema = f"{TERMS_SCHEMA}, final_loss double"
    return build_term_table(
        examples.rows.sparkSession, result.model, schema, [result.loss]
    )


def fit_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model for each valid row of ``solver_settings``, and report invalid rows."""
    settings_df = read_table(spark, data_dir, "solver_settings")
    runs = fit_requested_runs(dense_examples(spark, data_dir), settings_df)
    return explode_terms(
        store_runs(runs, workspace(spark, "runs")), "setting_id", "iterations"
    )


def fit_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take one step from the latest model under each update rule, reusing the same gradient."""
    model = load_latest_model(spark, data_dir)
    gradient = evaluate(dense_examples(spark, data_dir), model).gradient
    rows = []
    for penalty in PENALTIES:
        updated_model = Settings(step_size=0.4, penalty=penalty, reg_constant=0.2).step(
            model, gradient, 1
        )
        rows += [(penalty, *term) for term in updated_model.terms()]
    return create_literal_df(spark, rows, f"penalty string, {TERMS_SCHEMA}")


def fit_fixed_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unregularized regression for a fixed number of iterations."""
    return _fit_weights(dense_examples(spark, data_dir), Settings(step_size=0.4))


def fit_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression until a step changes the loss by under 0.1%, and report the stop reason."""
    settings = Settings(step_size=0.5, max_iterations=1000, threshold=0.001)
    result = fit(dense_examples(spark, data_dir), settings)
    schema = f"{TERMS_SCHEMA}, iterations int, final_loss double, stop_reason string"
    return build_term_table(
        spark,
        result.model,
        schema,
        [result.iterations, result.loss, result.stop_reason],
    )


def fit_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression."""
    settings = Settings(step_size=0.4, penalty="l2", reg_constant=0.2)
    return _fit_weights(dense_examples(spark, data_dir), settings)


def fit_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso regression, which shrinks the weights of weak features to exactly 0."""
    settings = Settings(step_size=0.4, penalty="l1", reg_constant=0.2)
    return _fit_weights(dense_examples(spark, data_dir), settings)


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net regression (L1 and L2 penalties) using a custom update rule."""
    settings = Settings(step_size=0.4, penalty=elastic_net_step, reg_constant=0.1)
    return _fit_weights(dense_examples(spark, data_dir), settings)


def fit_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression constrained to nonnegative weights using a custom update rule."""
    settings = Settings(step_size=0.4, penalty=nonnegative_step)
    return _fit_weights(dense_examples(spark, data_dir), settings)


def fit_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the latest model and train for five more steps."""
    initial_model = load_latest_model(spark, data_dir)
    settings = Settings(step_size=0.4, max_iterations=5)
    model = fit(dense_examples(spark, data_dir), settings, start=initial_model).model
    schema = "feature_index int, start_weight double, weight double"
    return create_literal_df(spark, zip_model_terms(initial_model, model), schema)


def fit_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression per step size schedule: one constant, two decaying and one increasing."""
    moments = compute_moments(dense_examples(spark, data_dir))
    schedules = {
        "constant": {"schedule": "constant"},
        "inv_sqrt": {"schedule": "inv_sqrt"},
        "power_down": {"schedule": "power", "decay": 0.75},
        "power_up": {"schedule": "power", "decay": -0.75},
    }
    rows = []
    for name, schedule_kwargs in schedules.items():
        result = fit_moments(
            moments, Settings(step_size=0.2, reg_constant=0.2, **schedule_kwargs)
        )
        rows += [(name, *term, result.loss) for term in result.model.terms()]
    return create_literal_df(
        spark, rows, f"schedule string, {TERMS_SCHEMA}, final_loss double"
    )


def fit_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause training after step 4, then resume from the checkpoint and run to completion."""
    checkpoint_dir = workspace(spark, "resumable-fit")
    settings = Settings(step_size=0.3)
    examples = dense_examples(spark, data_dir)
    paused_model = fit_resumably(
        examples, settings, CheckpointStore(checkpoint_dir), pause_after=4
    )
    final_model = fit_resumably(examples, settings, CheckpointStore(checkpoint_dir))
    schema = "feature_index int, weight_at_stop double, weight double"
    return create_literal_df(spark, zip_model_terms(paused_model, final_model), schema)


def fit_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression on standardized features and return its weights in the original units."""
    model = fit_on_standard_scale(
        dense_examples(spark, data_dir), Settings(step_size=0.4)
    )
    return build_term_table(spark, model)


def fit_sparse_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on 65,536 sparse features."""
    settings = Settings(step_size=0.5, penalty="l2", reg_constant=0.2)
    return _fit_weights(sparse_examples(spark, data_dir), settings)


def fit_sparse_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso regression on sparse features and return the intercept and nonzero weights."""
    settings = Settings(step_size=0.5, penalty="l1", reg_constant=0.001)
    weights = _fit_weights(sparse_examples(spark, data_dir), settings)
    return weights.where("weight != 0 OR feature_index < 0")


def fit_sparse_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sparse logistic classifier for five steps to predict whether the label is positive."""
    examples = sparse_examples(spark, data_dir).with_signed_labels()
    result = fit(
        examples,
        Settings(step_size=2.0, max_iterations=5),
        loss=LOGISTIC,
        final_loss=False,
    )
    return build_term_table(spark, result.model)


def fit_mixed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single regression on a table containing both dense and sparse vectors."""
    return _fit_weights(mixed_examples(spark, data_dir), Settings(step_size=0.5))


def fit_saturating_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with diminishing returns per feature on each of the mixed and sparse tables."""
    rows = []
    for table, load_examples in (
        ("mixed_examples", mixed_examples),
        ("sparse_examples", sparse_examples),
    ):
        result = fit(
            load_examples(spark, data_dir),
            Settings(step_size=0.5),
            prediction=SATURATING,
        )
        rows += [(table, *term, result.loss) for term in result.model.terms()]
    return create_literal_df(
        spark, rows, f"table_name string, {TERMS_SCHEMA}, final_loss double"
    )


def wide_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a billion sparse features from supplied weights, then save and evaluate the model."""
    examples = Examples.usable(read_table(spark, data_dir, "wide_examples"), WIDE_WIDTH)
    is_test = is_held_out("example_id")
    test_examples = require_rows(examples.where(is_test), "test")
    initial_model = WeightTable.of_entries(
        read_table(spark, data_dir, "wide_weights"), WIDE_WIDTH
    )
    settings = Settings(step_size=0.5, max_iterations=1000, threshold=0.001)
    result = fit(examples.where(~is_test), settings, start=initial_model)
    model = result.model.save(workspace(spark, "wide-model"))
    (test_loss,) = (
        scored(test_examples, model).selectExpr(f"avg({SQUARED_LOSS})").first()
    )
    run_summary = {
        "iterations": result.iterations,
        "test_loss": test_loss,
        "stop_reason": result.stop_reason,
    }
    return model.terms().withColumns(
        {name: F.lit(value) for name, value in run_summary.items()}
    )


def fit_logistic_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier with logistic loss to predict whether the label is positive."""
    examples = dense_examples(spark, data_dir).with_signed_labels()
    return _fit_weights_with_loss(examples, Settings(step_size=1.0), LOGISTIC)


def fit_hinge_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear support vector classifier using hinge loss and an L2 penalty."""
    examples = dense_examples(spark, data_dir).with_signed_labels()
    settings = Settings(step_size=0.5, penalty="l2", reg_constant=0.02)
    return _fit_weights_with_loss(examples, settings, HINGE)


def fit_huber_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression with Huber loss, which is robust to label outliers."""
    return _fit_weights_with_loss(
        dense_examples(spark, data_dir), Settings(step_size=0.5), huber(1.0)
    )


def fit_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per class in ``embeddings`` and predict the class of each held-out vector."""
    embeddings_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id",
        "double(label) AS label",
        "cast(embedding AS array<double>) AS features",
    )
    examples = Examples.usable(embeddings_df, EMBEDDING_WIDTH)
    is_test = is_held_out("vec_id")
    classifier = OneVsRest.fit(examples.where(~is_test), Settings(step_size=1.0))
    return classifier.classify(examples.where(is_test)).selectExpr(
        "vec_id",
        "int(label) AS label",
        "int(predicted_label) AS predicted_label",
        "score",
    )


def fit_minibatch_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression with mini-batch SGD, drawing a new 10% sample at each step."""
    model, row_count, loss = fit_on_minibatches(
        dense_examples(spark, data_dir), fraction=0.1
    )
    schema = f"{TERMS_SCHEMA}, row_count bigint, final_loss double"
    return build_term_table(spark, model, schema, [row_count, loss])


def fit_one_pass_sgd(
    spark: SparkSession, data_dir: str, shards: int | None = None
) -> DataFrame:
    """Fit a sparse regression with single-pass SGD and score the held-out examples.

    Averages one model per shard. By default, ``shards`` scales with the number of training rows.
    """
    examples = sparse_examples(spark, data_dir)
    is_test = is_held_out("example_id")
    test_examples = require_rows(examples.where(is_test), "test")
    model = fit_in_one_pass(examples.where(~is_test), "example_id", shards)
    return scored(test_examples, model).select("example_id", "label", "score")
