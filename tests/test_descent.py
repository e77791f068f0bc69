"""Test gradient descent on small worked examples, and each code path against a reference loop."""

import math

import numpy as np
import pytest
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
from pyspark.sql import functions as F

from slopeworks import Examples, LinearModel, Settings, fit
from slopeworks.functions.losses import (
    EXPONENTIAL,
    LOGISTIC,
    LOSSES,
    POISSON,
    SATURATING,
    SQUARED,
    Loss,
    Prediction,
)
from slopeworks.operators import blocks
from slopeworks.operators.examples import NoExamplesError
from slopeworks.operators.moments import Moments, compute_moments
from slopeworks.sources.folders import CheckpointStore
from slopeworks.sources.tables import create_literal_df
from slopeworks.training.descent import fit_moments, fit_resumably, minimize
from slopeworks.training.objectives import evaluate, objective_from_moments
from slopeworks.training.settings import plain_step
from tests.support import (
    DENSE_SCHEMA,
    INF,
    NAN,
    SPARSE_SCHEMA,
    assert_model,
    brute_force_descent,
    brute_force_saturation,
    dense_examples,
    make_regression_data,
    sparse_examples,
)

# Four points on the plane y = 2 * x0 - x1 + 1.
X = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [2.0, 0.0]])
Y = np.array([3.0, 0.0, 2.0, 5.0])
EXACT_MODEL = LinearModel.of([2, -1], 1)

CUSTOM_SQUARED_LOSS = Loss(SQUARED.value, SQUARED.derivative)


@pytest.fixture(scope="module")
def plane(spark):
    return compute_moments(dense_examples(spark, X, Y))


@pytest.mark.parametrize(
    ("changes", "steps", "weights", "intercept", "loss"),
    [
        ({}, 1, [1.875, 0.25], 1.25, 0.519531),
        ({}, 2, [1.6875, -0.109375], 0.875, 0.193176),
        ({}, 1000, [2, -1], 1, 0),
        (
            {"penalty": "l2", "reg_constant": 0.5},
            2,
            [1.21875, -0.171875],
            0.875,
            0.521179,
        ),
        ({"penalty": "l1", "reg_constant": 1}, 1, [1.375, 0], 1.25, 0.386719),
        ({"penalty": "l1", "reg_constant": 1}, 2, [1.09375, 0], 1.1875, 0.580811),
        ({"schedule": "inv_sqrt"}, 2, [1.742417, -0.004116], 0.984835, 0.230047),
        (
            {"schedule": "power", "reg_constant": 0.5},
            2,
            [1.682218, 0.015615],
            0.965456,
            0.246954,
        ),
        (
            {"schedule": lambda settings, t: settings.step_size},
            2,
            [1.6875, -0.109375],
            0.875,
            0.193176,
        ),
    ],
)
def test_worked_examples(plane, changes, steps, weights, intercept, loss):
    settings = Settings(
        step_size=0.5, max_iterations=steps, **{"schedule": "constant"} | changes
    )
    result = fit_moments(plane, settings)
    assert_model(result.model, weights, intercept, 1e-6)
    assert result.loss == pytest.approx(loss, abs=1e-6)
    assert (result.iterations, result.stop_reason) == (steps, "max_iterations")
    assert not np.signbit(result.model.weights[result.model.weights == 0]).any()


def test_convergence_threshold_stops_training_and_keeps_last_update(plane):
    result = fit_moments(
        plane, Settings(step_size=0.5, max_iterations=1000, threshold=0.1)
    )
    assert (result.iterations, result.stop_reason) == (17, "converged")
    assert_model(result.model, [2.054989, -0.593707], 0.763665, 1e-6)


@pytest.mark.parametrize(
    ("limit", "reason"), [(16, "max_iterations"), (17, "converged")]
)
def test_stop_reason_is_max_iterations_only_if_not_converged(plane, limit, reason):
    settings = Settings(step_size=0.5, max_iterations=limit, threshold=0.1)
    assert fit_moments(plane, settings).stop_reason == reason


def test_warm_start_from_exact_fit_runs_one_iteration(spark):
    settings = Settings(0.5, 1000, 0.001, "l2", reg_constant=0.5, schedule="constant")
    for loss in (SQUARED, CUSTOM_SQUARED_LOSS):
        result = fit(
            dense_examples(spark, X, Y), settings, start=EXACT_MODEL, loss=loss
        )
        assert result.iterations == 1
        assert_model(result.model, [1.5, -0.75], 1)


def test_loss_keeps_decreasing_below_moments_precision(plane):
    settings = Settings(
        step_size=0.5, max_iterations=1000, threshold=0.001, schedule="constant"
    )
    result = fit_moments(plane, settings)
    assert result.iterations == 1000
    assert 0 < result.loss < 1e-17


def test_diverging_run_continues_until_loss_is_non_finite(plane):
    settings = Settings(
        step_size=50, max_iterations=1000, threshold=0.001, schedule="constant"
    )
    result = fit_moments(plane, settings)
    assert result.stop_reason == "diverged"
    assert 50 < result.iterations < 100


def test_penalties_have_no_effect_when_reg_constant_is_zero(plane):
    unpenalized = fit_moments(plane, Settings(reg_constant=0)).model
    for penalty in ("l1", "l2"):
        model = fit_moments(plane, Settings(reg_constant=0, penalty=penalty)).model
        assert_model(model, unpenalized.weights, unpenalized.intercept, 0)


@pytest.mark.parametrize(
    ("threshold", "final_loss", "passes_with_loss"),
    [
        (None, False, [False] * 5),
        (None, True, [False] * 5 + [True]),
        (0.0, False, [True] * 6),
    ],
)
def test_loss_is_computed_with_gradient_or_skipped(
    plane, threshold, final_loss, passes_with_loss
):
    with_loss_flags = []

    def objective(model, with_loss):
        with_loss_flags.append(with_loss)
        return objective_from_moments(plane)(model, with_loss)

    minimize(objective, Settings(0.1, 5, threshold), LinearModel.zeros(2), final_loss)
    assert with_loss_flags == passes_with_loss


@pytest.mark.parametrize(
    "wrong",
    [
        {"penalty": "L2"},
        {"schedule": "cosine"},
        {"step_size": 0},
        {"step_size": NAN},
        {"reg_constant": -0.1},
        {"decay": INF},
        {"threshold": NAN},
        {"max_iterations": 0},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


@pytest.mark.parametrize("make", [dense_examples, sparse_examples])
@pytest.mark.parametrize(
    ("width", "loss"),
    [
        (3, SQUARED),
        (12, SQUARED),
        (600, SQUARED),
        (12, CUSTOM_SQUARED_LOSS),
        (120, CUSTOM_SQUARED_LOSS),
    ],
)
def test_every_code_path_matches_reference(spark, make, width, loss):
    x, y = make_regression_data(60, width, density=min(0.7, 8 / width))
    x[0] = 0
    result = fit(
        make(spark, x, y), Settings(0.2, 3, penalty="l2", reg_constant=0.1), loss=loss
    )
    weights, intercept, _ = brute_force_descent(x, y, 0.2, 3, l2=0.1)
    assert_model(result.model, weights, intercept)
    assert result.loss == pytest.approx(np.mean((x @ weights + intercept - y) ** 2) / 2)


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_fit_matches_mllib_sgd(spark):
    x, y = make_regression_data(50, 3)
    points = [LabeledPoint(label, [*row, 1.0]) for row, label in zip(x, y)]
    mllib_model = LinearRegressionWithSGD.train(
        spark.sparkContext.parallelize(points, 2),
        iterations=5,
        step=0.2,
        convergenceTol=0.0,
    )
    *weights, intercept = mllib_model.weights
    assert_model(
        fit(dense_examples(spark, x, y), Settings(0.2, 5)).model, weights, intercept
    )


def test_tree_aggregation_sums_partition_gradients(spark, monkeypatch):
    monkeypatch.setattr(blocks, "SUM_BYTES", 0)
    x, y = make_regression_data(5, 600, density=0.02)
    repartitioned = Examples(sparse_examples(spark, x, y).rows.repartition(11), 600)
    actual = evaluate(repartitioned, LinearModel.zeros(600))
    assert actual.row_count == 5
    assert_model(actual.gradient, -y @ x / 5, -y.mean())


@pytest.mark.parametrize("loss", [*LOSSES.values(), EXPONENTIAL.followed_by(POISSON)])
def test_array_and_column_loss_implementations_match(spark, loss):
    x, y = make_regression_data(60, 40, density=0.3)
    examples = sparse_examples(spark, x, np.sign(y))
    model = LinearModel.of(x[0], 0.2)
    expected = evaluate(examples, model, Loss(loss.value, loss.derivative))
    actual = evaluate(examples, model, loss)
    assert actual.loss == pytest.approx(expected.loss)
    assert_model(
        actual.gradient, expected.gradient.weights, expected.gradient.intercept, 1e-6
    )


@pytest.mark.parametrize("make", [dense_examples, sparse_examples])
@pytest.mark.parametrize("width", [3, 48, 600])
def test_custom_prediction_trains_with_any_feature_count(spark, make, width):
    x, y = make_regression_data(40, width, density=min(0.7, 8 / width))
    x[0] = 0
    result = fit(
        make(spark, x, y), Settings(0.5, 2), prediction=SATURATING, final_loss=False
    )
    assert_model(result.model, *brute_force_saturation(x, y, 0.5, 2))


def test_poisson_loss_is_exact_when_prediction_underflows(spark):
    examples = dense_examples(spark, [[3800.0]], [0.25])
    actual = evaluate(examples, LinearModel.of([-1.0]), POISSON, EXPONENTIAL)
    assert actual.loss == 950
    assert_model(actual.gradient, [-950], -0.25)


def test_custom_prediction_matches_equivalent_link_function(spark):
    def predict(features, weights, intercept):
        products = F.zip_with(features, weights, lambda x, w: x * w)
        return F.exp(F.aggregate(products, intercept, lambda acc, x: acc + x))

    def compute_gradient(features, weights, intercept):
        predicted = predict(features, weights, intercept)
        return F.transform(features, lambda x: predicted * x), predicted

    expected = brute_force_descent(
        X, Y, 0.05, 2, lambda score, label: np.exp(score) - label
    )
    for prediction in (EXPONENTIAL, Prediction(predict, compute_gradient)):
        examples = dense_examples(spark, X, Y)
        result = fit(examples, Settings(0.05, 2), loss=POISSON, prediction=prediction)
        assert_model(result.model, *expected[:2])


def test_logistic_loss_is_finite_for_extreme_scores(spark):
    examples = dense_examples(spark, [[1e6], [-1e6]], [-1.0, -1.0])
    actual = evaluate(examples, LinearModel.of([1.0]), LOGISTIC)
    assert actual.loss == 5e5
    assert_model(actual.gradient, [5e5], 0.5)


def test_null_row_loss_propagates_as_nan(spark):
    nullable_loss = Loss(
        lambda score, label: F.log(label), lambda score, label: score - label
    )
    assert math.isnan(
        evaluate(dense_examples(spark, X, Y), EXACT_MODEL, nullable_loss).loss
    )


@pytest.mark.parametrize(
    ("row", "verdict"),
    [
        ((9, None, [1.0, 1.0]), "bad_label"),
        ((9, 1.0, None), "no_vector"),
        ((9, 1.0, [1.0]), "wrong_size"),
        ((9, 1.0, [1.0, None]), "bad_value"),
    ],
)
def test_invalid_row_is_skipped_by_usable_and_rejected_by_strict(spark, row, verdict):
    df = create_literal_df(spark, [(1, 1.0, [1.0, 2.0]), row], DENSE_SCHEMA)
    assert compute_moments(Examples.usable(df, 2)).count == 1
    with pytest.raises(Exception, match=f"unusable example: {verdict}"):
        fit(Examples.strict(df, 2))


@pytest.mark.parametrize("loss", [SQUARED, CUSTOM_SQUARED_LOSS])
@pytest.mark.parametrize(
    ("schema", "width"), [(DENSE_SCHEMA, 2), (DENSE_SCHEMA, 20), (SPARSE_SCHEMA, 1000)]
)
def test_training_without_valid_examples_raises(spark, schema, width, loss):
    with pytest.raises(NoExamplesError):
        fit(
            Examples.usable(create_literal_df(spark, [(1, NAN, None)], schema), width),
            loss=loss,
        )


def test_initial_model_with_wrong_feature_count_is_rejected(spark):
    with pytest.raises(ValueError, match="3 weights"):
        fit(dense_examples(spark, X, Y), start=LinearModel.zeros(3))


def test_training_does_not_leak_persisted_rdds(spark):
    initial_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    x, y = make_regression_data(10, 600, density=0.01)
    fit(sparse_examples(spark, x, y), Settings(max_iterations=1))
    fit(
        dense_examples(spark, X, Y),
        Settings(max_iterations=1),
        loss=CUSTOM_SQUARED_LOSS,
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == initial_rdd_count


def test_interrupted_run_resumes_without_repeating_steps(spark, folder):
    examples, rates = dense_examples(spark, X, Y), []

    def fail_on_fourth_call(weights, gradient, reg_constant, rate):
        rates.append(rate)
        if len(rates) == 4:
            raise ConnectionError("made-up failure")
        return plain_step(weights, gradient, reg_constant, rate)

    settings = Settings(0.5, 1000, 0.1, penalty=fail_on_fourth_call)
    with pytest.raises(ConnectionError):
        fit_resumably(examples, settings, CheckpointStore(folder))
    assert CheckpointStore(folder).last()["step"] == 3
    for _ in range(2):
        model = fit_resumably(examples, settings, CheckpointStore(folder))
        assert_model(model, [2.054989, -0.593707], 0.763665, 1e-6)
    assert rates == [0.5 / math.sqrt(t) for t in [1, 2, 3, 4, *range(4, 18)]]


def test_fit_moments_stops_at_same_iteration_as_reference():
    for seed in range(25):
        x, y = make_regression_data(50, 4, seed)
        weights, intercept, steps = brute_force_descent(x, y, 0.3, 1000, threshold=1e-4)
        result = fit_moments(
            Moments.of_matrix(np.column_stack([x, y])), Settings(0.3, 1000, 1e-4)
        )
        assert result.iterations == steps
        assert_model(result.model, weights, intercept)


@pytest.mark.parametrize(("width", "used"), [(3, 3), (20, 20), (600, 3)])
def test_near_exact_fit_stops_at_same_iteration_as_reference(spark, width, used):
    rng = np.random.default_rng(1)
    x = np.zeros((400, width))
    x[:, :used] = rng.normal(size=(400, used))
    y = (x[:, :used] @ rng.normal(size=used) + 0.5).round(6)
    step_size = 0.5 if width < 600 else 1.5
    weights, intercept, steps = brute_force_descent(
        x, y, step_size, 1000, threshold=0.001
    )
    result = fit(dense_examples(spark, x, y), Settings(step_size, 1000, 0.001))
    assert (result.iterations, result.stop_reason) == (steps, "converged")
    loss = np.mean((x @ weights + intercept - y) ** 2) / 2
    assert loss < 1e-13 and result.loss == pytest.approx(loss, rel=1e-6, abs=0)
