"""Tests for moment aggregation and moment-based model fitting."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from slopeworks import LinearModel, Settings, fit
from slopeworks.operators import moments
from slopeworks.operators.examples import NoExamplesError, is_held_out
from slopeworks.operators.moments import (
    Moments,
    compute_moments_by_key,
    moments_in_order,
    moments_table,
)
from slopeworks.operators.profiles import (
    correlate_features,
    curvature,
    estimate_top_eigenvalue,
)
from slopeworks.sources.models import MODEL_SCHEMA, ModelStore, get_latest_model
from slopeworks.sources.tables import SCHEMAS, create_literal_df
from slopeworks.training import least_squares, one_vs_rest, selection, summaries
from slopeworks.training.many_models import (
    fit_per_group,
    fit_requested_runs,
    load_run,
    store_runs,
)
from slopeworks.training.one_vs_rest import OneVsRest
from slopeworks.training.scaling import fit_on_standard_scale
from slopeworks.training.stochastic import fit_on_minibatches
from tests.support import (
    assert_model,
    brute_force_descent,
    dense_examples,
    make_regression_data,
    collect_sorted_rows,
    sparse_examples,
)


def summarize(x, y):
    return Moments.of_matrix(np.column_stack([x, y]))


@settings(deadline=None, database=None, max_examples=50)
@given(arrays(np.float64, (12, 3), elements=st.floats(-1e3, 1e3)), st.integers(1, 11))
def test_merged_partial_moments_match_full_dataset(rows, split_index):
    merged = Moments.of_matrix(rows[:split_index]) + Moments.of_matrix(
        rows[split_index:]
    )
    np.testing.assert_allclose(merged.mean, rows.mean(axis=0), atol=1e-9)
    np.testing.assert_allclose(merged.covariance, np.cov(rows.T, bias=True), atol=1e-6)


@pytest.mark.filterwarnings("ignore:overflow")
def test_squared_feature_overflow_affects_loss_only_with_nonzero_weight():
    summary = summarize([[1e200, 1.0], [0.0, 2.0]], [1.0, 4.0])
    assert summary.loss(LinearModel.of([0, 1])) == pytest.approx(1.0)
    assert summary.loss(LinearModel.of([1, 1])) == np.inf


@pytest.mark.parametrize("width", [3, 8])
def test_correlations_are_shift_and_scale_invariant_and_null_for_constants(
    spark, width
):
    x, y = make_regression_data(90, width)
    expected = np.corrcoef(np.column_stack([x, y]).T)
    x[:, 0], x[:, 1], x[:, 2] = x[:, 0] + 1e9, x[:, 1] * 1e-9, 0.1
    for a, b, actual in collect_sorted_rows(
        correlate_features(dense_examples(spark, x, y))
    ):
        assert actual == (
            None if 2 in (a, b) else pytest.approx(expected[a, b], abs=1e-6)
        )


def test_many_groups_are_merged_in_bounded_memory(spark, monkeypatch):
    monkeypatch.setattr(moments, "TASK_BYTES", 1)
    x, y = make_regression_data(120, 8)
    key = F.expr("nullif(example_id % 10, 0)")
    groups = collect_sorted_rows(moments_table(dense_examples(spark, x, y), key))
    assert [(key, count) for key, count, *_ in groups] == [
        (key or None, 12) for key in range(10)
    ]
    expected = np.cov(np.column_stack([x, y])[3::10].T, bias=True)
    np.testing.assert_allclose(Moments.of_lists(*groups[3][1:]).covariance, expected)


@pytest.mark.parametrize("width", [2, 8])
def test_array_key_assigns_row_to_multiple_groups(spark, width):
    x, y = make_regression_data(30, width)
    divisors = F.expr("filter(array(2, 3), divisor -> example_id % divisor = 0)")
    groups = compute_moments_by_key(dense_examples(spark, x, y), divisors)
    assert {key: group.count for key, group in groups.items()} == {2: 15, 3: 10}
    np.testing.assert_allclose(
        groups[3].covariance, summarize(x[::3], y[::3]).covariance
    )


def test_groups_over_collect_limit_raise_but_can_be_iterated(spark, monkeypatch):
    monkeypatch.setattr(moments, "COLLECT_BYTES", 4000)
    examples = dense_examples(spark, *make_regression_data(40, 8))
    assert len(compute_moments_by_key(examples, F.expr("example_id % 2"))) == 2
    with pytest.raises(ValueError, match="moments_table"):
        compute_moments_by_key(examples, F.col("example_id"))
    sorted_groups = moments_in_order(examples, F.expr("-example_id"))
    assert [(key, group.count) for key, group in sorted_groups] == [
        (n, 1) for n in range(-39, 1)
    ]


@pytest.mark.parametrize("width", [2, 7])
def test_groups_train_and_stop_independently(spark, width):
    x, y = make_regression_data(200, width)
    group_ids = np.minimum(np.arange(200) // 30, 4)
    group_ids[0], y[group_ids == 1] = -1, 0
    examples = dense_examples(spark, x, y).with_column(
        "shop", F.expr("if(example_id = 0, -1, least(example_id div 30, 4))")
    )
    fits = collect_sorted_rows(
        fit_per_group(examples, "shop", Settings(0.2, 60, 0.01), min_rows=2)
    )
    assert [row[0] for row in fits] == [0, 1, 2, 3, 4]
    for shop, row_count, weights, intercept, iterations, _ in fits:
        mask = group_ids == shop
        *model, steps = brute_force_descent(x[mask], y[mask], 0.2, 60, threshold=0.01)
        assert (row_count, iterations) == (mask.sum(), steps)
        np.testing.assert_allclose(
            [*weights, intercept], [*model[0], model[1]], atol=1e-9
        )


def test_scaling_feature_only_rescales_its_weight_in_standardized_fit(spark):
    x, y = make_regression_data(50, 3)
    x[:, 2] = 0.3
    baseline = fit_on_standard_scale(dense_examples(spark, x, y), Settings(0.4))
    scaled = fit_on_standard_scale(
        dense_examples(spark, x * [10, 1, 1], y), Settings(0.4)
    )
    assert_model(scaled, baseline.weights / [10, 1, 1], baseline.intercept)
    assert baseline.weights[2] == 0


def test_least_squares_matches_closed_form_solution():
    x, y = make_regression_data(30, 3)
    design = np.column_stack([x, np.ones(30)])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, y)
    std_errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss / 26)
    assert_model(
        least_squares.solve_least_squares(summarize(x, y)),
        coefficients[:3],
        coefficients[3],
    )
    assert_model(
        least_squares.standard_errors(summarize(x, y)), std_errors[:3], std_errors[3]
    )
    with pytest.raises(ValueError, match="more than 4 rows"):
        least_squares.standard_errors(summarize(x[:4], y[:4]))


def test_rank_deficient_feature_subsets_are_skipped(spark):
    x, y = make_regression_data(60, 3)
    x[:, 1], x[:, 2] = 3 * x[:, 0] + 0.7, 0.1
    results = selection.evaluate_feature_subsets(
        dense_examples(spark, x, y), is_held_out("example_id")
    )
    assert [subset for subset, *_ in results] == [(0,), (1,)]
    with pytest.raises(ValueError, match="not unique"):
        least_squares.solve_least_squares(summarize(x, y))


def test_empty_split_or_fold_raises(spark):
    examples = dense_examples(spark, *make_regression_data(4, 2))
    with pytest.raises(NoExamplesError, match="test"):
        selection.grid_search(examples, F.lit(False), [Settings()])
    with pytest.raises(NoExamplesError, match="training"):
        selection.grid_search(examples, F.lit(True), [Settings()])
    with pytest.raises(NoExamplesError, match="fold 4"):
        selection.cross_validate(examples, "example_id", 5, [Settings()])


def test_grid_search_ranks_diverged_run_last(spark):
    grid = [
        Settings(step_size=1e200),
        Settings(step_size=0.01),
        Settings(step_size=0.3),
    ]
    examples = dense_examples(spark, *make_regression_data(40, 2))
    ranked = selection.grid_search(examples, is_held_out("example_id"), grid)
    assert [params for params, _ in ranked] == grid[::-1]


def test_learning_curve_skips_empty_cutoffs_and_allows_empty_test_set(spark):
    examples = dense_examples(spark, *make_regression_data(10, 2))
    curve = selection.learning_curve(examples, "example_id", [-1, 4, 20], Settings())
    assert {
        cutoff: (trial.train_rows, trial.test_loss) for cutoff, trial in curve.items()
    } == {
        4: (5, None),
        20: (10, None),
    }


def test_model_promotion_is_idempotent(spark, folder):
    x, y = make_regression_data(40, 2)
    examples = dense_examples(spark, x, y)
    is_test = is_held_out("example_id")
    store = ModelStore(folder)
    models_df = create_literal_df(
        spark, [(1, None, [0.0, 0.0], 0.0), (5, None, None, 0.0)], MODEL_SCHEMA
    )

    worse = selection.retrain(
        examples, is_test, Settings(step_size=50), models_df, store
    )
    assert (worse.promoted, worse.live_model_id, store.read().count()) == (False, 1, 2)
    for _ in range(2):
        better = selection.retrain(examples, is_test, Settings(), models_df, store)
        assert (better.promoted, better.live_model_id) == (True, 6)
    assert collect_sorted_rows(store.read().select("model_id")) == [(1,), (5,), (6,)]
    train_mask = np.arange(40) % 4 != 0
    expected = brute_force_descent(x[train_mask], y[train_mask], 0.1, 10)
    assert_model(get_latest_model(store.read(), 2)[1], *expected[:2])
    with pytest.raises(ValueError, match="taken"):
        selection.retrain(examples, is_test, Settings(step_size=0.2), models_df, store)
    with pytest.raises(ValueError, match="no sound stored model"):
        get_latest_model(models_df, 3)


@pytest.mark.parametrize("width", [2, 600])
def test_store_runs_saves_models_and_rejection_reasons(spark, folder, caplog, width):
    x, y = make_regression_data(20, width, density=2 / width)
    rows = [(1, *[None] * 7), (2, "L2", *[None] * 6)]
    requests_df = create_literal_df(spark, rows, SCHEMAS["solver_settings"])
    trained_df = store_runs(
        fit_requested_runs(dense_examples(spark, x, y), requests_df), folder
    )
    assert collect_sorted_rows(trained_df.select("setting_id")) == [(1,)]
    assert_model(load_run(folder, 1), *brute_force_descent(x, y, 0.1, 10)[:2])
    assert "1 settings were refused" in caplog.text
    with pytest.raises(ValueError, match="unknown penalty 'L2'"):
        load_run(folder, 2)


@pytest.mark.parametrize("numbers_per_broadcast", [3, 1000])
def test_classify_breaks_ties_by_lowest_label(
    spark, monkeypatch, numbers_per_broadcast
):
    monkeypatch.setattr(one_vs_rest, "MAX_BROADCAST_WIDTH", numbers_per_broadcast)
    rows = [(2.0, [0.0], 0.0), (7.0, [1.0], 0.0), (5.0, [1.0], 0.0)]
    schema = "label double, weights array<double>, intercept double"
    classifier = OneVsRest(create_literal_df(spark, rows, schema))
    predictions_df = classifier.classify(
        dense_examples(spark, [[0.0], [2.0]], [0.0, 0.0])
    )
    assert collect_sorted_rows(predictions_df.select("predicted_label", "score")) == [
        (2.0, 0.0),
        (5.0, 2.0),
    ]


@pytest.mark.parametrize("spike", [0.0, 18.0, 60.0])
@pytest.mark.parametrize("width", [10, 3000])
def test_curvature_matches_top_eigenvalue(spark, width, spike):
    x, y = make_regression_data(300, width, density=3 / width)
    x[0], x[:, 5] = 0, 0
    x[0, 5] = spike
    top_eigenvalue = np.linalg.norm(np.column_stack([x, np.ones(300)]), 2) ** 2 / 300
    assert curvature(sparse_examples(spark, x, y)) == (
        300,
        pytest.approx(top_eigenvalue, rel=0.002),
    )


def test_top_eigenvalue_estimate_converges_on_dense_spectrum():
    spectrum, passes = np.linspace(0, 1, 2001), []

    def matvec(model):
        passes.append(1)
        return LinearModel(spectrum[1:] * model.weights, 0.0)

    assert estimate_top_eigenvalue(matvec, 2000) == pytest.approx(1, rel=1e-4)
    assert len(passes) > 60


@pytest.mark.parametrize(
    "change", [lambda x: x + 2e15, lambda x: x * 1e160, lambda x: x * 1e-170]
)
def test_correlations_are_stable_under_extreme_shifts_and_scales(spark, change):
    x, y = make_regression_data(300, 2)
    x = x.round()
    expected = np.corrcoef(x[:, 0], y)[0, 1]
    x[:, 0] = change(x[:, 0])
    actual = collect_sorted_rows(correlate_features(dense_examples(spark, x, y)))
    assert actual[1] == (0, 2, pytest.approx(expected, rel=1e-12))


def test_loss_stays_accurate_with_extreme_outlier(spark):
    x, y = make_regression_data(500, 3)
    x[0, 0], y[0] = 1e11, 5e9
    summary = moments.compute_moments(dense_examples(spark, x, y))
    inlier_design = np.column_stack([x[1:, 1:], np.ones(499)])
    _, (rss,), *_ = np.linalg.lstsq(inlier_design, y[1:] - 0.05 * x[1:, 0])
    assert summary.loss(least_squares.solve_least_squares(summary)) == pytest.approx(
        rss / 1000, rel=1e-6
    )
    assert least_squares.standard_errors(summary).weights.min() > 0


def test_custom_update_rule_is_applied_per_group(spark):
    def unit_norm_step(weights, gradient, reg_constant, rate):
        return (weights - rate * gradient) / np.linalg.norm(weights - rate * gradient)

    settings = Settings(penalty=unit_norm_step)
    examples = dense_examples(spark, *make_regression_data(80, 2))
    examples = examples.with_column("shop", F.expr("example_id % 4"))
    for shop, _, weights, intercept, *_ in collect_sorted_rows(
        fit_per_group(examples, "shop", settings)
    ):
        assert_model(
            fit(examples.where(f"shop = {shop}"), settings).model, weights, intercept
        )


def test_one_vs_rest_scales_to_twenty_thousand_classes(spark):
    x, _ = make_regression_data(20_500, 64)
    labels = np.arange(20_500.0) % 20_000
    models_df = OneVsRest.fit(dense_examples(spark, x, labels), Settings(0.2, 3)).models
    assert models_df.count() == 20_000
    actual = models_df.where("label = 77").first()
    weights, intercept, _ = brute_force_descent(x, 1.0 * (labels == 77), 0.2, 3)
    assert_model(actual, weights, intercept, 1e-13)


def test_grid_search_supports_600_features(spark):
    x, y = make_regression_data(80, 600, density=0.02)
    grid = [Settings(0.01, 2), Settings(0.3, 2)]
    ranked = selection.grid_search(
        sparse_examples(spark, x, y), is_held_out("example_id"), grid
    )
    train_mask = np.arange(80) % 4 != 0
    for params, trial in ranked:
        w, b, _ = brute_force_descent(x[train_mask], y[train_mask], params.step_size, 2)
        assert trial.test_loss == pytest.approx(
            np.mean((x @ w + b - y)[~train_mask] ** 2) / 2
        )


ONE_STEP = Settings(0.3, 1)


@pytest.mark.parametrize(
    "figures",
    [
        lambda examples: fit_on_standard_scale(examples, Settings(0.3, 2)).terms(),
        lambda examples: fit_on_minibatches(examples, 0.5, steps=2)[0].terms(),
        lambda examples: [
            trial.test_loss
            for trial in selection.cross_validate(
                examples, "example_id", 3, [ONE_STEP]
            )[ONE_STEP]
        ],
    ],
    ids=["scaling", "mini-batches", "folds"],
)
def test_multi_pass_fallback_matches_moment_based_results(spark, monkeypatch, figures):
    x, y = make_regression_data(60, 4, density=0.6)
    x[:, 2], x[:, 3] = 0, 0.1
    examples = sparse_examples(spark, x, y)
    expected = figures(examples)
    monkeypatch.setattr(summaries, "MAX_WIDTH", 3)
    monkeypatch.setattr("slopeworks.operators.profiles.EIGENVALUE_TOLERANCE", 1e-9)
    np.testing.assert_allclose(figures(examples), expected, rtol=1e-6)
