"""Compare per-group and per-class fits on vectors too wide for moments with reference loops."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopeworks import Settings
from slopeworks.operators.examples import NoExamplesError
from slopeworks.training import many_models, one_vs_rest, wide_groups
from slopeworks.training.many_models import fit_per_group
from slopeworks.training.one_vs_rest import OneVsRest
from tests.support import (
    assert_model,
    brute_force_descent,
    dense_examples,
    make_regression_data,
    sparse_examples,
)


def assert_fit(actual, x, y, settings):
    descent_args = settings.step_size, settings.max_iterations
    weights, intercept, steps = brute_force_descent(
        x, y, *descent_args, threshold=settings.threshold
    )
    assert_model(actual, weights, intercept)
    assert actual.iterations == steps
    assert actual.final_loss == pytest.approx(
        np.mean((x @ weights + intercept - y) ** 2) / 2
    )


def test_groups_stop_independently_and_skewed_group_is_split(spark, monkeypatch):
    monkeypatch.setattr(wide_groups, "ENTRIES_PER_PART", 300)
    x, y = make_regression_data(200, 700, density=0.02)
    x[120:], y[120:], y[1:20], x[25] = x[119], y[119], 0, 0
    shop_slices = {0: slice(1, 20), None: slice(20, 40), 2: slice(40, 200)}
    shop = F.expr("if(example_id = 0, -1, nullif(least(example_id div 20, 2), 1))")
    settings = Settings(0.1, 4, threshold=0.12)
    examples = sparse_examples(spark, x, y).with_column("shop", shop)
    fits = {
        row.shop: row for row in fit_per_group(examples, "shop", settings, 2).collect()
    }
    assert (
        fits.keys() == shop_slices.keys()
        and len({row.iterations for row in fits.values()}) == 3
    )
    for shop, row_slice in shop_slices.items():
        assert fits[shop].row_count == len(y[row_slice])
        assert_fit(fits[shop], x[row_slice], y[row_slice], settings)


def test_multi_pass_group_fits_match_moment_based_fits(spark, monkeypatch):
    def unit_norm_step(weights, gradient, reg_constant, rate):
        return (weights - rate * gradient) / np.linalg.norm(weights - rate * gradient)

    examples = dense_examples(spark, *make_regression_data(40, 3))
    examples = examples.with_column("part", F.expr("string(example_id % 3)"))
    settings = Settings(max_iterations=2, penalty=unit_norm_step)
    expected = fit_per_group(examples, "part", settings)
    monkeypatch.setattr(many_models, "MAX_WIDTH", 2)
    actual = fit_per_group(examples, "part", settings)
    assert actual.dtypes == expected.dtypes
    for actual_row, expected_row in zip(
        sorted(actual.collect()), sorted(expected.collect()), strict=True
    ):
        assert_model(actual_row, expected_row.weights, expected_row.intercept)
    assert fit_per_group(examples.where("false"), "part", settings).collect() == []


@pytest.mark.parametrize("form", [sparse_examples, dense_examples])
def test_one_vs_rest_trains_classes_in_batches(spark, monkeypatch, form):
    monkeypatch.setattr(one_vs_rest, "MAX_BROADCAST_WIDTH", 3 * 600)
    x, _ = make_regression_data(90, 600, density=0.02)
    labels = np.minimum(np.arange(90.0) % 9, 4)
    settings = Settings(0.5, 4, threshold=0.1)
    examples = form(spark, x, labels)
    classifier = OneVsRest.fit(examples, settings)
    models = sorted(classifier.models.collect())
    assert [model.label for model in models] == [0, 1, 2, 3, 4]
    for model in models:
        assert_fit(model, x, 1.0 * (labels == model.label), settings)
    scores = np.column_stack([x @ model.weights + model.intercept for model in models])
    predictions = classifier.classify(examples).orderBy("example_id").collect()
    assert [row.predicted_label for row in predictions] == scores.argmax(
        axis=1
    ).tolist()
    np.testing.assert_allclose([row.score for row in predictions], scores.max(axis=1))


def test_one_vs_rest_raises_on_empty_input(spark):
    with pytest.raises(NoExamplesError):
        OneVsRest.fit(
            sparse_examples(spark, *make_regression_data(2, 600)).where("false"),
            Settings(),
        )
