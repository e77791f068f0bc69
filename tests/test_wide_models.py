"""Test broadcast and join-based training of weight tables against reference implementations."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slopeworks import Examples, LinearModel, Settings, WeightTable, fit
from slopeworks.functions.losses import LOGISTIC, SATURATING
from slopeworks.operators.scoring import predict
from slopeworks.operators.weight_table import EntryJoin
from slopeworks.plans.fitting import wide_regression_job
from slopeworks.sources.folders import checkpointed, shared_root
from slopeworks.sources.tables import create_literal_df
from slopeworks.training.estimator import GradientDescent
from slopeworks.training.objectives import evaluate
from tests.support import (
    SPARSE_SCHEMA,
    assert_model,
    brute_force_descent,
    brute_force_saturation,
    make_regression_data,
    get_query_plan,
    collect_sorted_rows,
)

WIDTH, STRIDE = 1 << 30, 30_000_000
X, Y = make_regression_data(200, 30, density=0.1)
X[::2, 0], X[1] = 1, 0


def make_wide_examples(spark, y=Y):
    """Build sparse examples from ``X``, listing each strided index twice with half its value."""
    rows = []
    for i, (row, label) in enumerate(zip(X, y)):
        indices = np.tile(np.flatnonzero(row), 2)
        rows.append(
            (
                i,
                label,
                (WIDTH, (indices * STRIDE).tolist(), (row[indices] / 2).tolist()),
            )
        )
    return Examples.strict(create_literal_df(spark, rows, SPARSE_SCHEMA), WIDTH)


def to_dense_model(weight_table):
    weights = dict(weight_table.weights.collect())
    return LinearModel.of(
        [weights.get(i * STRIDE, 0.0) for i in range(30)], weight_table.intercept
    )


@pytest.fixture(params=["broadcast", "joins"])
def route(request, monkeypatch):
    if request.param == "joins":
        monkeypatch.setattr("slopeworks.training.descent.MAX_BROADCAST_WIDTH", 10)
        monkeypatch.setattr("slopeworks.operators.weight_table.MAX_BROADCAST_WIDTH", 10)


def test_fits_regularized_classifier_on_billion_features(
    spark, route, monkeypatch, tmp_path
):
    def logistic_gradient(score, label):
        return -label / (1 + np.exp(label * score))

    def fake_shared_root(session):
        shared_root(session)
        return str(tmp_path)

    monkeypatch.setattr("slopeworks.sources.folders.shared_root", fake_shared_root)
    settings = Settings(0.5, 3, threshold=0.0, penalty="l2", reg_constant=0.1)
    result = fit(make_wide_examples(spark, np.sign(Y)), settings, loss=LOGISTIC)
    assert (result.iterations, result.stop_reason) == (3, "max_iterations")
    assert_model(
        to_dense_model(result.model),
        *brute_force_descent(X, np.sign(Y), 0.5, 3, logistic_gradient, 0.1)[:2],
    )
    assert not list(tmp_path.glob("_draft-*"))


def test_fits_custom_prediction_function_on_billion_features(spark, route):
    result = fit(
        make_wide_examples(spark),
        Settings(0.5, 2),
        prediction=SATURATING,
        final_loss=False,
    )
    assert_model(to_dense_model(result.model), *brute_force_saturation(X, Y, 0.5, 2))


def test_saved_model_supports_scoring_and_warm_start(spark, folder, route):
    examples = make_wide_examples(spark)
    settings = Settings(0.5, 1)
    fit(examples, settings, final_loss=False).model.save(folder)
    weights, intercept, _ = brute_force_descent(X, Y, 0.5, 1)
    df = examples.rows.union(
        create_literal_df(spark, [(-1, 1.0, (WIDTH, [-1], [1.0]))], SPARSE_SCHEMA)
    )
    (_, invalid_row_score), *scores = collect_sorted_rows(
        predict(df, WeightTable.load(folder))["example_id", "score"]
    )
    assert invalid_row_score is None
    np.testing.assert_allclose([score for _, score in scores], X @ weights + intercept)
    loss = evaluate(examples, WeightTable.load(folder)).loss
    assert loss == pytest.approx(np.mean((X @ weights + intercept - Y) ** 2) / 2)

    warm_start_settings = Settings(0.5 / math.sqrt(2), 1)
    result = fit(
        examples, warm_start_settings, start=WeightTable.load(folder), final_loss=False
    )
    assert_model(to_dense_model(result.model), *brute_force_descent(X, Y, 0.5, 2)[:2])


def test_join_based_step_shuffles_weights_and_sums_but_not_examples(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    model = WeightTable.of(spark, LinearModel.of([1.0]))
    entry_join = EntryJoin.of(
        make_wide_examples(spark).rows, F.col("features"), checkpointed
    )
    assert (
        get_query_plan(entry_join.with_weights(model)).count("ENSURE_REQUIREMENTS") == 4
    )
    with entry_join.in_place() as prepartitioned:
        assert (
            get_query_plan(prepartitioned.with_weights(model)).count(
                "ENSURE_REQUIREMENTS"
            )
            == 2
        )


def test_rejects_non_elementwise_penalty(spark):
    with pytest.raises(ValueError, match="entrywise"):
        fit(
            make_wide_examples(spark),
            Settings(penalty=lambda w, g, reg, rate: w / np.linalg.norm(w)),
        )


def test_estimator_supports_billion_features(spark):
    df = make_wide_examples(spark).rows
    initial_table = (
        GradientDescent(stepSize=0.5, maxIter=1).fit(df).getOrDefault("table")
    )
    model = GradientDescent(
        stepSize=0.5 / math.sqrt(2), maxIter=1, initialTable=initial_table
    ).fit(df)
    weights, intercept, _ = brute_force_descent(X, Y, 0.5, 2)
    actual = collect_sorted_rows(model.transform(df).select("example_id", "prediction"))
    np.testing.assert_allclose([score for _, score in actual], X @ weights + intercept)


def is_finite_number(value):
    return value is not None and math.isfinite(value)


def is_valid_example(label, vector):
    size, indices, values = (vector or dict.fromkeys("abc")).values()
    return (
        is_finite_number(label)
        and size == WIDTH
        and None not in (indices, values)
        and len(indices) == len(values)
        and all(
            is_finite_number(j) and 0 <= j < WIDTH and is_finite_number(x)
            for j, x in zip(indices, values)
        )
    )


def test_wide_regression_job_matches_reference_implementation(spark, tables):
    weights, train, test = {-1: 0.0}, [], []
    for entry in (
        pq.read_table(tables / "wide_weights.parquet").sort_by("entry_id").to_pylist()
    ):
        _, index, weight = entry.values()
        if is_finite_number(weight) and is_finite_number(index) and -1 <= index < WIDTH:
            weights[index] = weight
    for example in pq.read_table(tables / "wide_examples.parquet").to_pylist():
        example_id, label, vector = example.values()
        if is_valid_example(label, vector):
            entries = [(-1, 1.0), *zip(vector["indices"], vector["values"])]
            (train if example_id % 4 else test).append((entries, label))

    def compute_residuals(rows):
        return np.array(
            [sum(weights.get(j, 0.0) * x for j, x in row) - y for row, y in rows]
        )

    for step in range(1, 1001):
        prev_residuals = compute_residuals(train)
        for (row, _), residual in zip(train, prev_residuals):
            for j, x in row:
                weights[j] = weights.get(j, 0.0) - 0.5 / math.sqrt(
                    step
                ) * residual * x / len(train)
        if (
            abs(1 - np.mean(compute_residuals(train) ** 2) / np.mean(prev_residuals**2))
            < 0.001
        ):
            break

    actual = collect_sorted_rows(wide_regression_job(spark, str(tables)))
    np.testing.assert_allclose(
        [row[:2] for row in actual], sorted(weights.items()), 1e-12, 1e-10
    )
    (run_summary,) = {row[2:] for row in actual}
    assert run_summary == (
        step,
        pytest.approx(np.mean(compute_residuals(test) ** 2) / 2),
        "converged",
    )
