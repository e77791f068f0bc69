"""Tests for the Spark ML gradient descent estimator and model."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from slopeworks.functions.losses import EXPONENTIAL
from slopeworks.sources.tables import create_literal_df
from slopeworks.training.estimator import GradientDescent, GradientDescentModel
from tests.support import (
    DENSE_SCHEMA,
    NAN,
    assert_model,
    brute_force_descent,
    dense_examples,
    make_regression_data,
    collect_sorted_rows,
)


def test_pipeline_fits_dense_and_sparse_vectors_and_round_trips(spark, tmp_path):
    x, y = make_regression_data(40, 6, density=0.4)
    feature_cols = [f"x{i}" for i in range(6)]
    schema = ", ".join(f"{name} double" for name in [*feature_cols, "y"])
    df = create_literal_df(spark, np.column_stack([x, y]), schema)
    estimator = GradientDescent(labelCol="y", stepSize=0.3, maxIter=500, tol=0.01)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    fitted = Pipeline(stages=[assembler, estimator]).fit(df)
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))

    weights, intercept, steps = brute_force_descent(x, y, 0.3, 500, threshold=0.01)
    model = loaded.stages[-1]
    assert_model(model.linear_model, weights, intercept)
    assert model.getOrDefault("iterations") == steps
    assert model.getOrDefault("stopReason") == "converged"
    actual = collect_sorted_rows(loaded.transform(df).select("y", "prediction"))
    np.testing.assert_allclose(actual, sorted(zip(y, x @ weights + intercept)))


def test_supports_hyperparameter_tuning(spark):
    estimator = GradientDescent(numFeatures=2)
    grid = ParamGridBuilder().addGrid(estimator.stepSize, [0.001, 0.5]).build()
    tuner = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        seed=1,
    )
    small_step_rmse, large_step_rmse = tuner.fit(
        dense_examples(spark, *make_regression_data(60, 2)).rows
    ).validationMetrics
    assert large_step_rmse < small_step_rmse / 2


def test_handle_invalid_raises_or_skips_invalid_rows(spark):
    rows = [
        (1, 3.0, [1.0, 0.0]),
        (2, 0.0, [0.0, 1.0]),
        (3, NAN, [1.0, 1.0]),
        (4, 1.0, [1.0]),
    ]
    df = create_literal_df(spark, rows, DENSE_SCHEMA)
    with pytest.raises(Exception, match="unusable example"):
        GradientDescent().fit(df)
    estimator = GradientDescent(
        handleInvalid="skip", maxIter=1, stepSize=1.0, initialWeights=[1, 0]
    )
    predictions = estimator.fit(df).transform(df).select("example_id", "prediction")
    approx_one = pytest.approx(1.0, abs=1e-15)
    assert collect_sorted_rows(predictions) == [
        (1, 3.0),
        (2, approx_one),
        (3, 3.0),
        (4, None),
    ]


def test_model_can_omit_intercept_and_apply_link_function(spark):
    df = create_literal_df(
        spark, [(1, None, [2.0, 1.0]), (2, None, None)], DENSE_SCHEMA
    )
    model = GradientDescentModel(
        weights=[1, -2], intercept=5, useIntercept=False, link=EXPONENTIAL
    )
    predictions = model.transform(df).select("example_id", "prediction")
    assert collect_sorted_rows(predictions) == [(1, 1.0), (2, None)]


def test_unknown_loss_name_is_rejected(spark):
    with pytest.raises(ValueError, match="unknown loss"):
        GradientDescent(loss="absolute").fit(create_literal_df(spark, [], DENSE_SCHEMA))


@pytest.mark.parametrize("loss", ["logistic", "hinge"])
def test_zero_one_and_signed_labels_train_same_classifier(spark, loss):
    x, y = make_regression_data(60, 2)
    estimator = GradientDescent(loss=loss, stepSize=1.0, maxIter=2, numFeatures=2)
    signed_model = estimator.fit(dense_examples(spark, x, np.sign(y)).rows).linear_model
    zero_one_model = estimator.fit(
        dense_examples(spark, x, 1.0 * (y > 0)).rows
    ).linear_model
    assert_model(zero_one_model, signed_model.weights, signed_model.intercept)
    with pytest.raises(Exception, match="a classifier needs labels"):
        estimator.fit(dense_examples(spark, x, y).rows)
