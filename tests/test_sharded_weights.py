"""Tests for model correctness and per-step shuffle size with weights too large to broadcast."""

import numpy as np
import pytest

from slopeworks import Examples, Settings, WeightTable, fit
from slopeworks.operators.examples import NoExamplesError
from slopeworks.operators.weight_table import TERMS_SCHEMA
from slopeworks.sources.tables import create_literal_df
from slopeworks.training.descent import descend
from tests.support import SPARSE_SCHEMA, collect_sorted_rows

WIDTH = 1 << 30


@pytest.fixture(autouse=True)
def no_broadcast(monkeypatch):
    monkeypatch.setattr("slopeworks.training.descent.MAX_BROADCAST_WIDTH", 0)


def random_rows(count, rare):
    """Return indices, values and labels for rows with two common and `rare` rare features each."""
    rng = np.random.default_rng(0)
    common_indices = WIDTH - 1 - rng.integers(20, size=(count, 2))
    indices = np.hstack([common_indices, rng.integers(WIDTH, size=(count, rare))])
    return indices, rng.normal(size=indices.shape), rng.normal(size=count)


def make_examples(spark, indices, values, labels):
    vectors = [(WIDTH, *row) for row in zip(indices.tolist(), values.tolist())]
    rows = zip(range(len(labels)), labels, vectors)
    return Examples.strict(create_literal_df(spark, rows, SPARSE_SCHEMA), WIDTH)


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def install_step_hook(monkeypatch, hook):
    def descend_with_hook(*args):
        for step in descend(*args):
            hook()
            yield step

    monkeypatch.setattr("slopeworks.training.descent.descend", descend_with_hook)


def test_step_shuffles_less_than_two_bytes_per_entry(spark, monkeypatch):
    indices, values, labels = random_rows(2000, rare=200)
    shuffle_bytes = []
    install_step_hook(
        monkeypatch, lambda: shuffle_bytes.append(get_shuffle_write_bytes(spark))
    )
    fit(
        make_examples(spark, indices, values, labels),
        Settings(0.1, 2),
        final_loss=False,
    )
    assert shuffle_bytes[2] - shuffle_bytes[1] < 2 * indices.size


@pytest.mark.parametrize("loses_cache", [False, True])
def test_sharded_fit_matches_reference_implementation(spark, monkeypatch, loses_cache):
    def evict_cache():
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark.sparkContext._jsc.sc().env().blockManager().removeRdd(rdd_id)

    if loses_cache:
        install_step_hook(monkeypatch, evict_cache)
    monkeypatch.setattr("slopeworks.operators.sharded_weights.STEPS_PER_SAVE", 2)
    monkeypatch.setattr("slopeworks.operators.sharded_weights.ENTRIES_PER_SHARD", 40)
    indices, values, labels = random_rows(60, rare=3)
    initial_terms = [(0, 2.0), (7, 0.0), (WIDTH - 1, -1.0), (int(indices[0, -1]), 0.5)]
    initial_model = WeightTable(
        create_literal_df(spark, initial_terms, TERMS_SCHEMA), 0.25, WIDTH
    )
    settings = Settings(0.3, 3, penalty="l2", reg_constant=0.1, schedule="constant")
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    result = fit(
        make_examples(spark, indices, values, labels), settings, start=initial_model
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before

    features = np.union1d(indices, [index for index, _ in initial_terms])
    positions = np.searchsorted(features, indices)
    weights = np.array([dict(initial_terms).get(index, 0.0) for index in features])
    intercept = 0.25
    for _ in range(3):
        errors = (weights[positions] * values).sum(axis=1) + intercept - labels
        gradient_sums = np.bincount(
            positions.ravel(), (errors[:, None] * values).ravel(), len(features)
        )
        weights = weights - 0.3 * (gradient_sums / len(labels) + 0.1 * weights)
        intercept -= 0.3 * errors.mean()
    errors = (weights[positions] * values).sum(axis=1) + intercept - labels
    expected = [(-1, intercept), *zip(features, weights)]
    np.testing.assert_allclose(
        collect_sorted_rows(result.model.terms()), expected, rtol=0, atol=1e-12
    )
    assert result.loss == pytest.approx(np.mean(errors**2) / 2, rel=1e-12)


def test_sharded_fit_raises_on_empty_input(spark):
    initial_model = WeightTable(
        create_literal_df(spark, [(3, 1.0)], TERMS_SCHEMA), 0.0, WIDTH
    )
    with pytest.raises(NoExamplesError):
        fit(
            Examples(create_literal_df(spark, [], SPARSE_SCHEMA), WIDTH),
            start=initial_model,
        )
