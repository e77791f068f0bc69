"""Test jobs with approximate results against exact values computed by brute force."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slopeworks import Examples
from slopeworks.operators.text_vectors import hashed_vectors
from slopeworks.operators.words import vocabulary_growth
from slopeworks.plans import evaluation, fitting, shared_sql, streams, texts, tuning
from slopeworks.sources.tables import SCHEMAS, create_literal_df
from slopeworks.training.stochastic import fit_in_one_pass, fit_on_minibatches
from tests.support import (
    assert_model,
    dense_examples,
    make_regression_data,
    collect_sorted_rows,
    run_sql,
    sparse_examples,
    count_words,
)


def scored_rows(tables):
    """Return source IDs, features with an intercept column, labels and stored-model residuals."""
    columns = run_sql(
        shared_sql.build_query(shared_sql.SCORED_CTE, "FROM scored"), tables
    ).to_pydict()
    z = np.array([[*x, 1.0] for x in columns["x"]])
    return (
        np.array(columns["source_id"]),
        z,
        np.array(columns["y"]),
        np.array(columns["r"]),
    )


def group_lines_by(tables, table_name, key):
    groups = defaultdict(list)
    for row in pq.read_table(tables / f"{table_name}.parquet").to_pylist():
        groups[row[key]].append(row["line"])
    return groups


def assert_near_optimum(loss, z, y):
    optimal_loss = np.mean((z @ np.linalg.lstsq(z, y)[0] - y) ** 2) / 2
    assert loss <= optimal_loss + 0.1 * (np.mean(y**2) / 2 - optimal_loss)


def assert_beats_mean_baseline(scores, labels_by_id):
    holdout = sorted((key, label) for key, label in labels_by_id if key % 4 == 0)
    train_mean = np.mean([label for key, label in labels_by_id if key % 4 != 0])
    assert [row[:2] for row in scores] == holdout
    _, labels, predicted = np.array(scores).T
    assert np.mean((predicted - labels) ** 2) <= 0.75 * np.mean(
        (train_mean - labels) ** 2
    )


def test_minibatch_fit_is_near_optimal_and_reproducible(spark, tables):
    _, z, y, _ = scored_rows(tables)
    actual = collect_sorted_rows(fitting.fit_minibatch_sgd(spark, str(tables)))
    weights = np.roll([row[1] for row in actual], -1)
    assert actual[0][2:] == (len(y), pytest.approx(np.mean((z @ weights - y) ** 2) / 2))
    assert_near_optimum(actual[0][3], z, y)
    np.testing.assert_allclose(
        collect_sorted_rows(fitting.fit_minibatch_sgd(spark, str(tables))), actual
    )


def test_minibatch_fit_handles_unscaled_features_and_depends_on_seed(spark):
    x, y = make_regression_data(2000, 3)
    x = x * [1e4, 1, 1e-4] + [0, 500, 0]
    first, second = (
        fit_on_minibatches(dense_examples(spark, x, y), seed=seed) for seed in (1, 2)
    )
    assert_near_optimum(first[2], np.column_stack([x, np.ones(2000)]), y)
    assert first[2] != second[2]


@pytest.mark.parametrize("copied", range(5))
def test_minibatch_fit_handles_heavily_duplicated_row(spark, data_root, copied):
    _, z, y, _ = scored_rows(data_root / "sf0.001")
    indices = np.append(np.arange(len(y)), [copied] * (len(y) // 2))
    _, _, loss = fit_on_minibatches(
        dense_examples(spark, z[indices, :-1], y[indices]), seed=copied
    )
    assert_near_optimum(loss, z[indices], y[indices])


def test_sampled_gradient_is_within_sampling_error(spark, tables):
    _, z, y, residuals = scored_rows(tables)
    gradients = residuals[:, None] * z
    actual = collect_sorted_rows(evaluation.sampled_gradient(spark, str(tables)))
    assert len(actual) == 21
    for index, sample_size, gradient in actual:
        assert abs(sample_size - len(y) / 10) <= 2 * math.sqrt(len(y))
        standard_error = gradients[:, index].std() / math.sqrt(len(y) / 10)
        assert abs(gradient - gradients[:, index].mean()) <= 6 * standard_error


def test_residual_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    sources, _, _, residuals = scored_rows(tables)
    actual = collect_sorted_rows(
        evaluation.approx_residual_quantiles(spark, str(tables))
    )
    assert [row[0] for row in actual] == sorted(set(sources))
    for source, count, *values in actual:
        errors = np.abs(residuals[sources == source])
        assert count == len(errors) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = (errors < value - 1e-9).sum() + 1
            max_rank = (errors <= value + 1e-9).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - 0.005 * count - 1
                <= quantile * count
                <= max_rank + 0.005 * count + 1
            )


def test_stable_step_size_matches_reference_power_iteration(spark, tables):
    _, z, _, _ = scored_rows(tables)
    query = "FROM entries UNION ALL SELECT id, 65536, 1e0 FROM examples"
    entries = run_sql(shared_sql.build_query(shared_sql.SPARSE_CTE, query), tables)
    ids, feature_indices, values = map(np.array, entries)
    row_indices = np.unique(ids, return_inverse=True)[1]
    vector = np.ones(65537)
    for _ in range(300):
        scores = np.bincount(
            row_indices, vector[feature_indices] * values
        ) / np.linalg.norm(vector)
        vector = np.bincount(feature_indices, scores[row_indices] * values) / len(
            scores
        )
    dense, sparse = collect_sorted_rows(tuning.stable_step_size(spark, str(tables)))
    assert dense[1:3] == (len(z), pytest.approx(np.linalg.norm(z, 2) ** 2 / len(z)))
    assert sparse[1:3] == (
        len(scores),
        pytest.approx(np.linalg.norm(vector), rel=0.002),
    )
    assert sparse[3] == 2 / sparse[2]


def test_one_pass_fit_beats_mean_baseline_on_holdout(spark, tables):
    labels = run_sql(
        shared_sql.build_query(shared_sql.SPARSE_CTE, "SELECT id, y FROM examples"),
        tables,
    )
    scores = collect_sorted_rows(fitting.fit_one_pass_sgd(spark, str(tables)))
    assert_beats_mean_baseline(scores, list(zip(*labels.to_pydict().values())))


def test_sharded_one_pass_fit_is_accurate_and_independent_of_row_order(spark):
    x, y = make_regression_data(3000, 40, density=0.15)
    x[0] = 0
    examples = sparse_examples(spark, x, y)
    model = fit_in_one_pass(examples, "example_id", shards=3)
    assert np.mean((x @ model.weights + model.intercept - y) ** 2) < 0.1 * y.var()
    reordered = Examples(examples.rows.orderBy("label"), 40)
    assert_model(
        fit_in_one_pass(reordered, "example_id", shards=3),
        model.weights,
        model.intercept,
    )


def test_hashed_text_model_beats_mean_baseline_on_holdout(spark, tables):
    labels = run_sql(
        "SELECT line_id, label FROM labeled_lines WHERE isfinite(label)", tables
    )
    scores = collect_sorted_rows(texts.fit_hashed_text_model(spark, str(tables)))
    assert_beats_mean_baseline(scores, list(zip(*labels.to_pydict().values())))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (texts.fit_hashed_text_model, "labeled_lines"),
        (fitting.fit_one_pass_sgd, "sparse_examples"),
    ],
)
def test_holdout_rows_do_not_leak_into_other_scores(
    spark, awkward_tables, tmp_path, job, name
):
    df = spark.read.parquet(str(awkward_tables / f"{name}.parquet"))
    altered_df = df.withColumn(
        "label", F.expr(f"if({df.columns[0]} % 4 = 0, label * -9, label)")
    )
    template = df.where("label = 1 OR label = 3").first()
    extra_df = create_literal_df(
        spark, [(4 * n, *template[1:]) for n in range(10_000, 25_000)], SCHEMAS[name]
    )
    altered_df.union(extra_df).write.parquet(str(tmp_path / f"{name}.parquet"))
    before, after = (
        job(spark, str(path)).drop("label") for path in (awkward_tables, tmp_path)
    )
    assert collect_sorted_rows(
        after.where(f"{df.columns[0]} < 40000")
    ) == collect_sorted_rows(before)


def test_hashed_vectors_ignore_case_and_order(spark):
    rows = [(1, 1.0, "Good food, good"), (2, 1.0, "FOOD good"), (3, 1.0, None)]
    lines_df = create_literal_df(
        spark, rows, "line_id bigint, label double, line string"
    )
    first, second, empty = (
        row[2] for row in collect_sorted_rows(hashed_vectors(lines_df, 65536).rows)
    )
    assert first == second and first.values == [1.0, 1.0]
    assert tuple(empty) == (65536, [], [])


def test_daily_vocabulary_estimates(spark, tables):
    expected, seen_words = [], set()
    for day, lines in sorted(group_lines_by(tables, "text_lines", "loaded_on").items()):
        if counts := count_words(lines):
            seen_words |= set(counts)
            sizes = (
                pytest.approx(size, rel=0.05) for size in (len(counts), len(seen_words))
            )
            expected.append((day, counts.total(), *sizes))
    assert (
        collect_sorted_rows(texts.approx_distinct_words(spark, str(tables))) == expected
    )


def test_large_vocabulary_estimates_ignore_duplicates_order_and_case(spark):
    lines_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id % 2 AS day", "'w' || id % 150001 AS line"
    )
    actual = collect_sorted_rows(vocabulary_growth(lines_df, "day"))
    np.testing.assert_allclose(
        [row[2:] for row in actual], [[1e5, 1e5], [1e5, 150001]], rtol=0.03
    )
    duplicated_df = lines_df.union(
        lines_df.selectExpr("day", "upper(line)")
    ).repartition(5)
    with_duplicates = collect_sorted_rows(vocabulary_growth(duplicated_df, "day"))
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in actual]


def test_sender_totals(spark, tables):
    expected = [
        (sender, len(lines), counts.total(), pytest.approx(len(counts), rel=0.05))
        for sender, lines in sorted(
            group_lines_by(tables, "stream_lines", "sender_id").items()
        )
        for counts in [count_words(lines)]
    ]
    assert (
        collect_sorted_rows(streams.stream_sender_totals(spark, str(tables)))
        == expected
    )


def test_heavy_hitters_are_found_within_error_bound(spark, tables):
    counts = count_words(
        pq.read_table(tables / "stream_lines.parquet")["line"].to_pylist()
    )
    total = counts.total()
    actual = collect_sorted_rows(streams.stream_heavy_words(spark, str(tables)))
    assert {word for word, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in actual
    }
    for word, estimate, word_total in actual:
        assert word_total == total
        assert abs(estimate - counts[word]) <= total / 2000 <= counts[word]


def test_served_scores_use_models_trained_only_on_earlier_examples(spark, tables):
    served = streams.stream_train_and_serve(spark, str(tables)).collect()
    examples = pq.read_table(tables / "dense_examples.parquet").to_pylist()
    assert sorted(row.example_id for row in served) == sorted(
        row["example_id"] for row in examples
    )

    arrival = {row["example_id"]: row["arrived_at"] for row in examples}
    valid_rows = run_sql(
        shared_sql.build_query(shared_sql.DENSE_CTE, "FROM dense"), tables
    ).to_pylist()
    vectors = {row["example_id"]: np.array([*row["x"], 1.0]) for row in valid_rows}
    steps = {row.model_step for row in served} - {None}
    first_day, *later_days = sorted(
        {timestamp.date() for timestamp in arrival.values()}
    )
    assert len(steps) == len(later_days)
    assert {arrival[row.example_id].date() for row in served if not row.model_step} == {
        first_day
    }
    for step in steps:
        step_rows = [row for row in served if row.model_step == step]
        cutoff = min(arrival[row.example_id] for row in step_rows)
        rows_by_day = defaultdict(list)
        weights = np.zeros(21)
        for row in valid_rows:
            if row["arrived_at"] < cutoff:
                rows_by_day[row["arrived_at"].date()].append([*row["x"], 1.0, row["y"]])
        for t, day in enumerate(sorted(rows_by_day), 1):
            z = np.array(rows_by_day[day])[:, :-1]
            y = np.array(rows_by_day[day])[:, -1]
            weights = weights - 0.4 / math.sqrt(t) * (z @ weights - y) @ z / len(y)
        assert step == len(rows_by_day)
        for row in step_rows:
            if row.example_id in vectors:
                assert row.score == pytest.approx(vectors[row.example_id] @ weights)
