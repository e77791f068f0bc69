"""Tests for ordering, join, metric and text operators on synthetic data."""

from datetime import datetime
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopeworks import Examples, LinearModel
from slopeworks.functions.clock import (
    timestamp_to_ntz,
    ntz_to_timestamp,
    truncate_to_hour,
)
from slopeworks.operators import joins, metrics
from slopeworks.operators.examples import NoExamplesError, validate
from slopeworks.operators.ordering import with_prefix_sums
from slopeworks.operators.scoring import predict
from slopeworks.operators.text_vectors import build_vocabulary, vocabulary_vectors
from slopeworks.plans import streams, streams_sql, texts, texts_sql
from slopeworks.sources.tables import create_literal_df
from tests.support import (
    DENSE_SCHEMA,
    NAN,
    assert_same_table,
    dense_examples,
    make_regression_data,
    collect_sorted_rows,
    run_sql,
)

SCORED_SCHEMA = "id bigint, score double, label double"


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_ntz_timestamps_are_preserved_across_dst_transitions(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2025, 11, 2, 1, 30),
    ]
    df = create_literal_df(spark, [[ts] for ts in timestamps], "at timestamp_ntz")
    converted_df = df.withColumn("instant", ntz_to_timestamp("at"))
    assert collect_sorted_rows(
        converted_df.select(timestamp_to_ntz("instant"), truncate_to_hour("at"))
    ) == [(ts, ts.replace(minute=0, second=0, microsecond=0)) for ts in timestamps]


def test_prefix_sums_accumulate_across_partitions(spark, many_partitions):
    df = spark.range(500).selectExpr("id", "id % 7 AS amount")
    ranked_df, totals = with_prefix_sums(df, [F.desc("id")], place="1", before="amount")
    ids = range(499, -1, -1)
    sums = list(accumulate((i % 7 for i in ids), initial=0))
    assert collect_sorted_rows(ranked_df.select("place", "id", "before")) == list(
        zip(range(500), ids, sums)
    )
    assert totals == {"place": 500, "before": sums[-1]}
    assert ranked_df.rdd.getNumPartitions() > 1


def test_prefix_sums_handle_empty_input(spark):
    ranked_df, totals = with_prefix_sums(spark.range(0), ["id"], place="1")
    assert (ranked_df.count(), totals) == (0, {"place": 0})


def test_lookup_join_salts_hot_key_when_table_is_too_large_to_broadcast(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    key_expr = "if(id % 3 = 0, 0, nullif(id % 50, 1)) AS key"
    facts_df = spark.range(0, 6000, 1, 1).selectExpr("id", key_expr)
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS found").hint("merge")
    joined_df = joins.lookup_join(facts_df, lookup_df, "key", spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", "left")
    )
    key_partitions_df = joined_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).distinct()
    assert key_partitions_df.where("key = 0").count() > 1


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (texts.word_count_vectors, texts_sql.WORD_COUNT_VECTORS),
        (streams.stream_predict, streams_sql.SCORES_BY_LIVE_MODEL),
    ],
    ids=["vocabulary", "models"],
)
def test_jobs_match_reference_sql_without_broadcast(
    spark, monkeypatch, awkward_tables, job, statement
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_table(
        job(spark, str(awkward_tables)).toArrow(), run_sql(statement, awkward_tables)
    )


@pytest.mark.parametrize(
    "scores",
    [
        [],
        [2.0, -1.0, 0.0],
        [0.0, -0.0] * 11,
        [1e6 + i % 13 / 100 for i in range(57)],
        [-1e300, 1e-320, *np.random.default_rng(0).normal(0, 1, 3000).round(3)],
    ],
    ids=["none", "fewer than bands", "all equal", "all in one bin", "many"],
)
def test_calibration_deciles_match_full_sort(spark, many_partitions, scores):
    rows = [(i, score, float(i % 5)) for i, score in enumerate(scores)]
    rows += rows[-1:] * (len(rows) // 2)
    deciles = {}
    for rank, (_, score, label) in enumerate(
        sorted(rows, key=lambda row: (row[1], row[0]))
    ):
        deciles.setdefault(10 * rank // len(rows) + 1, []).append((score, label))
    expected = [
        (decile, len(members), members[0][0], members[-1][0], *np.mean(members, axis=0))
        for decile, members in deciles.items()
    ]
    actual = metrics.calibration(
        create_literal_df(spark, rows, SCORED_SCHEMA), "id"
    ).drop("mean_loss")
    np.testing.assert_allclose(collect_sorted_rows(actual), expected)


def test_auc_equals_fraction_of_concordant_pairs(spark, many_partitions):
    rng = np.random.default_rng(0)
    labels = rng.choice([-1.0, 1.0], 300)
    scores = (labels + rng.normal(0, 2, 300)).round()
    score_diffs = np.subtract.outer(scores[labels > 0], scores[labels < 0])
    metrics_df = metrics.classifier_metrics(
        create_literal_df(spark, zip(range(300), scores, labels), SCORED_SCHEMA)
    )
    assert metrics_df.first().auc == pytest.approx(
        np.mean((score_diffs > 0) + (score_diffs == 0) / 2)
    )


def test_auc_is_null_for_single_class_and_empty_input_raises(spark):
    metrics_df = metrics.classifier_metrics(
        create_literal_df(spark, [(1, 0.0, 1.0)], SCORED_SCHEMA)
    )
    assert collect_sorted_rows(metrics_df) == [
        (0, 0, 1, 0, pytest.approx(np.log(2)), None)
    ]
    with pytest.raises(NoExamplesError):
        metrics.classifier_metrics(create_literal_df(spark, [], SCORED_SCHEMA))


@pytest.mark.parametrize("rows", [[], [(1, 2.0, 2.0)]])
def test_high_loss_filter_returns_no_rows_for_empty_or_zero_loss_input(spark, rows):
    assert (
        metrics.filter_high_loss_rows(
            create_literal_df(spark, rows, SCORED_SCHEMA), factor=10
        ).count()
        == 0
    )


def test_holdout_loss_divides_by_row_count_or_custom_divisor(spark):
    scored_df = create_literal_df(spark, [(1, 1.0, 3.0), (2, 4.0, 0.0)], SCORED_SCHEMA)
    assert collect_sorted_rows(metrics.holdout_loss(scored_df)) == [(2, 5.0)]
    assert collect_sorted_rows(metrics.holdout_loss(scored_df, divisor=50)) == [
        (2, 0.2)
    ]


def test_wide_dense_vectors_are_scored(spark):
    x, y = make_regression_data(5, 300)
    predictions_df = predict(dense_examples(spark, x, y).rows, LinearModel(x[0], 2.0))
    scores = [
        score
        for _, score in collect_sorted_rows(
            predictions_df.select("example_id", "score")
        )
    ]
    np.testing.assert_allclose(scores, x @ x[0] + 2)


def test_strict_validation_quarantines_invalid_rows_before_raising(spark, folder):
    df = create_literal_df(
        spark, [(1, 1.0, [1.0]), (2, NAN, None), (3, 1.0, [])], DENSE_SCHEMA
    )
    with pytest.raises(ValueError, match="2 of 3"):
        validate(df, 1, folder / "all", strict=True)
    quarantined_df = (folder / "all").read("example_id bigint, verdict string")
    assert collect_sorted_rows(quarantined_df) == [(2, "bad_label"), (3, "wrong_size")]
    summary_df = validate(df.where("example_id = 1"), 1, folder / "clean", strict=True)
    assert collect_sorted_rows(summary_df) == [("ok", 1, 1)]
    with pytest.raises(NoExamplesError):
        validate(
            create_literal_df(spark, [], DENSE_SCHEMA), 1, folder / "empty", strict=True
        )


def test_every_line_produces_valid_feature_vector(spark, folder):
    rows = [
        (1, 1.0, "b a B rare"),
        (2, 2.0, "a b"),
        (3, 3.0, None),
        (4, 4.0, "odd odd"),
    ]
    lines_df = create_literal_df(
        spark, rows, "line_id bigint, label double, line string"
    )
    vocabulary = build_vocabulary(lines_df, 2, folder)
    assert collect_sorted_rows(folder.read("word string, feature_index int")) == [
        ("a", 0),
        ("b", 1),
    ]
    assert collect_sorted_rows(
        Examples.strict(vocabulary_vectors(lines_df, vocabulary).rows, 2).rows
    ) == [
        (1, 1.0, (2, [0, 1], [1.0, 2.0])),
        (2, 2.0, (2, [0, 1], [1.0, 1.0])),
        (3, 3.0, (2, [], [])),
        (4, 4.0, (2, [], [])),
    ]
