"""Scalability tests for scan counts, column pruning, shuffles and fault tolerance."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slopeworks import Examples, Settings, fit
from slopeworks.functions.losses import SQUARED, huber
from slopeworks.operators.examples import is_held_out
from slopeworks.plans import advertising, evaluation, fitting, texts
from slopeworks.sources.tables import SCHEMAS, create_literal_df
from slopeworks.training import selection
from slopeworks.training.many_models import fit_requested_runs
from slopeworks.training.settings import plain_step
from slopeworks.training.stochastic import fit_in_one_pass, fit_on_minibatches
from tests.support import (
    assert_model,
    assert_same_table,
    dense_examples,
    make_regression_data,
    get_query_plan,
)

GRID = [Settings(step_size=0.01), Settings(step_size=0.02)]


def with_read_counter(examples):
    """Return the instrumented examples and an accumulator counting rows read from the source."""
    rows_read = examples.rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = examples.rows.mapInArrow(count_rows, examples.rows.schema)
    return Examples(instrumented_df, examples.width), rows_read


@pytest.mark.parametrize(
    ("width", "train"),
    [
        (3, lambda examples: fit(examples, Settings(max_iterations=1000))),
        (
            20,
            lambda examples: fit(
                examples, Settings(max_iterations=1000, threshold=1e-9)
            ),
        ),
        (20, lambda examples: fit(examples, Settings(max_iterations=3), loss=huber())),
        (600, lambda examples: fit(examples, Settings(max_iterations=3))),
        (
            20,
            lambda examples: selection.cross_validate(examples, "example_id", 5, GRID),
        ),
        (
            20,
            lambda examples: selection.grid_search(
                examples, is_held_out("example_id"), GRID
            ),
        ),
        (
            20,
            lambda examples: selection.walk_forward(
                examples, F.expr("example_id % 9"), GRID[0]
            ),
        ),
        (20, fit_on_minibatches),
        (20, lambda examples: fit_in_one_pass(examples, "example_id", shards=2)),
    ],
)
def test_training_scans_source_once(spark, width, train):
    examples, rows_read = with_read_counter(
        dense_examples(spark, *make_regression_data(50, width))
    )
    train(examples)
    assert rows_read.value == 50


@pytest.mark.parametrize(("width", "loss"), [(20, huber()), (600, SQUARED)])
def test_cache_eviction_between_steps_does_not_change_model(spark, width, loss):
    def evict_cache_and_step(*args):
        block_manager = spark.sparkContext._jsc.sc().env().blockManager()
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            block_manager.removeRdd(rdd_id)
        return plain_step(*args)

    examples, rows_read = with_read_counter(
        dense_examples(spark, *make_regression_data(50, width))
    )
    actual = fit(
        examples, Settings(0.01, 2, penalty=evict_cache_and_step), loss=loss
    ).model
    assert rows_read.value == 150
    expected = fit(examples, Settings(0.01, 2), loss=loss).model
    assert_model(actual, expected.weights, expected.intercept)


def test_repartitioning_and_duplicating_dataset_do_not_change_weights(spark, configure):
    examples = dense_examples(spark, *make_regression_data(200, 20))
    expected = fit(Examples(examples.rows.coalesce(1), 20)).model
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    actual = fit(Examples(examples.rows.union(examples.rows).repartition(40), 20)).model
    np.testing.assert_allclose(actual.terms(), expected.terms(), rtol=1e-10)


def test_word_count_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, data_root
):
    plan = get_query_plan(texts.word_count_job(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_top_words_applies_limit_before_shuffle_and_reuses_exchange(spark, data_root):
    result_df = texts.top_words_by_collection(spark, str(data_root / "sf0.001"))
    result_df.collect()
    assert "row_number(), 10, Partial" in get_query_plan(result_df)
    assert "ReusedExchange" in get_query_plan(result_df)


def test_group_fits_push_down_filters_and_shuffle_only_moments(spark, data_root):
    plan = get_query_plan(
        advertising.fit_per_advertiser(spark, str(data_root / "sf0.001"))
    )
    assert "LessThan(tv,Infinity)" in plan and "IsNotNull(advertiser_id)" in plan
    assert "market" not in plan
    (shuffle_input,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert re.findall(r"(\w+)#", shuffle_input) == [
        "key",
        "row_count",
        "mean",
        "residue",
        "root",
    ]


@pytest.mark.parametrize(
    "job", [fitting.fit_minibatch_sgd, evaluation.sampled_gradient]
)
def test_sampling_is_independent_of_file_splits(
    spark, configure, data_root, tmp_path, job
):
    for name in ("dense_examples.parquet", "weight_vectors.parquet"):
        pq.write_table(pq.read_table(data_root / "sf0.01" / name), tmp_path / name, 300)
    expected = job(spark, str(tmp_path)).toArrow()
    configure("spark.sql.files.maxPartitionBytes", "50k")
    assert_same_table(job(spark, str(tmp_path)).toArrow(), expected)


def test_requested_runs_are_distributed_across_partitions(spark):
    requests_df = create_literal_df(
        spark, [(n, *[None] * 7) for n in range(20)], SCHEMAS["solver_settings"]
    )
    runs_df = fit_requested_runs(
        dense_examples(spark, *make_regression_data(9, 2)), requests_df.coalesce(1)
    )
    num_partitions = runs_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions >= min(2, spark.sparkContext.defaultParallelism)
