"""Per-group regression for feature vectors that are too wide to aggregate into moments.

All groups are trained together, with one pass over the data per gradient step. Models are stored
as sparse vectors in a DataFrame. Each group's rows are hashed into partitions of bounded size, and
its model is replicated to each partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from slopeworks.functions.arrow import from_matrix, scatter_add, with_intercept
from slopeworks.model import MAX_BROADCAST_WIDTH, LinearModel
from slopeworks.operators.examples import Examples
from slopeworks.session import cached
from slopeworks.sources.folders import checkpointed, rolling_store, temp_folder
from slopeworks.training.settings import Settings

ENTRIES_PER_PART = 1 << 21

_ENTRIES_TYPE = "array<struct<place: bigint, value: double>>"
_SUMS_SCHEMA = "group bigint, place bigint, value double"


def fit_wide_groups(
    examples: Examples, key: str, settings: Settings, min_rows: int
) -> DataFrame:
    """Compute :func:`~slopeworks.training.many_models.fit_per_group` with one scan per step."""
    spark = examples.rows.sparkSession
    width = examples.width
    if width > MAX_BROADCAST_WIDTH:
        raise ValueError(
            f"a model of {width} weights is too wide for one row of a table"
        )
    df = examples.as_sparse().rows.select(F.col(key).alias("key"), "features", "label")
    with temp_folder(spark) as folder, rolling_store(spark, keep=1) as store:
        groups = (folder / "groups").publish(_assign_group_ids(df, min_rows))
        models = store(_init_models(groups))
        with cached(_partition_groups(df, groups), merge=False) as partitioned_df:
            while not (active := models.where("running")).isEmpty():
                updated = _apply_gradient_step(
                    active,
                    _compute_gradient_sums(partitioned_df, active, width),
                    settings,
                    width,
                )
                models = store(updated.union(models.where("NOT running")))
        fitted = models.join(groups.select("group", "key"), "group")
        fitted = checkpointed(
            fitted.select("key", "row_count", "model", "iterations", "final_loss")
        )
    return _densify_models(fitted, width).withColumnRenamed("key", key)


def _assign_group_ids(df: DataFrame, min_rows: int) -> DataFrame:
    group_sizes = df.groupBy("key").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"ceil(sum(size(features.indices) + 1) / {ENTRIES_PER_PART}) AS parts"),
    )
    eligible_groups = group_sizes.where(f"row_count >= {min_rows}")
    return eligible_groups.withColumn("group", F.monotonically_increasing_id())


def _init_models(groups: DataFrame) -> DataFrame:
    return groups.selectExpr(
        "group",
        "row_count",
        "parts",
        f"CAST(array() AS {_ENTRIES_TYPE}) AS model",
        "0 AS iterations",
        "0D AS final_loss",
        "true AS running",
    )


def _partition_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Repartition rows by ``group`` and ``part``.

    Duplicates hash to the same partition, so they are collapsed into one row with a count.
    """
    partition_expr = "pmod(xxhash64(features, label), parts) AS part"
    return (
        df.join(groups, df["key"].eqNullSafe(groups["key"]))
        .selectExpr("group", partition_expr, "features", "label")
        .groupBy("group", "part", "features", "label")
        .agg(F.expr("count(*) AS copies"))
        .repartition("group", "part")
    )


def _compute_gradient_sums(
    partitioned_df: DataFrame, models: DataFrame, width: int
) -> DataFrame:
    """Compute per-group ``sums``: weight gradients, intercept gradient and loss, in that order."""

    def compute_partial_sums(rows: pa.Table, model_table: pa.Table) -> pa.Table:
        sums = np.zeros(0)
        if len(rows) and len(model_table):
            weights = _to_dense(model_table["model"][0], width + 1)
            offsets, indices, values = with_intercept(
                rows["features"].combine_chunks(), width
            )
            predictions = np.add.reduceat(weights.take(indices) * values, offsets[:-1])
            errors = predictions - rows["label"].to_numpy()
            weighted_errors = errors * rows["copies"].to_numpy()
            sums = scatter_add(
                indices,
                np.repeat(weighted_errors, np.diff(offsets)) * values,
                width + 2,
            )
            sums[-1] = weighted_errors @ errors / 2
        nonzero_indices = np.flatnonzero(sums)
        group_ids = model_table["group"].take(np.zeros_like(nonzero_indices))
        return pa.table(
            {
                "group": group_ids,
                "place": nonzero_indices,
                "value": sums[nonzero_indices],
            }
        )

    replicated_models = models.selectExpr(
        "group", "explode(sequence(0, parts - 1)) AS part", "model"
    )
    cogrouped = partitioned_df.groupBy("group", "part").cogroup(
        replicated_models.groupBy("group", "part")
    )
    totals = cogrouped.applyInArrow(compute_partial_sums, _SUMS_SCHEMA).groupBy(
        "group", "place"
    )
    totals = totals.agg(F.expr("sum(value) AS value"))
    return totals.groupBy("group").agg(
        F.expr("collect_list(struct(place, value)) AS sums")
    )


def _apply_gradient_step(
    models: DataFrame, sums: DataFrame, settings: Settings, width: int
) -> DataFrame:
    """Record each model's loss, then take a step unless it converged or hit the iteration limit."""
    arrow_schema = to_arrow_schema(models.schema)

    def update_model(row: pa.StructScalar) -> pa.RecordBatch:
        state = {
            name: row[name].as_py() for name in arrow_schema.names if name != "model"
        }
        vector, iterations = _to_dense(row["model"], width + 1), state["iterations"]
        means = _to_dense(row["sums"], width + 2) / state["row_count"]
        previous_loss, state["final_loss"] = state["final_loss"], means[-1]
        check_convergence = iterations > 0 and settings.threshold is not None
        converged = check_convergence and not settings.loss_still_moves(
            previous_loss, means[-1]
        )
        if converged or iterations == settings.max_iterations:
            state["running"] = False
        else:
            model, gradient = (
                LinearModel(values[:width], values[width]) for values in (vector, means)
            )
            model = settings.step(model, gradient, iterations + 1)
            vector, state["iterations"] = (
                np.append(model.weights, model.intercept),
                iterations + 1,
            )
        columns = {name: [value] for name, value in state.items()} | {
            "model": _to_sparse(vector)
        }
        return pa.record_batch(columns).select(arrow_schema.names).cast(arrow_schema)

    return models.join(sums, "group", "left").mapInArrow(
        lambda batches: (
            update_model(row) for batch in batches for row in batch.to_struct_array()
        ),
        models.schema,
    )


def _densify_models(models: DataFrame, width: int) -> DataFrame:
    def densify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            vector = _to_dense(row["model"][0], width + 1)
            row = row.set_column(2, "intercept", pa.array(vector[-1:]))
            yield row.add_column(2, "weights", from_matrix(vector[None, :-1]))

    output_exprs = (
        "key",
        "row_count",
        "array(0D) AS weights",
        "0D AS intercept",
        *models.columns[-2:],
    )
    return models.mapInArrow(
        densify_batches, models.selectExpr(*output_exprs).schema.toNullable()
    )


def _to_dense(entries: pa.ListScalar, length: int) -> np.ndarray:
    """Convert sparse entries to a dense vector. A null input gives the zero vector."""
    if not entries.is_valid:
        return np.zeros(length)
    return scatter_add(
        *(column.to_numpy() for column in entries.values.flatten()), length
    )


def _to_sparse(vector: np.ndarray) -> pa.ListArray:
    """Return the vector's nonzero entries as a single-row list column."""
    indices = np.flatnonzero(vector)
    entries = pa.StructArray.from_arrays([indices, vector[indices]], ["place", "value"])
    return pa.ListArray.from_arrays([0, len(indices)], entries)
