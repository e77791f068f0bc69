"""Block-based gradient aggregation for iterative training on high-dimensional sparse examples.

Rows are packed once into blocks of flat arrays. Each pass broadcasts the weights, runs a gather and
scatter over each block, and tree-aggregates one vector per task. Examples are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.arrow import sparse_entries, with_intercept
from slopeworks.functions.losses import ArrayLoss
from slopeworks.model import MAX_BROADCAST_WIDTH, LinearModel
from slopeworks.operators.examples import Examples
from slopeworks.session import cached, preferring

ROWS_PER_BLOCK = 1024

SUM_BYTES = 64 << 20
"""Byte budget for the partial gradients combined at one node of the aggregation tree."""

# Batches that fit in the CPU cache make a pass about twice as fast as 64 MiB batches.
_PASS_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

_BLOCK_TYPES = {
    "offsets": np.int32,
    "indices": np.int32,
    "values": float,
    "labels": float,
}
_BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _BLOCK_TYPES)
_VECTOR_SCHEMA = "vector binary"


class SparseBlocks:
    """Examples packed into compressed sparse row (CSR) blocks. Create with :func:`packed`."""

    def __init__(self, blocks: DataFrame, tasks: int):
        self._blocks = blocks
        self._tasks = tasks

    def sums(self, model: LinearModel, loss: ArrayLoss) -> np.ndarray:
        """Return the summed weight gradients, intercept gradient and loss, then the row count."""
        return self.sums_for_each(
            np.append(model.weights, model.intercept)[None], [loss]
        )[0]

    def sums_for_each(
        self, models: np.ndarray, losses: Sequence[ArrayLoss]
    ) -> np.ndarray:
        """Compute :meth:`sums` in one pass for each model row (weights, intercept) and its loss."""
        spark, (num_models, num_params) = self._blocks.sparkSession, models.shape
        # Broadcast as bytes: an unpickled array has its own dtype instance, which slows `np.add.at`.
        broadcast_models = spark.sparkContext.broadcast(models.tobytes())

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _task_sums(
                batches,
                np.frombuffer(broadcast_models.value).reshape(num_models, num_params),
                losses,
            )

        partial_sums = self._blocks.mapInArrow(sum_partition, _VECTOR_SCHEMA)
        try:
            with preferring(spark, _PASS_SETTINGS):
                return _tree_sum(
                    partial_sums, self._tasks, num_models * (num_params + 2)
                ).reshape(num_models, -1)
        finally:
            broadcast_models.destroy()


def sum_gradients(df: DataFrame, width: int, tasks: int) -> np.ndarray:
    """Compute :meth:`SparseBlocks.sums` from a precomputed ``loss`` and its derivative ``slope``.

    ``by_weights`` (a sparse vector) and ``by_intercept`` hold the derivatives of each prediction.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(width + 3)
        for batch in batches:
            rows, indices, values = sparse_entries(batch["by_weights"])
            loss_grads, intercept_grads, losses = (
                batch[n].to_numpy() for n in ("slope", "by_intercept", "loss")
            )
            np.add.at(sums, indices, loss_grads[rows] * values)
            sums[-3:] += loss_grads @ intercept_grads, losses.sum(), len(batch)
        yield pa.record_batch({"vector": [sums.tobytes()]})

    return _tree_sum(df.mapInArrow(sum_partition, _VECTOR_SCHEMA), tasks, width + 3)


@contextmanager
def packed(examples: Examples, keep: bool = True) -> Iterator[SparseBlocks]:
    """Pack the examples into blocks. If ``keep`` is set, cache them until the context exits."""
    if examples.width > MAX_BROADCAST_WIDTH:
        raise ValueError(
            f"a model of {examples.width} weights is too wide to broadcast"
        )
    with cached(as_blocks(examples), keep) as blocks:
        yield SparseBlocks(blocks, blocks.rdd.getNumPartitions())


def as_blocks(examples: Examples) -> DataFrame:
    """Return one row per block, adding an intercept feature to each example at index ``width``."""
    df = examples.as_sparse().rows.selectExpr("features", "label")
    width = examples.width
    return df.mapInArrow(lambda batches: _pack_blocks(batches, width), _BLOCK_SCHEMA)


def block_arrays(buffers: Iterable[bytes | pa.Buffer]) -> list[np.ndarray]:
    """Decode a block's buffers into arrays of row offsets, indices, values and labels."""
    return [
        np.frombuffer(buffer, dtype)
        for buffer, dtype in zip(buffers, _BLOCK_TYPES.values())
    ]


def add_block_sums(
    sums: np.ndarray, block: Sequence[np.ndarray], weights: np.ndarray, loss: ArrayLoss
) -> None:
    """Accumulate a block's weight gradients, loss and row count into ``sums`` in place."""
    offsets, indices, values, labels = block
    scores = np.add.reduceat(weights.take(indices) * values, offsets[:-1])
    row_losses, loss_grads = loss(scores, labels)
    np.add.at(sums, indices, np.repeat(loss_grads, np.diff(offsets)) * values)
    sums[-2:] += row_losses.sum(), len(labels)


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
            rows = batch.slice(start, ROWS_PER_BLOCK)
            arrays = (
                *with_intercept(rows["features"], width),
                rows["label"].to_numpy(),
            )
            yield pa.record_batch(
                {
                    name: [array.astype(dtype, copy=False).tobytes()]
                    for (name, dtype), array in zip(_BLOCK_TYPES.items(), arrays)
                }
            )


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield block_arrays(batch[name][i].as_buffer() for name in _BLOCK_TYPES)


def _task_sums(
    batches: Iterable[pa.RecordBatch], models: np.ndarray, losses: Sequence[ArrayLoss]
) -> Iterator[pa.RecordBatch]:
    """Yield one vector with each model's gradient sum, loss sum and row count for this task."""
    sums = np.zeros((len(models), models.shape[1] + 2))
    for block in _unpack_blocks(batches):
        for weights, loss, model_sums in zip(models, losses, sums):
            add_block_sums(model_sums, block, weights, loss)
    yield pa.record_batch({"vector": [sums.tobytes()]})


def _tree_sum(vectors: DataFrame, tasks: int, length: int) -> np.ndarray:
    """Sum one vector per task by tree aggregation, with the fan-in derived from ``SUM_BYTES``."""
    fan_in = max(3, SUM_BYTES // (8 * length))

    def sum_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        blobs = (blob for batch in batches for blob in batch["vector"])
        return sum(
            (np.frombuffer(blob.as_buffer()) for blob in blobs), np.zeros(length)
        )

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"vector": [sum_vectors(batches).tobytes()]})

    while tasks > fan_in:
        tasks = math.ceil(tasks / fan_in)
        keyed_df = vectors.withColumn("task", F.spark_partition_id())
        vectors = keyed_df.repartitionById(tasks, "task").mapInArrow(
            sum_partition, _VECTOR_SCHEMA
        )
    return sum_vectors(vectors.toArrow().to_batches())
