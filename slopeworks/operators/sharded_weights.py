"""Iterative training on sparse examples when the weight vector is too large to broadcast.

The examples are partitioned once into shards of bounded size, and each weight is owned by one of
the shards that contain its feature. Neither is repartitioned afterwards. In each step, the owner
sends its weights to the other shards that contain the same features (replicas) and receives their
gradients. A feature found in only one shard therefore needs no network traffic, and the most
frequent feature costs two values per shard. Values are sent without indices, in an order known to
both sides.

The shards are RDDs because a DataFrame loses its partitioning after a Python function, which would
reshuffle all weights in every step.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from slopeworks.functions.arrow import scatter_add
from slopeworks.functions.losses import ArrayLoss
from slopeworks.operators.blocks import add_block_sums, as_blocks, block_arrays
from slopeworks.operators.examples import Examples, NoExamplesError
from slopeworks.operators.weight_table import TERMS_SCHEMA, WeightTable
from slopeworks.sources.folders import rolling_store, temp_folder

ENTRIES_PER_SHARD = 1 << 22

STEPS_PER_SAVE = 8
"""Checkpoint interval for the weights, which limits recomputation after an executor is lost."""

_TERMS_PER_ROW = 1 << 16
_PACKED_TERMS = "features binary, weights binary"

_ShardData = dict[str, list]
"""A shard's local and received values, grouped by name."""


class _ShardLayout(NamedTuple):
    """A shard's sorted features and the local indices of those shared with each peer shard."""

    features: np.ndarray
    lent: dict[int, np.ndarray]
    borrowed: dict[int, np.ndarray]


class ShardedGradient(NamedTuple):
    """Per-shard gradient ``sums``, with the mean loss and intercept gradient over all rows."""

    sums: RDD
    row_count: int
    loss: float
    intercept: float


@dataclass(frozen=True)
class ShardedWeights:
    """A model co-partitioned with its examples. Create it with :func:`sharded`.

    Each RDD holds one ``(shard, (name, value))`` per shard.
    """

    blocks: RDD
    layouts: RDD
    weights: RDD
    intercept: float
    width: int
    cache: Callable[[RDD], RDD]
    store: Callable[[DataFrame], DataFrame]
    steps: int = 0

    def gradient(self, loss: ArrayLoss) -> ShardedGradient:
        """Compute the gradient in one pass. Raises ``NoExamplesError`` if there are no examples."""
        replica_weights = _flat_map_shards(
            _send_weights_to_replicas, self.layouts, self.weights
        )
        compute_sums = partial(
            _compute_gradient_sums, intercept=self.intercept, loss=loss
        )
        sums = self.cache(
            _map_shards(
                compute_sums, self.layouts, self.blocks, self.weights, replica_weights
            )
        )
        shard_totals = sums.values().values().map(lambda vector: vector[-3:]).collect()
        intercept_gradient_sum, loss_sum, count = sum(shard_totals).tolist()
        if not count:
            raise NoExamplesError
        return ShardedGradient(
            sums, int(count), loss_sum / count, intercept_gradient_sum / count
        )

    def moved(
        self,
        gradient: ShardedGradient,
        learning_rate: float,
        update: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> ShardedWeights:
        """Return the model after one gradient step. ``update`` is applied to each shard's weights."""
        replica_gradients = _flat_map_shards(
            _send_gradients_to_owners, self.layouts, gradient.sums
        )
        update_shard = partial(
            _update_weights, row_count=gradient.row_count, update=update
        )
        weights = _map_shards(
            update_shard, self.layouts, self.weights, gradient.sums, replica_gradients
        )
        steps = self.steps + 1
        intercept = self.intercept - learning_rate * gradient.intercept
        if steps % STEPS_PER_SAVE == 0:
            weights = self._saved(weights)
        return replace(
            self, weights=self.cache(weights), intercept=intercept, steps=steps
        )

    def _saved(self, weights: RDD) -> RDD:
        packed = weights.mapValues(lambda named_value: named_value[1].tobytes())
        checkpoint_df = self.store(packed.toDF("shard int, weights binary"))
        pairs = checkpoint_df.rdd.map(
            lambda row: (row.shard, ("weights", np.frombuffer(row.weights)))
        )
        return _partition_by_shard(pairs, weights.getNumPartitions())

    def as_table(self) -> WeightTable:
        """Convert to a table with one row per feature in the examples or the initial model."""
        packed = _flat_map_shards(_pack_owned_terms, self.layouts, self.weights).toDF(
            _PACKED_TERMS
        )
        return WeightTable(
            packed.mapInArrow(_unpack_terms, TERMS_SCHEMA), self.intercept, self.width
        )


@contextmanager
def sharded(examples: Examples, initial_model: WeightTable) -> Iterator[ShardedWeights]:
    """Shard a model. It and anything derived from it are valid only inside the ``with`` block."""
    spark = examples.rows.sparkSession
    width = examples.width
    with (
        temp_folder(spark) as staging_folder,
        rolling_store(spark, keep=2) as store,
        _rolling_cache(keep=2) as cache_for_all_steps,
        _rolling_cache(keep=4) as cache,
    ):
        # Materialize the rows so that a retried task assigns the same rows to the same shards.
        staged_df = staging_folder.publish(
            examples.as_sparse().rows.select("label", "features")
        )
        (num_entries,) = staged_df.selectExpr(
            "coalesce(sum(size(features.indices) + 1), 0)"
        ).first()
        min_shards = math.ceil(
            (num_entries + initial_model.weights.count()) / ENTRIES_PER_SHARD
        )
        count = max(min_shards, spark.sparkContext.defaultParallelism)

        packed = as_blocks(Examples(staged_df, width)).rdd
        round_robin = partial(
            _distribute_round_robin, tasks=packed.getNumPartitions(), count=count
        )
        sharded_blocks = _partition_by_shard(
            packed.mapPartitionsWithIndex(round_robin), count
        )
        routed_features = _partition_by_shard(
            _flat_map_shards(
                partial(_route_features, width=width, count=count), sharded_blocks
            ),
            count,
        )
        terms = initial_model.weights.selectExpr(
            "bigint(feature_index)", "coalesce(weight, 0D) AS weight"
        )
        initial_terms = terms.mapInArrow(_pack_terms, _PACKED_TERMS).rdd
        initial_terms = initial_terms.flatMap(partial(_route_terms, count=count))
        assignments = _partition_by_shard(
            _flat_map_shards(_assign_feature_owners, routed_features, initial_terms),
            count,
        )

        layouts = cache_for_all_steps(
            _map_shards(
                partial(_build_layout, width=width), sharded_blocks, assignments
            )
        )
        blocks = cache_for_all_steps(
            _map_shards(partial(_reindex_blocks, width=width), layouts, sharded_blocks)
        )
        weights = cache(_map_shards(_init_weights, layouts, assignments))
        yield ShardedWeights(
            blocks, layouts, weights, initial_model.intercept, width, cache, store
        )


@contextmanager
def _rolling_cache(keep: int) -> Iterator[Callable[[RDD], RDD]]:
    """Yield a function that persists RDDs, retaining the latest ``keep`` until the context exits."""
    cached_rdds: deque[RDD] = deque()

    def cache(rdd: RDD) -> RDD:
        cached_rdds.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        if len(cached_rdds) > keep:
            cached_rdds.popleft().unpersist()
        return rdd

    try:
        yield cache
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _partition_by_shard(pairs: RDD, count: int) -> RDD:
    """Partition pairs by shard key, skipping the shuffle if the partitioner already matches."""
    return pairs.partitionBy(count, int)


def _flat_map_shards(
    func: Callable[[int, _ShardData], Iterable], *inputs: RDD, stays: bool = False
) -> RDD:
    """Call ``func`` with each shard's ID and its values from all inputs, and flatten the results."""
    count = inputs[0].getNumPartitions()

    def process_partition(shard: int, pairs: Iterable) -> Iterable:
        shard_data = defaultdict(list)
        for _, (name, value) in pairs:
            shard_data[name].append(value)
        return func(shard, shard_data)

    combined = reduce(
        RDD.union, (_partition_by_shard(pairs, count) for pairs in inputs)
    )
    return _partition_by_shard(combined, count).mapPartitionsWithIndex(
        process_partition, preservesPartitioning=stays
    )


def _map_shards(
    func: Callable[[int, _ShardData], tuple[str, object]], *inputs: RDD
) -> RDD:
    """Map each shard to one ``(name, value)`` pair with ``func``, preserving partitioning."""
    return _flat_map_shards(
        lambda shard, shard_data: [(shard, func(shard, shard_data))],
        *inputs,
        stays=True,
    )


def _split_by_shard(
    shards: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Group the columns by shard ID, preserving row order within each shard."""
    order = np.argsort(shards, kind="stable")
    shard_ids, offsets = np.unique(shards[order], return_index=True)
    for shard, row_indices in zip(shard_ids.tolist(), np.split(order, offsets[1:])):
        yield shard, [column[row_indices] for column in columns]


def _concat_column(
    chunks: Sequence[Sequence[np.ndarray]], column_index: int
) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.int32), *(chunk[column_index] for chunk in chunks)]
    )


def _hash_features(features: np.ndarray) -> np.ndarray:
    """Hash feature indices so that even regularly spaced ones are well distributed."""
    return (features.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(
        np.int64
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Faster than ``np.unique`` for high-cardinality input."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _distinct_features(
    blocks: Sequence[Sequence[np.ndarray]], width: int
) -> np.ndarray:
    features = _sorted_unique(_concat_column(blocks, 1))
    return features[features != width]


def _distribute_round_robin(
    task: int, blocks: Iterable, tasks: int, count: int
) -> Iterator:
    for index, block in enumerate(blocks, task * count // tasks):
        yield index % count, ("block", block_arrays(block))


def _route_features(
    shard: int, shard_data: _ShardData, width: int, count: int
) -> Iterator:
    """Route each feature to the coordinator shard that assigns its owner."""
    features = _distinct_features(shard_data["block"], width)
    for coordinator, (feature_subset,) in _split_by_shard(
        _hash_features(features) % count, features
    ):
        yield coordinator, ("listed", (shard, feature_subset))


def _route_terms(packed: Sequence[bytes], count: int) -> Iterator:
    features = np.frombuffer(packed[0], np.int64)
    weights = np.frombuffer(packed[1])
    for coordinator, terms in _split_by_shard(
        _hash_features(features) % count, features, weights
    ):
        yield coordinator, ("given", terms)


def _assign_feature_owners(shard: int, shard_data: _ShardData) -> Iterator:
    """Send each shard its owner and replica assignments and its initial weights.

    Features that appear in no example are owned by this shard.
    """
    shard_features = sorted(shard_data["listed"], key=lambda message: message[0])
    shard_ids = np.repeat(
        np.int32([n for n, _ in shard_features]),
        np.int64([len(f) for _, f in shard_features]),
    )
    features = _concat_column(shard_features, 1)
    order = np.argsort(features, kind="stable")
    features = features[order]
    shard_ids = shard_ids[order]
    unique_features, offsets, counts = np.unique(
        features, return_index=True, return_counts=True
    )
    owners = shard_ids[offsets + (_hash_features(unique_features) * counts >> 32)]

    entry_owners = np.repeat(owners, counts)
    is_replica = entry_owners != shard_ids
    for owner, assignments in _split_by_shard(
        entry_owners[is_replica], features[is_replica], shard_ids[is_replica]
    ):
        yield owner, ("lent", assignments)
    for replica, assignments in _split_by_shard(
        shard_ids[is_replica], features[is_replica], entry_owners[is_replica]
    ):
        yield replica, ("borrowed", assignments)

    initial_features = _concat_column(shard_data["given"], 0)
    weights = _concat_column(shard_data["given"], 1)
    positions = np.searchsorted(unique_features, initial_features)
    in_examples = (
        np.searchsorted(unique_features, initial_features, side="right") > positions
    )
    term_owners = np.full(len(initial_features), shard)
    term_owners[in_examples] = owners[positions[in_examples]]
    for term_owner, terms in _split_by_shard(term_owners, initial_features, weights):
        yield term_owner, ("given", terms)


def _build_layout(
    shard: int, shard_data: _ShardData, width: int
) -> tuple[str, _ShardLayout]:
    features = _sorted_unique(
        np.append(
            _distinct_features(shard_data["block"], width),
            _concat_column(shard_data["given"], 0),
        )
    )

    def index_by_peer(assignments: list) -> dict[int, np.ndarray]:
        groups = _split_by_shard(
            _concat_column(assignments, 1), _concat_column(assignments, 0)
        )
        return {
            peer: np.searchsorted(features, np.sort(shared_features))
            for peer, (shared_features,) in groups
        }

    return "layout", _ShardLayout(
        features,
        index_by_peer(shard_data["lent"]),
        index_by_peer(shard_data["borrowed"]),
    )


def _reindex_blocks(shard: int, shard_data: _ShardData, width: int) -> tuple[str, list]:
    """Remap the blocks' feature indices to shard-local weight indices, with the intercept last."""
    (layout,), blocks = shard_data["layout"], []
    for offsets, indices, values, labels in shard_data["block"]:
        local_indices = np.searchsorted(layout.features, indices).astype(np.int32)
        local_indices[indices == width] = len(layout.features)
        blocks.append(
            [array.tobytes() for array in (offsets, local_indices, values, labels)]
        )
    return "blocks", blocks


def _init_weights(shard: int, shard_data: _ShardData) -> tuple[str, np.ndarray]:
    """Initialize a shard's weights. Weights owned by other shards are 0 between passes."""
    (layout,), initial_terms = shard_data["layout"], shard_data["given"]
    local_indices = np.searchsorted(layout.features, _concat_column(initial_terms, 0))
    return "weights", scatter_add(
        local_indices, _concat_column(initial_terms, 1), len(layout.features)
    )


def _send_weights_to_replicas(shard: int, shard_data: _ShardData) -> Iterator:
    (layout,), (weights,) = shard_data["layout"], shard_data["weights"]
    for replica, local_indices in layout.lent.items():
        yield replica, ("loan", (shard, weights[local_indices]))


def _compute_gradient_sums(
    shard: int, shard_data: _ShardData, intercept: float, loss: ArrayLoss
) -> tuple[str, np.ndarray]:
    (layout,), (blocks,), (local_weights,) = (
        shard_data["layout"],
        shard_data["blocks"],
        shard_data["weights"],
    )
    # An unpickled array has its own dtype instance, which makes `np.add.at` slow.
    weights = np.append(local_weights, intercept).view(np.float64)
    sums = np.zeros(len(local_weights) + 3)
    for owner, received_weights in shard_data["loan"]:
        weights[layout.borrowed[owner]] = received_weights
    for block in blocks:
        add_block_sums(sums, block_arrays(block), weights, loss)
    return "sums", sums


def _send_gradients_to_owners(shard: int, shard_data: _ShardData) -> Iterator:
    (layout,), (sums,) = shard_data["layout"], shard_data["sums"]
    for owner, local_indices in layout.borrowed.items():
        yield owner, ("returned", (shard, sums[local_indices]))


def _update_weights(
    shard: int, shard_data: _ShardData, row_count: int, update: Callable
) -> tuple[str, np.ndarray]:
    (layout,), (weights,), (sums,) = (
        shard_data["layout"],
        shard_data["weights"],
        shard_data["sums"],
    )
    totals = sums[:-3].copy()
    replica_gradients = dict(shard_data["returned"])
    # Sum in a fixed order so that a recomputed step gives bitwise-identical results.
    for replica, local_indices in layout.lent.items():
        totals[local_indices] += replica_gradients[replica]
    for local_indices in layout.borrowed.values():
        totals[local_indices] = 0.0
    return "weights", np.asarray(update(weights, totals / row_count), np.float64)


def _pack_owned_terms(
    shard: int, shard_data: _ShardData
) -> Iterator[tuple[bytes, bytes]]:
    (layout,), (weights,) = shard_data["layout"], shard_data["weights"]
    is_owned = np.ones(len(weights), bool)
    for local_indices in layout.borrowed.values():
        is_owned[local_indices] = False
    owned_indices = np.flatnonzero(is_owned)
    for start in range(0, len(owned_indices), _TERMS_PER_ROW):
        local_indices = owned_indices[start : start + _TERMS_PER_ROW]
        yield layout.features[local_indices].astype(np.int64).tobytes(), weights[
            local_indices
        ].tobytes()


def _pack_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, weights = (column.to_numpy().tobytes() for column in batch.columns)
        yield pa.record_batch({"features": [features], "weights": [weights]})


def _unpack_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for features, weights in zip(*batch.columns):
            yield pa.record_batch(
                {
                    "feature_index": np.frombuffer(features.as_buffer(), np.int64),
                    "weight": np.frombuffer(weights.as_buffer()),
                }
            )
