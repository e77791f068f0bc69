"""Single-pass means and covariances of examples.

These are sufficient statistics for a linear model's squared loss and gradient at any weights, so
a full training run, a grid search or all folds of a cross-validation need only one scan.

The covariance is stored as the triangular factor of a QR decomposition, which avoids squaring
intermediate values. A loss computed from it is therefore as accurate as one computed from the
rows, even when the residuals are a billionth of the labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from slopeworks.functions.arrow import from_matrix, to_matrix
from slopeworks.model import LinearModel
from slopeworks.operators.examples import Examples, NoExamplesError

MAX_WIDTH = 512
"""Above this many features, the quadratic cost of the covariance exceeds that of repeated scans."""

MERGE_SHARDS = 32
"""Number of tasks that merge one key's partial aggregates in parallel."""

TASK_BYTES = 32 << 20
COLLECT_BYTES = 256 << 20

_VALUES_PER_SLICE = 1 << 15
_MOMENTS_SCHEMA = (
    "row_count bigint, mean array<double>, residue array<double>, root array<double>"
)


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means and population covariances of the features and the label (last column).

    ``root`` is a matrix ``R`` with ``R.T @ R`` equal to the covariance. ``residue`` compensates for
    rounding error in ``mean``, preserving precision for features with a large offset. An optional
    leading axis holds multiple groups; :meth:`loss` and :meth:`gradient` are vectorized over it.
    """

    count: int
    mean: np.ndarray
    residue: np.ndarray
    root: np.ndarray

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Moments:
        return cls.of_groups(np.asarray(matrix, np.float64), np.array([len(matrix)]))[0]

    @classmethod
    def of_groups(cls, matrix: np.ndarray, sizes: np.ndarray) -> Moments:
        """Compute the moments of consecutive row groups of the given sizes."""
        mean, residue, centered = _center_groups(
            matrix, 0.0, np.repeat(1 / sizes, sizes)[:, None], sizes
        )
        return cls(
            sizes,
            mean,
            residue,
            _qr_factors(centered, sizes) / np.sqrt(sizes)[:, None, None],
        )

    @classmethod
    def of_lists(
        cls, row_count: int, mean: Sequence, residue: Sequence, root: Sequence
    ) -> Moments:
        return cls(
            row_count,
            np.array(mean),
            np.array(residue),
            np.reshape(root, (-1, len(mean))),
        )

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch, width: int) -> Moments:
        """Read all groups from a :func:`moments_table` batch, stacked along a leading axis."""
        num_cols = width + 1
        mean = to_matrix(batch["mean"], num_cols)
        residue = to_matrix(batch["residue"], num_cols)
        root = to_matrix(batch["root"], num_cols * num_cols).reshape(
            -1, num_cols, num_cols
        )
        return cls(batch["row_count"].to_numpy(), mean, residue, root)

    def _fields(self) -> tuple:
        return self.count, self.mean, self.residue, self.root

    def __getitem__(self, index: Any) -> Moments:
        """Select one or more groups along the leading axis."""
        count, *rest = (field[index] for field in self._fields())
        return Moments(count if count.ndim else int(count), *rest)

    def __add__(self, other: Moments) -> Moments:
        """Return the pooled moments of both sets of rows."""
        stacked = Moments(*map(np.stack, zip(self._fields(), other._fields())))
        return stacked.merged(np.array([2]))[0]

    def merged(self, sizes: np.ndarray) -> Moments:
        """Merge consecutive groups, pooling ``sizes[i]`` of them into output group ``i``."""
        counts = np.add.reduceat(self.count, _group_starts(sizes))
        weights = (self.count / np.repeat(counts, sizes))[:, None]
        mean, residue, centered_means = _center_groups(
            self.mean, self.residue, weights, sizes
        )
        weighted_rows = (
            np.concatenate([self.root, centered_means[:, None]], axis=1)
            * np.sqrt(weights)[:, None]
        )
        root = _qr_factors(
            weighted_rows.reshape(-1, self.width + 1), sizes * weighted_rows.shape[1]
        )
        return Moments(counts, mean, residue, root)

    @property
    def width(self) -> int:
        return self.mean.shape[-1] - 1

    @property
    def covariance(self) -> np.ndarray:
        return self.root.mT @ self.root

    @cached_property
    def deviation(self) -> np.ndarray:
        """Standard deviations; exactly 0 for constant columns."""
        return np.hypot.reduce(self.root, axis=-2, initial=0.0)

    @cached_property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix; entries involving a constant column are 0."""
        normalized = (
            self.root / np.where(self.deviation == 0, 1.0, self.deviation)[..., None, :]
        )
        return np.clip(normalized.mT @ normalized, -1.0, 1.0)

    def _residual(self, model: LinearModel) -> tuple[np.ndarray, np.ndarray]:
        """For ``w @ x + b - y``, return a vector whose norm is its stddev, and its mean."""
        coefficients = np.insert(model.weights, self.width, -1.0, axis=-1)
        bias = np.vecdot(self.mean, coefficients) + model.intercept
        return np.matvec(self.root, coefficients), bias + np.vecdot(
            self.residue, coefficients
        )

    def loss(self, model: LinearModel) -> float:
        """Return the mean of ``(w @ x + b - y)**2 / 2``."""
        with np.errstate(all="ignore"):
            residual_factor, bias = self._residual(model)
            return (np.vecdot(residual_factor, residual_factor) + bias * bias) / 2

    def gradient(self, model: LinearModel) -> LinearModel:
        """Return the gradient of :meth:`loss` with respect to the weights and intercept."""
        with np.errstate(all="ignore"):
            residual_factor, bias = self._residual(model)
            gradients = (
                np.vecmat(residual_factor, self.root) + bias[..., None] * self.mean
            )
        return LinearModel(gradients[..., :-1], bias)

    def rounding(self, model: LinearModel) -> float:
        """Estimate the loss from rounding error alone. Resolving losses near it needs the rows."""
        with np.errstate(all="ignore"):
            magnitude = np.vecdot(
                self.deviation + abs(self.mean), np.append(abs(model.weights), 1.0)
            )
            return np.square(np.finfo(np.float64).eps * magnitude)

    def select(self, features: Sequence[int]) -> Moments:
        """Return the moments restricted to the given features and the label."""
        indices = [*features, self.width]
        root = np.linalg.qr(self.root[:, indices], "r")
        return Moments(self.count, self.mean[indices], self.residue[indices], root)

    def rescaled(self, center: np.ndarray, scale: np.ndarray) -> Moments:
        """Return the moments after transforming the features to ``(x - center) * scale``."""
        center = np.append(center, 0.0)
        scale = np.append(scale, 1.0)
        mean = (self.mean - center + self.residue) * scale
        return Moments(self.count, mean, np.zeros_like(mean), self.root * scale)

    def curvature(self) -> float:
        """Return the top eigenvalue of the loss Hessian, ``mean(z @ z.T)`` for ``z = (x, 1)``."""
        hessian_factor = np.vstack(
            [np.pad(self.root[:, :-1], ((0, 0), (0, 1))), [*self.mean[:-1], 1.0]]
        )
        return float(np.square(np.linalg.norm(hessian_factor, 2)))


def _group_starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _center_groups(
    values: np.ndarray, residues, weights: np.ndarray, sizes: np.ndarray
) -> tuple:
    """Return each group's weighted mean, its rounding residue, and rows centered on their sum."""
    starts = _group_starts(sizes)
    # Shift by each group's first row so that constant columns center to exactly 0.
    origin = values[starts]
    mean = origin + np.add.reduceat(
        weights * (values - origin.repeat(sizes, axis=0)), starts
    )
    centered = values - mean.repeat(sizes, axis=0) + residues
    residue = np.add.reduceat(weights * centered, starts)
    return mean, residue, centered - residue.repeat(sizes, axis=0)


def _qr_factors(matrix: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the triangular QR factor of each group of rows.

    Zero rows do not affect the factor, so groups of similar size are zero-padded and batched.
    """
    num_cols = matrix.shape[1]
    factors = np.zeros((len(sizes), num_cols, num_cols))
    padded = np.vstack([matrix, np.zeros(num_cols)])
    starts = _group_starts(sizes)
    size_buckets = np.frexp(sizes)[1]
    for bucket in np.unique(size_buckets):
        groups = np.flatnonzero(size_buckets == bucket)
        offsets = np.arange(sizes[groups].max())
        row_indices = np.where(
            offsets < sizes[groups, None], starts[groups, None] + offsets, -1
        )
        factors[groups, : len(offsets)] = np.linalg.qr(
            padded.take(row_indices, axis=0), "r"
        )
    return factors


# Group keys and their corresponding moments.
_Groups = tuple[pa.Array, Moments]


def pool_moments(partials: Iterable[Moments]) -> Moments:
    """Return the pooled moments of several sets of rows."""
    return reduce(add, partials)


def compute_moments(examples: Examples) -> Moments:
    """Compute the moments of all examples, raising ``NoExamplesError`` if there are none."""
    moments_by_key = compute_moments_by_key(examples, F.lit(0))
    if not moments_by_key:
        raise NoExamplesError
    return moments_by_key[0]


def compute_moments_by_key(examples: Examples, key: Column) -> dict[Any, Moments]:
    """Compute the moments for each value of a low-cardinality key, such as a fold or a split.

    An array key assigns its row to every group it lists. Raises if the result is too large to
    collect; use :func:`moments_in_order` or :func:`moments_table` for high-cardinality keys.
    """
    moments_by_key = _collect_moments(examples, key)
    if moments_by_key is None:
        raise ValueError(
            "the groups do not fit in memory; use moments_in_order or moments_table"
        )
    return moments_by_key


def moments_in_order(examples: Examples, key: Column) -> Iterator[tuple[Any, Moments]]:
    """Iterate over ``(key, moments)`` pairs in ascending key order, for keys of any cardinality."""
    moments_by_key = _collect_moments(examples, key)
    if moments_by_key is not None:
        return iter(
            sorted(
                moments_by_key.items(), key=lambda item: (item[0] is not None, item[0])
            )
        )
    rows = moments_table(examples, key).orderBy("key").toLocalIterator()
    return ((value, Moments.of_lists(*fields)) for value, *fields in rows)


def moments_table(examples: Examples, key: Column) -> DataFrame:
    """Return one row per ``key`` with ``row_count``, ``mean``, ``residue`` and flattened ``root``.

    Each task pre-aggregates its rows before the shuffle, so hot keys do not cause skew.
    """
    partials_df = (
        _compute_partial_moments(examples, key)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return _reduce_within_partitions(partials_df, examples.width, _read_moments_batch)


def _collect_moments(examples: Examples, key: Column) -> dict[Any, Moments] | None:
    """Collect partial moments and merge them on the driver, or return None if too many groups."""
    shard = F.expr(f"spark_partition_id() % {MERGE_SHARDS}")
    sharded_df = _compute_partial_moments(examples, key).repartition("key", shard)
    max_groups = COLLECT_BYTES // _bytes_per_group(examples.width)
    table = (
        _reduce_within_partitions(sharded_df, examples.width, _read_moments_batch)
        .limit(max_groups + 1)
        .toArrow()
    )
    if len(table) > max_groups:
        table = moments_table(examples, key).limit(max_groups + 1).toArrow()
    if len(table) > max_groups:
        return None
    partials = [
        (batch["key"], Moments.of_batch(batch, examples.width))
        for batch in table.to_batches()
    ]
    keys, moments = _merge_by_key(partials) if len(table) else ([], None)
    return {value.as_py(): moments[i] for i, value in enumerate(keys)}


def _bytes_per_group(width: int) -> int:
    return 8 * (width + 2) ** 2 + 256


def _compute_partial_moments(examples: Examples, key: Column) -> DataFrame:
    if examples.width > MAX_WIDTH:
        raise ValueError(
            f"moments are for at most {MAX_WIDTH} features, not {examples.width}"
        )
    keyed_df = examples.rows.select(key.alias("key"), "features", "label")
    return _reduce_within_partitions(keyed_df, examples.width, _aggregate_example_batch)


def _reduce_within_partitions(
    keyed_df: DataFrame,
    width: int,
    batch_to_groups: Callable[[pa.RecordBatch, int, int], Iterable[_Groups]],
) -> DataFrame:
    """Merge each partition's groups by key in bounded memory. Key-sorted input is fully merged."""
    key_type = keyed_df.schema["key"].dataType
    if isinstance(key_type, ArrayType):
        key_type = key_type.elementType
    max_groups = max(2, TASK_BYTES // _bytes_per_group(width))

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for partial in (
            partial
            for batch in batches
            for partial in batch_to_groups(batch, width, max_groups)
        ):
            buffer.append(partial)
            num_buffered += len(partial[0])
            if num_buffered > max_groups:
                keys, moments = _merge_by_key(buffer)
                if 2 * len(keys) > max_groups:
                    yield _to_batch(keys[:-1], moments[:-1])
                    keys, moments = keys[-1:], moments[-1:]
                buffer = [(keys, moments)]
                num_buffered = len(keys)
        if buffer:
            yield _to_batch(*_merge_by_key(buffer))

    return keyed_df.mapInArrow(
        merge_partition, f"key {key_type.simpleString()}, {_MOMENTS_SCHEMA}"
    )


def _aggregate_example_batch(
    batch: pa.RecordBatch, width: int, max_groups: int
) -> Iterator[_Groups]:
    # QR factorization is about twice as fast on slices that fit in the CPU cache.
    rows_per_slice = max(_VALUES_PER_SLICE // (width + 1), 16 * width)
    for start in range(0, batch.num_rows, rows_per_slice):
        yield from _aggregate_slice(
            batch.slice(start, rows_per_slice), width, max_groups
        )


def _aggregate_slice(
    batch: pa.RecordBatch, width: int, max_groups: int
) -> Iterator[_Groups]:
    matrix = np.column_stack(
        [to_matrix(batch["features"], width), batch["label"].to_numpy()]
    )
    keys = batch["key"]
    row_indices = np.arange(batch.num_rows)
    if pa.types.is_list(keys.type):
        keys, row_indices = keys.flatten(), keys.value_parent_indices().to_numpy()
    keys, sort_indices, sizes = _group_keys(keys)
    index_chunks = np.split(
        row_indices[sort_indices], _group_starts(sizes)[max_groups::max_groups]
    )
    for start, indices in zip(range(0, len(keys), max_groups), index_chunks):
        group_slice = slice(start, start + max_groups)
        yield keys[group_slice], Moments.of_groups(
            matrix.take(indices, axis=0), sizes[group_slice]
        )


def _read_moments_batch(
    batch: pa.RecordBatch, width: int, max_groups: int
) -> Iterator[_Groups]:
    for chunk in (
        batch.slice(start, max_groups) for start in range(0, batch.num_rows, max_groups)
    ):
        yield chunk["key"], Moments.of_batch(chunk, width)


def _group_keys(keys: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct keys in first-seen order, indices that group rows by key, and group sizes."""
    encoded = keys.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    return encoded.dictionary, np.argsort(codes, kind="stable"), np.bincount(codes)


def _merge_by_key(partials: Sequence[_Groups]) -> _Groups:
    keys, sort_indices, sizes = _group_keys(
        pa.concat_arrays([keys for keys, _ in partials])
    )
    moments = Moments(
        *map(np.concatenate, zip(*(moments._fields() for _, moments in partials)))
    )
    return keys, (
        moments
        if len(keys) == len(sort_indices)
        else moments[sort_indices].merged(sizes)
    )


def _to_batch(keys: pa.Array, moments: Moments) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": keys,
            "row_count": moments.count,
            "mean": from_matrix(moments.mean),
            "residue": from_matrix(moments.residue),
            "root": from_matrix(moments.root.reshape(len(keys), -1)),
        }
    )
