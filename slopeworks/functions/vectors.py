"""Validation, conversions and dot products for vector columns.

A dense vector is an ``array<double>``. A sparse vector is a struct of ``size``, ``indices`` and
``values``. Indices may be unsorted, values at duplicate indices are summed, and missing entries are
0. A mixed column uses the same struct, with null ``indices`` for rows whose ``values`` are dense.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from slopeworks.functions.arrow import (
    from_matrix,
    sparse_entries,
    scatter_add,
    to_matrix,
    to_sparse,
)
from slopeworks.functions.numbers import array_sql, double_sql
from slopeworks.model import MAX_BROADCAST_WIDTH

SPARSE_TYPE = "struct<size: int, indices: array<int>, values: array<double>>"

MAX_UNROLLED_WIDTH = 32
"""Maximum width for unrolled vector expressions. Above it, generated code is too large to JIT."""


def _all_finite_sql(values: str) -> str:
    # Use functions that support codegen, since `forall` is interpreted. `array_contains` returns
    # null if an entry is null, and NaN sorts above infinity.
    return (
        f"(size({values}) = 0 OR NOT array_contains({values}, double('-inf'))"
        f" AND array_max({values}) < double('inf'))"
    )


def _build_validity_checks(vector: str, width: int, sparse: bool) -> dict[str, str]:
    """Return the SQL predicates a valid vector must satisfy, in order and keyed by error code."""
    if not sparse:
        return {
            "no_vector": f"{vector} IS NOT NULL",
            "wrong_size": f"size({vector}) = {width}",
            "bad_value": _all_finite_sql(vector),
        }
    size = f"{vector}.size"
    indices = f"{vector}.indices"
    values = f"{vector}.values"
    return {
        "no_vector": f"{size} IS NOT NULL AND {indices} IS NOT NULL AND {values} IS NOT NULL",
        "wrong_size": f"{size} = {width} AND size({indices}) = size({values})",
        "bad_index": (
            f"size({indices}) = 0 OR NOT array_contains({indices}, -1)"
            f" AND array_min({indices}) >= 0 AND array_max({indices}) < {width}"
        ),
        "bad_value": _all_finite_sql(values),
    }


def is_valid_vector(vector: str, width: int, sparse: bool = False) -> Column:
    """Check that a vector is well-formed, with the given width and finite entries. Never null."""
    checks = " AND ".join(
        f"({check})" for check in _build_validity_checks(vector, width, sparse).values()
    )
    return F.expr(f"coalesce({checks}, false)")


def first_validation_error(vector: str, width: int, sparse: bool = False) -> Column:
    """Return ``no_vector``, ``wrong_size``, ``bad_index`` or ``bad_value``, or null if valid."""
    cases = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{error_code}'"
        for error_code, check in _build_validity_checks(vector, width, sparse).items()
    )
    return F.expr(f"CASE {cases} END")


def mixed_to_sparse(vector: str, width: int) -> Column:
    """Convert a mixed vector to sparse format. The result is valid if and only if the input is."""
    indices = f"coalesce({vector}.indices, sequence(0, {width - 1}))"
    return F.expr(
        f"named_struct('size', {vector}.size, 'indices', {indices}, 'values', {vector}.values)"
    )


def dense_to_sparse(vector: str, width: int) -> Column:
    """Convert a dense vector to sparse format, storing every entry including zeros."""
    return F.expr(
        f"named_struct('size', {width}, 'indices', sequence(0, {width - 1}), 'values', {vector})"
    )


def sparse_to_dense(vector: str, width: int) -> Column:
    """Convert a valid sparse vector to dense format. Uses an Arrow UDF as SQL has no scatter."""

    @F.arrow_udf("array<double>")
    def scatter(vectors: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(vectors, width))

    return scatter(vector)


def sum_duplicate_indices(vector: str, width: int) -> Column:
    """Sort a valid sparse vector by index and sum the values at duplicate indices."""

    @F.arrow_udf(SPARSE_TYPE)
    def sum_duplicates(vectors: pa.Array) -> pa.Array:
        rows, indices, values = sparse_entries(vectors)
        keys, inverse = np.unique(rows << 32 | indices, return_inverse=True)
        sums = scatter_add(inverse, values, len(keys))
        return to_sparse(keys >> 32, keys & 0xFFFFFFFF, sums, (len(vectors), width))

    return sum_duplicates(vector)


def remap_indices(vector: str, features: Broadcast) -> Column:
    """Map sparse indices to positions in ``features``, which must be sorted and contain each."""

    @F.arrow_udf(SPARSE_TYPE)
    def remap(vectors: pa.Array) -> pa.Array:
        rows, indices, values = sparse_entries(vectors)
        new_indices = np.searchsorted(features.value, indices)
        return to_sparse(rows, new_indices, values, (len(vectors), len(features.value)))

    return remap(vector)


def dot_sql(left: str, right: str, width: int) -> str:
    """Build SQL for the dot product of two dense vector columns."""
    if width <= MAX_UNROLLED_WIDTH:
        return " + ".join(f"get({left}, {i}) * get({right}, {i})" for i in range(width))
    return f"aggregate(zip_with({left}, {right}, (x, w) -> x * w), 0D, (total, x) -> total + x)"


def weighted_sum_sql(vector: str, weights: Sequence[float]) -> str:
    """Build SQL for the dot product of a dense vector column with constant weights."""
    if len(weights) > MAX_UNROLLED_WIDTH:
        return dot_sql(vector, array_sql(weights), len(weights))
    return " + ".join(
        f"get({vector}, {i}) * {double_sql(w)}" for i, w in enumerate(weights)
    )


def broadcast_weights(weights: np.ndarray) -> Broadcast:
    """Broadcast weights to the executors, raising ``ValueError`` if they exceed the size limit."""
    if len(weights) > MAX_BROADCAST_WIDTH:
        raise ValueError(
            f"{len(weights)} weights are too many to broadcast; use a WeightTable"
        )
    return SparkSession.active().sparkContext.broadcast(weights)


def sparse_dot(vector: Column | str, weights_bc: Broadcast) -> Column:
    """Compute the dot product of valid sparse vectors and broadcast weights; 0 for a null vector.

    Spark's higher-order functions are interpreted, which is slower than a gather on Arrow batches.
    """

    @F.arrow_udf("double")
    def gather(vectors: pa.Array) -> pa.Array:
        rows, indices, values = sparse_entries(vectors)
        return pa.array(
            scatter_add(rows, weights_bc.value[indices] * values, len(vectors))
        )

    return gather(vector)


def gather_weights(indices: str, weights_bc: Broadcast) -> Column:
    """Look up the broadcast weight for each index in an array column."""

    @F.arrow_udf("array<double>")
    def gather(lists: pa.Array) -> pa.Array:
        offsets = np.cumulative_sum(
            lists.value_lengths(), dtype=np.int32, include_initial=True
        )
        return pa.ListArray.from_arrays(
            offsets, weights_bc.value[lists.flatten().to_numpy()]
        )

    return gather(indices)
