"""Executor-side conversions between Arrow vector columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def sparse_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stored entries as COO arrays of row indices, column indices and values."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    rows = np.repeat(
        np.arange(len(vectors)), indices.value_lengths().fill_null(0).to_numpy()
    )
    return rows, indices.flatten().to_numpy(), values.flatten().to_numpy()


def with_intercept(vectors: pa.StructArray, width: int) -> tuple[np.ndarray, ...]:
    """Return CSR offsets, indices and values, appending a 1 at index ``width`` to every row.

    This treats the intercept as an extra weight and guarantees that no row is empty.
    """
    indices = vectors.field("indices")
    values = vectors.field("values")
    offsets = np.cumulative_sum(
        indices.value_lengths().to_numpy(), include_initial=True
    )
    return (
        offsets + np.arange(len(offsets)),
        np.insert(indices.flatten().to_numpy(), offsets[1:], width),
        np.insert(values.flatten().to_numpy(), offsets[1:], 1.0),
    )


def to_sparse(
    rows: np.ndarray, indices: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> pa.StructArray:
    """Build one sparse vector per matrix row from COO entries, which must be sorted by row."""
    num_rows, width = shape
    offsets = np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32)
    lists = (
        pa.ListArray.from_arrays(offsets, arr)
        for arr in (indices.astype(np.int32), values)
    )
    sizes = np.full(num_rows, width, np.int32)
    return pa.StructArray.from_arrays([sizes, *lists], ["size", "indices", "values"])


def scatter_add(indices: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """Sum values by index into a float64 vector."""
    return np.bincount(indices, values, length).astype(np.float64, copy=False)


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack dense or sparse vectors as matrix rows, summing values at duplicate sparse indices."""
    if pa.types.is_struct(vectors.type):
        rows, indices, values = sparse_entries(vectors)
        flat_values = scatter_add(rows * width + indices, values, len(vectors) * width)
    else:
        flat_values = vectors.flatten().to_numpy()
    return flat_values.reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to dense vectors."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
