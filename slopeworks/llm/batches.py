"""Helpers for mapping, chunking and regrouping Arrow batches and accessing their byte buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopeworks.llm.arrays import change_mask, lengths_to_offsets, slice_by_size

# Working arrays use roughly 20 times as much memory as the input text.
CHUNK_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the columns it yields to ``schema``."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_and_cast(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                _to_arrow_arrays(columns, arrow_schema), schema=arrow_schema
            )

    return df.mapInArrow(apply_and_cast, output_schema)


def add_text_columns(
    df: DataFrame, column: str, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns ``func`` derives from a text column, overwriting any with the same name."""
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    df = df.withColumn(column, df[column].cast("string"))
    keep_idx = [
        i for i, name in enumerate(df.columns) if name.lower() not in added_schema.names
    ]
    output_schema = StructType([df.schema[i] for i in keep_idx] + added_schema.fields)

    def append_columns(batches: Batches) -> Batches:
        for chunk in chunks(batches, column):
            new_cols = _to_arrow_arrays(func(chunk[column].fill_null("")), arrow_schema)
            yield pa.record_batch(
                chunk.select(keep_idx).columns + new_cols, names=output_schema.names
            )

    return df.mapInArrow(append_columns, output_schema)


def _to_arrow_arrays(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    return [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]


def chunks(batches: Batches, column: str = "text", limit: int = CHUNK_BYTES) -> Batches:
    """Split batches to at most ``limit`` bytes of ``column``. Oversized rows are yielded singly."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer keys so that no group spans multiple batches.

    Yields each batch with its group sizes. The caller must ensure that group sizes are bounded.
    """
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = np.flatnonzero(
            change_mask(*(pending[key].to_numpy() for key in keys))
        )
        if len(group_starts) > 1:
            yield pending[: group_starts[-1]], np.diff(group_starts)
            pending = pending[group_starts[-1] :]
    if pending is not None:
        yield pending, np.array([len(pending)])


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array from consecutive segments of ``data``, with lengths in elements."""
    buffers = [
        lengths_to_offsets(lengths) * data.itemsize,
        np.ascontiguousarray(data).reshape(-1),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int]
) -> pa.ListArray:
    """Build a list array from consecutive segments of ``values`` with the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.asarray(lengths)).astype(np.int32), values
    )
