"""Read text from files, literals, a watched folder or a socket into a ``line`` column."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopeworks.operators.joins import lookup_join
from slopeworks.sources.folders import checkpointed
from slopeworks.sources.tables import file_stream_reader, create_literal_df

MAX_NAMED_FILES = 1000

_LINE_WITH_ORIGIN = (
    "_metadata.file_path AS file_id",
    "_metadata.file_block_start AS block",
    "value AS line",
)


def literal_lines(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return create_literal_df(spark, ([line] for line in lines), "line string")


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read lines from text files, with their source ``file_id`` (path) and ``block`` offset."""
    return spark.read.text(list(paths)).selectExpr(*_LINE_WITH_ORIGIN)


def stream_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files landing in a folder, like :func:`read_lines`. A file never spans batches."""
    return file_stream_reader(spark).text(folder).selectExpr(*_LINE_WITH_ORIGIN)


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP server. For testing only, since a socket cannot be replayed."""
    if not host or not 0 < port < 65536:
        raise ValueError(f"{host}:{port} is not a host and port")
    return spark.readStream.format("socket").load(host=host, port=port).toDF("line")


def number_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no`` (1-based) and ``line``, preserving existing line numbers.

    Large files are split across tasks, so an initial scan counts the lines in each block.
    """
    return (
        lines
        if "line_no" in lines.columns
        else _close_line_number_gaps(number_lines_with_gaps(lines), lines)
    )


def number_lines_with_gaps(lines: DataFrame) -> DataFrame:
    """Like :func:`number_lines`, but in a single scan, leaving gaps between a file's blocks.

    Each block is numbered from its byte offset, so order is preserved and only the first line of
    a file is numbered 1.
    """
    if "line_no" in lines.columns:
        return lines

    def add_line_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_block, lines_seen = None, 0
        for batch in filter(len, batches):
            files = batch["file_id"]
            blocks = batch["block"].to_numpy()
            is_start = pc.not_equal(files[1:], files[:-1]).to_numpy(False) | (
                np.diff(blocks) != 0
            )
            indices = np.arange(len(batch))
            offset = -lines_seen if (files[0], blocks[0]) == last_block else 0
            starts = np.maximum.accumulate(
                np.r_[offset, np.where(is_start, indices[1:], offset)]
            )
            block_line_numbers = indices + 1 - starts
            last_block = (files[-1], blocks[-1])
            lines_seen = block_line_numbers[-1]
            yield batch.append_column("line_no", pa.array(blocks + block_line_numbers))

    return lines.mapInArrow(add_line_numbers, f"{lines.schema.toDDL()}, line_no bigint")


def resolve_line_numbers(subset_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Resolve exact line numbers for a subset of ``lines`` that was numbered with gaps.

    Only files where the subset has lines past the first block are rescanned, unless there are
    more than ``MAX_NAMED_FILES`` of them.
    """
    if "line_no" in lines.columns:
        return subset_df
    subset_df = checkpointed(subset_df)
    files = (
        subset_df.where("block > 0")
        .select("file_id")
        .distinct()
        .take(MAX_NAMED_FILES + 1)
    )
    if len(files) <= MAX_NAMED_FILES:
        lines = lines.where(F.col("file_id").isin([row.file_id for row in files]))
    return _close_line_number_gaps(subset_df, lines)


def _close_line_number_gaps(gapped_df: DataFrame, lines: DataFrame) -> DataFrame:
    join_key = F.concat_ws("@", "file_id", "block").alias("place")
    running_count = F.sum("count").over(Window.partitionBy("file_id").orderBy("block"))
    gap = (F.col("block") - running_count + F.col("count")).alias("gap")
    gaps_df = checkpointed(
        lines.groupBy("file_id", "block").count().select(join_key, gap)
    )
    gap_sql = "coalesce(gap, raise_error('two scans cut ' || file_id || ' into other blocks'))"
    joined_df = lookup_join(
        gapped_df.select("*", join_key), gaps_df, "place", spread_by="line_no"
    )
    line_no = F.expr(f"if(block = 0, line_no, line_no - {gap_sql}) AS line_no")
    other_cols = [
        name
        for name in gapped_df.columns
        if name not in ("file_id", "block", "line_no")
    ]
    return joined_df.select("file_id", line_no, *other_cols)
