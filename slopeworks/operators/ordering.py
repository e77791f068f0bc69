"""Global ranks and running totals that avoid shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopeworks.session import get_shuffle_partitions
from slopeworks.sources.folders import checkpointed


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **value_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add the exclusive prefix sum of each named integer expression, ordered by ``order_by``.

    For example, ``position="1"`` numbers the rows from 0. Also returns each grand total. The sort
    key should be unique, as it is after a ``groupBy`` on the same columns.

    Rows are range-partitioned, and each partition's running total is offset by the totals of the
    preceding partitions. Range boundaries are sampled, so the partitioned data is checkpointed:
    a retried task must see the same partitions that were summed.
    """
    partitioned_df = checkpointed(
        df.repartitionByRange(*order_by).withColumn("range_id", F.spark_partition_id())
    )
    sum_exprs = [F.expr(f"sum({expr})") for expr in value_exprs.values()]
    range_totals = partitioned_df.groupBy("range_id").agg(*sum_exprs).collect()
    num_ranges = max((row.range_id for row in range_totals), default=0) + 1
    offsets = np.zeros((num_ranges + 1, len(value_exprs)), dtype=np.int64)
    for range_id, *totals in range_totals:
        offsets[range_id + 1] = totals
    offsets = offsets.cumsum(axis=0)

    running_window = (
        Window.partitionBy("range_id")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum_cols = {}
    for (name, expr), range_offsets in zip(value_exprs.items(), offsets.T):
        offset = F.expr(
            f"array({', '.join(f'{n}L' for n in range_offsets)})[range_id] - ({expr})"
        )
        prefix_sum_cols[name] = offset + F.expr(f"sum({expr})").over(running_window)
    repartitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "range_id"
    )
    return repartitioned_df.withColumns(prefix_sum_cols).drop("range_id"), dict(
        zip(value_exprs, offsets[-1].tolist())
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so large groups are not fully shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).where(f"rank <= {limit}")
