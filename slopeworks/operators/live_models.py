"""Score each row with the model that was live at its timestamp, using a bucketed as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.clock import epoch_micros
from slopeworks.functions.vectors import dot_sql, is_valid_vector
from slopeworks.operators import joins
from slopeworks.session import get_shuffle_partitions
from slopeworks.sources.models import filter_valid_models

TIME_BUCKETS = 64


def score_with_live_model(
    df: DataFrame, models_df: DataFrame, width: int, timestamp_col: str, salt_col: str
) -> DataFrame:
    """Add ``model_id`` and ``score`` to a batch or streaming DataFrame with dense ``features``.

    Each row uses the valid model with the latest ``valid_from`` at or before ``timestamp_col``,
    with ties going to the highest id. Both columns are null for rows that predate the first model,
    and the score is null for invalid features.

    Every time bucket starts at some model's ``valid_from``, so a row and its model always share a
    bucket. The join on the bucket is a broadcast join if the models' estimated size is small
    enough, and is otherwise salted by ``salt_col``.
    """
    valid_models_df = filter_valid_models(models_df, width).withColumn(
        "since", epoch_micros("valid_from")
    )
    samples = (
        valid_models_df.groupBy(F.expr(f"pmod(hash(since), {TIME_BUCKETS})"))
        .agg(
            F.expr("count(*) AS models"),
            F.expr("min(since) AS earliest"),
            F.expr("min_by(since, xxhash64(since)) AS drawn"),
        )
        .collect()
    )
    boundaries = sorted(
        {min((s.earliest for s in samples), default=0), *(s.drawn for s in samples)}
    )
    intervals_df = valid_models_df.withColumn(
        "span_bucket", F.expr(_bucket_sql("since", boundaries))
    ).selectExpr(
        "span_bucket",
        "since",
        "lead(since) OVER (PARTITION BY span_bucket ORDER BY since, model_id) AS until",
        "model_id",
        "weights",
        "intercept",
    )
    bucketed_df = df.withColumn("at", epoch_micros(timestamp_col)).withColumn(
        "bucket", F.expr(_bucket_sql("at", boundaries))
    )
    join_condition = (
        "bucket = span_bucket AND since <= at AND (until IS NULL OR at < until)"
    )
    if sum(s.models for s in samples) * 8 * (width + 8) <= joins.BROADCAST_BYTES:
        intervals_df = F.broadcast(intervals_df)
    else:
        num_salts = get_shuffle_partitions(df.sparkSession)
        intervals_df = intervals_df.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS salt"
        )
        join_condition += f" AND salt = pmod(hash({salt_col}), {num_salts})"
    score = F.expr(f"{dot_sql('features', 'weights', width)} + intercept")
    return bucketed_df.join(intervals_df, F.expr(join_condition), "left").select(
        *df.columns,
        "model_id",
        F.when(is_valid_vector("features", width), score).alias("score"),
    )


def _bucket_sql(time_col: str, boundaries: Sequence[int]) -> str:
    """Build a SQL binary search for the last boundary <= ``time_col``, defaulting to the first."""
    if len(boundaries) == 1:
        return f"{boundaries[0]}L"
    mid = len(boundaries) // 2
    left_sql = _bucket_sql(time_col, boundaries[:mid])
    right_sql = _bucket_sql(time_col, boundaries[mid:])
    return f"if({time_col} < {boundaries[mid]}L, {left_sql}, {right_sql})"
