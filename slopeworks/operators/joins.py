"""Lookup joins on skewed keys, such as words or feature indices, for tables that grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.session import get_shuffle_partitions

BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 1000
HOT_KEY_SAMPLE_FRACTION = 0.01


def lookup_join(
    facts: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with unique keys, broadcasting it if small and salting otherwise."""
    if fits_broadcast(table):
        return facts.join(F.broadcast(table), key, "left")
    return salted_lookup(facts, table, key, spread_by, find_hot_keys(facts, key))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the JSON size plus per-row hash table overhead is within ``BROADCAST_BYTES``."""
    (estimated_bytes,) = table.selectExpr(
        "sum(octet_length(to_json(struct(*))) + 16)"
    ).first()
    return (estimated_bytes or 0) <= BROADCAST_BYTES


def find_hot_keys(facts: DataFrame, key: str) -> list[int]:
    """Return hashes of the most frequent keys in a sample. They affect partitioning, not results."""
    sample_df = facts.sample(fraction=HOT_KEY_SAMPLE_FRACTION, seed=0).selectExpr(
        f"xxhash64({key}) AS hashed"
    )
    top_keys = (
        sample_df.groupBy("hashed").count().orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    )
    return [row.hashed for row in top_keys]


def salted_lookup(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    hot_key_hashes: Sequence[int],
) -> DataFrame:
    """Left-join, salting hot keys across all partitions and replicating their lookup rows."""
    return join_salted(
        with_salt(facts, key, spread_by, hot_key_hashes), table, key, hot_key_hashes
    )


def with_salt(
    facts: DataFrame, key: str, spread_by: str, hot_key_hashes: Sequence[int]
) -> DataFrame:
    """Add a ``salt`` column, derived from ``spread_by`` for hot keys and 0 otherwise."""
    salt = f"pmod(hash({spread_by}), {get_shuffle_partitions(facts.sparkSession)})"
    return facts.withColumn(
        "salt", F.expr(f"if({_is_hot_key(key, hot_key_hashes)}, {salt}, 0)")
    )


def join_salted(
    salted_df: DataFrame, table: DataFrame, key: str, hot_key_hashes: Sequence[int]
) -> DataFrame:
    """Run the join step of :func:`salted_lookup`, for pre-salted facts that are joined repeatedly."""
    max_salt = get_shuffle_partitions(salted_df.sparkSession) - 1
    salts = F.expr(
        f"explode(sequence(0, if({_is_hot_key(key, hot_key_hashes)}, {max_salt}, 0)))"
    )
    return salted_df.join(table.withColumn("salt", salts), [key, "salt"], "left").drop(
        "salt"
    )


def _is_hot_key(key: str, hot_key_hashes: Sequence[int]) -> str:
    return (
        f"xxhash64({key}) IN ({', '.join(f'{h}L' for h in hot_key_hashes)})"
        if hot_key_hashes
        else "false"
    )
