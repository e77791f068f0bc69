"""SparkSession helpers, with scoped configuration and caching. The library works in any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site costs about a dozen Py4J calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # ICU case mappings take seconds to load in each JVM and produce the same tokens as Java's.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. ``spark-submit`` or ``settings`` sets the master."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply config defaults for keys that are not already set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(
    df: DataFrame, enabled: bool = True, merge: bool = True
) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Partitions lost with an executor are recomputed.

    Small partitions are coalesced. Pass ``merge=False`` to preserve the partitioning for a join.
    """
    if not enabled or df.storageLevel.useMemory:
        yield df
        return
    # Without coalescing, a small shuffle is cached as hundreds of partitions, slowing every pass.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": str(merge).lower()
    }
    with preferring(df.sparkSession, coalesce_conf):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
