"""Streaming query lifecycle helpers and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slopeworks.session import is_local, preferring
from slopeworks.sources.console import print_rows
from slopeworks.sources.folders import Folder

STREAM_DEFAULTS = {
    # State grows with the vocabulary, so keep it off-heap and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Sketches start small, so far more than the default 128 fit before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "262144",
    # All results are emitted as updates, so none depends on a no-data micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

BATCHES_PER_SNAPSHOT = 256


def _start(writer: DataStreamWriter, checkpoint: Folder) -> StreamingQuery:
    """Start a query with the streaming defaults. The query copies the session config on start."""
    spark = checkpoint.spark
    settings = dict(STREAM_DEFAULTS)
    if is_local(spark):
        # AQE cannot coalesce state partitions, and the default 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with preferring(spark, settings):
        return writer.start(checkpointLocation=checkpoint.path)


@contextmanager
def partitioned_like_state(checkpoint: Folder) -> Iterator[None]:
    """Temporarily match the shuffle partition count to the state store of a resumed query.

    State keeps its initial partition count, so repartitioning to any other adds a second shuffle.
    """
    spark = checkpoint.spark
    key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(key, None)
    if (checkpoint / "commits").names():
        if (
            state_metadata := spark.read.format("state-metadata")
            .load(checkpoint.path)
            .first()
        ):
            spark.conf.set(key, state_metadata.numPartitions)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def for_each_batch(
    stream: DataFrame, checkpoint: Folder, handler: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Call ``handler`` on each batch of new or updated rows. A restart may replay a batch."""
    return _start(
        stream.writeStream.outputMode("update").foreachBatch(handler), checkpoint
    )


def append_to_table(
    stream: DataFrame, checkpoint: Folder, table: Folder
) -> StreamingQuery:
    """Append every row to a Parquet table exactly once, using Spark's file sink."""
    return _start(
        stream.writeStream.format("parquet").option("path", table.path), checkpoint
    )


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[Sequence[StreamingQuery]]:
    """Stop the queries on exit, even if the block raises."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def drain(*queries: StreamingQuery) -> None:
    """Process all available input, then stop the queries."""
    with running(*queries):
        for query in queries:
            query.processAllAvailable()


class BatchLog:
    """Stores a stream's output as a Parquet table partitioned by ``batch``."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless it was already written before a restart."""
        if self.part(batch_id).exists():
            # A stateful query commits its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            with self.part(batch_id).publishing() as staging:
                staging.write(df)

    def print(self, batch_id: int) -> None:
        print_rows(self.part(batch_id).read(self.schema), header=False)

    def part(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def read(self) -> DataFrame:
        """Read all batches written so far. Later batches do not affect the returned DataFrame."""
        return self.folder.create().read(f"{self.schema}, batch bigint")


class UpsertLog(BatchLog):
    """A batch log in which later rows replace earlier rows with the same key.

    The latest rows are periodically compacted into a snapshot so that reads do not slow down as
    the log grows.
    """

    def __init__(self, folder: Folder, schema: str, *keys: str):
        super().__init__(folder, schema)
        self._keys = keys
        self._snapshots = folder / "_snapshots"

    def append(self, df: DataFrame, batch_id: int) -> None:
        super().append(df, batch_id)
        snapshot = self._snapshots / f"{batch_id:012d}"
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0 and not snapshot.exists():
            snapshot.publish(self.latest())

    def latest(self) -> DataFrame:
        """Return the latest row for each key."""
        updates = self.read()
        for name in self._snapshots.names()[-1:]:
            snapshot = (
                (self._snapshots / name)
                .read(self.schema)
                .withColumn("batch", F.lit(-1))
            )
            updates = updates.where(f"batch > {int(name)}").union(snapshot)
        value_cols = [
            name for name in updates.columns if name not in (*self._keys, "batch")
        ]
        latest_values = (
            F.expr(f"max_by({name}, batch) AS {name}") for name in value_cols
        )
        return updates.groupBy(*self._keys).agg(*latest_values)
