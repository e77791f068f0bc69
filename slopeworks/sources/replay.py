"""Backfills: replay an archived table through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from slopeworks.functions.clock import epoch_micros
from slopeworks.session import preferring
from slopeworks.sources.folders import Folder, temp_folder

# Small row groups let the stream split a batch evenly across tasks.
_COPY_SETTINGS = {"parquet.block.size": str(8 << 20)}


def period_index(timestamp_column: str, period: timedelta) -> Column:
    """Return the index of the period containing each timestamp, counted from the Unix epoch."""
    micros = epoch_micros(timestamp_column)
    period_micros = period // timedelta(microseconds=1)
    return F.call_function(
        "div", micros - F.pmod(micros, period_micros), F.lit(period_micros)
    )


class TableReplay:
    """Replays a table's rows, unchanged, to file streams in numbered batches.

    A table's files are unordered, so streaming them directly would make a watermark drop rows.
    Instead, rows are partitioned into batches in one pass without a shuffle, and each batch is
    delivered atomically.
    """

    def __init__(
        self, schema: StructType, pending: dict[int, Folder], input_root: Folder
    ):
        self._schema = schema
        self._waiting = pending
        self._inboxes = input_root

    @classmethod
    @contextmanager
    def of(cls, df: DataFrame, batch_column: Column) -> Iterator[TableReplay]:
        """Stage the batches in a temporary folder that is deleted on exit."""
        with temp_folder(df.sparkSession) as temp_dir:
            batched_df = df.withColumn("delivery", batch_column)
            with preferring(df.sparkSession, _COPY_SETTINGS):
                partitions = (temp_dir / "waiting").write_parts(
                    batched_df, by="delivery"
                )
            pending = {
                int(batch_id): batch_dir for batch_id, batch_dir in partitions.items()
            }
            yield cls(df.schema, pending, temp_dir / "inboxes")

    def stream(self, input_index: int = 0) -> DataFrame:
        """Stream rows from an input folder. Only :meth:`relay` uses more than the first folder."""
        folder = (self._inboxes / str(input_index)).create()
        reader = folder.spark.readStream.schema(self._schema)
        return reader.parquet(folder.path, recursiveFileLookup=True)

    def deliver_through(self, last_batch_id: int) -> None:
        """Deliver all pending batches up to and including ``last_batch_id``."""
        for batch_id in sorted(self._waiting):
            if batch_id <= last_batch_id:
                self._waiting.pop(batch_id).move_to(self._inboxes / f"0/{batch_id}")

    def feed(self, *queries: StreamingQuery) -> None:
        """Deliver the pending batches in order, waiting for all queries to process each one."""
        for batch_id in sorted(self._waiting):
            self.deliver_through(batch_id)
            for query in queries:
                query.processAllAvailable()

    def relay(self, *queries: StreamingQuery) -> None:
        """Deliver each pending batch to the queries sequentially; query n reads input folder n."""
        for batch_id in sorted(self._waiting):
            batch_dir = self._waiting.pop(batch_id)
            for input_index, query in enumerate(queries):
                batch_dir = batch_dir.move_to(
                    self._inboxes / f"{input_index}/{batch_id}"
                )
                query.processAllAvailable()
