"""Cumulative word counts over a stream's ``line`` column, with no state expiry."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopeworks.operators.words import count_words, tokenize
from slopeworks.session import get_shuffle_partitions
from slopeworks.sources.folders import Folder
from slopeworks.sources.keyed_table import KeyedTable
from slopeworks.streaming.runtime import (
    BatchLog,
    UpsertLog,
    for_each_batch,
    partitioned_like_state,
)

COUNTS_SCHEMA = "word string, count bigint"

OCCURRENCES_PER_SLICE = 50_000


class WordTotals:
    """Maintains per-word totals in the state store and emits those updated by each batch."""

    def __init__(self, folder: Folder):
        self._checkpoint = folder / "checkpoint"
        self.updates = UpsertLog(folder / "updates", COUNTS_SCHEMA, "word")

    def start(self, lines: DataFrame, echo: bool = False) -> StreamingQuery:
        """Start the streaming query. If ``echo`` is set, also print the updated totals."""

        def write_batch(updated_counts: DataFrame, batch: int) -> None:
            self.updates.append(updated_counts, batch)
            if echo:
                self.updates.print(batch)

        with partitioned_like_state(self._checkpoint):
            return for_each_batch(count_words(lines), self._checkpoint, write_batch)

    def totals(self) -> DataFrame:
        return self.updates.latest()


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``line_id`` and text, no matter how late a duplicate arrives.

    The state stores an ID and a digest per line rather than the text. Each Arrow batch is
    deduplicated before the shuffle, so a repeatedly resent line cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    non_empty_lines = lines.where("line != ''").select("line_id", "line")
    digest = F.expr("unhex(sha2(line, 256))")
    # Repartition by the state key, but add the digest column only after the shuffle. Its 32 bytes
    # are incompressible and would double the shuffle size for short lines.
    partitioned = non_empty_lines.mapInArrow(
        deduplicate_batches, non_empty_lines.schema
    ).repartition("line_id", digest)
    return (
        partitioned.withColumn("digest", digest)
        .dropDuplicates(["line_id", "digest"])
        .drop("digest")
    )


def _sum_by_word(rows: DataFrame) -> DataFrame:
    count_columns = [name for name in rows.columns if name != "word"]
    return rows.groupBy("word").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in count_columns)
    )


class RunningCounts:
    """Emits a running count (1, 2, 3, ...) for every occurrence of a word.

    Occurrences of a word are interchangeable, so only its totals before and after a batch are
    needed. That range is split into slices and repartitioned before it is expanded, which avoids
    skew on frequent words. Totals are kept in the state store, where each batch accesses only the
    words it contains.
    """

    def __init__(self, folder: Folder):
        self._checkpoint = folder / "checkpoint"
        self.updates = BatchLog(folder / "updates", "word string, running_count bigint")

    def start(self, lines: DataFrame, echo: bool = False) -> StreamingQuery:
        """Start the streaming query. If ``echo`` is set, also print the running counts."""

        def write_batch(rows: DataFrame, batch: int) -> None:
            self._add_batch(rows, batch)
            if echo:
                self.updates.print(batch)

        # The state store provides each word's new total; the batch's tokens provide the delta.
        totals = count_words(lines).selectExpr("word", "count", "0L AS added")
        deltas = tokenize(lines).selectExpr("word", "0L AS count", "1L AS added")
        return for_each_batch(totals.union(deltas), self._checkpoint, write_batch)

    def _add_batch(self, rows: DataFrame, batch: int) -> None:
        slices = (
            _sum_by_word(rows)
            .selectExpr(
                "word",
                "count",
                f"explode(sequence(count - added + 1, count, {OCCURRENCES_PER_SLICE})) AS first",
            )
            .repartition(get_shuffle_partitions(rows.sparkSession), "word", "first")
        )
        sequence_expr = (
            f"sequence(first, least(first + {OCCURRENCES_PER_SLICE - 1}, count))"
        )
        occurrences = slices.selectExpr(
            "word", f"explode({sequence_expr}) AS running_count"
        )
        self.updates.append(occurrences, batch)

    def emitted(self) -> DataFrame:
        return self.updates.read().drop("batch")


class WordCountTable:
    """A persistent word count table, backfilled from an archive and updated from a stream."""

    def __init__(self, folder: Folder):
        self._checkpoint = folder / "checkpoint"
        schema = "word string, start_count bigint, count bigint"
        self._table = KeyedTable(folder / "table", schema, _sum_by_word)

    def create(self, archive: DataFrame) -> None:
        """Initialize the table with the archive's word counts, unless it already exists."""
        self._table.create(
            count_words(archive).selectExpr("word", "count AS start_count", "count")
        )

    def start(self, lines: DataFrame) -> StreamingQuery:
        return for_each_batch(lines.select("line"), self._checkpoint, self.add_batch)

    def add_batch(self, lines: DataFrame, batch: int) -> None:
        deltas = count_words(lines).selectExpr("word", "0L AS start_count", "count")
        self._table.merge(str(batch), deltas)

    def read(self) -> DataFrame:
        return self._table.read()
