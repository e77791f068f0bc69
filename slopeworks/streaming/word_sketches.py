"""Streaming word sketches whose size is independent of the vocabulary size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopeworks.functions.text import words
from slopeworks.operators.words import tokenize
from slopeworks.session import cached
from slopeworks.sources.folders import Folder, CheckpointStore
from slopeworks.sources.tables import create_literal_df
from slopeworks.streaming.runtime import UpsertLog, for_each_batch

SENDER_SKETCH_BITS = 13
"""A sender's HyperLogLog sketch takes at most 8 KiB and has a standard error of 1.15%."""


class SenderTotals:
    """Tracks exact line and word counts and approximate distinct words per ``sender_id``."""

    def __init__(self, folder: Folder):
        self._checkpoint = folder / "checkpoint"
        schema = "sender_id bigint, line_count bigint, word_total bigint, distinct_words bigint"
        self.updates = UpsertLog(folder / "updates", schema, "sender_id")

    def start(self, lines: DataFrame) -> StreamingQuery:
        tokens = lines.select(
            "sender_id", F.posexplode_outer(words()).alias("position", "word")
        )
        sketch = f"hll_sketch_agg(binary(word), {SENDER_SKETCH_BITS})"
        totals = tokens.groupBy("sender_id").agg(
            F.expr("count_if(position IS NULL OR position = 0) AS line_count"),
            F.expr("count(word) AS word_total"),
            F.expr(f"hll_sketch_estimate({sketch}) AS distinct_words"),
        )
        return for_each_batch(totals, self._checkpoint, self.updates.append)

    def totals(self) -> DataFrame:
        return self.updates.latest()


class HeavyHitters:
    """Finds words with a relative frequency of at least ``1 / one_in`` in an unbounded stream.

    The state is a Misra-Gries summary of at most ``4 * one_in`` counters (Agarwal et al.,
    "Mergeable Summaries"). Each batch is counted exactly on the cluster and merged into it. The
    largest evicted count is then subtracted from every counter. The cumulative decrement stays
    below a quarter of the reporting threshold and bounds the undercount of any word.
    """

    def __init__(self, folder: Folder, one_in: int = 1000):
        self._checkpoint = folder / "checkpoint"
        self._summaries = CheckpointStore(folder / "summaries", history=False)
        self._one_in = one_in
        self.capacity = 4 * one_in

    def start(self, lines: DataFrame) -> StreamingQuery:
        return for_each_batch(lines.select("line"), self._checkpoint, self.add_batch)

    def summary(self) -> dict:
        """Return the summary state as of the latest batch."""
        return self._summaries.last() or {
            "batch": -1,
            "total": 0,
            "deducted": 0,
            "counters": {},
        }

    def add_batch(self, lines: DataFrame, batch: int) -> None:
        previous_state = self.summary()
        if previous_state["batch"] >= batch:
            return
        counters = create_literal_df(
            lines.sparkSession,
            previous_state["counters"].items(),
            "word string, n bigint",
        )
        occurrences = tokenize(lines).selectExpr("word", "1L AS n").union(counters)
        with cached(
            occurrences.groupBy("word").agg(F.expr("sum(n) AS n"))
        ) as merged_counts:
            (total,) = merged_counts.selectExpr("coalesce(sum(n), 0)").first()
            top_counts = merged_counts.orderBy(F.desc("n")).take(self.capacity + 1)
        decrement = top_counts[-1].n if len(top_counts) > self.capacity else 0
        new_state = {
            "batch": batch,
            "total": previous_state["total"]
            + total
            - sum(previous_state["counters"].values()),
            "deducted": previous_state["deducted"] + decrement,
            "counters": {
                word: n - decrement for word, n in top_counts if n > decrement
            },
        }
        self._summaries.append(batch, state=new_state)

    def frequent(self) -> DataFrame:
        """Return every word that may meet the threshold, with an upper bound on its count."""
        summary = self.summary()
        upper_bounds = (
            (word, n + summary["deducted"]) for word, n in summary["counters"].items()
        )
        total = summary["total"]
        return create_literal_df(
            self._checkpoint.spark,
            (
                (word, bound, total)
                for word, bound in upper_bounds
                if bound * self._one_in >= total
            ),
            "word string, estimated_count bigint, word_total bigint",
        )
