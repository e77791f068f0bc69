"""Windowed word counts for streams ordered by ``received_at``.

Watermarks evict the state of closed windows. Their delays are chosen so that, given this ordering,
no counted line falls behind the watermark.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopeworks.functions.clock import timestamp_to_ntz, ntz_to_timestamp
from slopeworks.operators.words import count_words, rank_words_by_count, tokenize
from slopeworks.sources.folders import Folder
from slopeworks.streaming.runtime import UpsertLog, append_to_table, for_each_batch

WINDOWS_PER_ROW = 12


def _assign_windows(
    lines: DataFrame, time_column: str, length: str, slide: str, delay: str
) -> DataFrame:
    """Return one row per ``line`` and matching ``window``, watermarked on event time ``at``."""
    watermarked = lines.select(
        ntz_to_timestamp(time_column).alias("at"), "line"
    ).withWatermark("at", delay)
    return watermarked.withColumn("window", F.window("at", length, slide))


class HourlyWordCounts:
    """Counts words per hour of ``sent_at``, quarantining late lines and invalid timestamps.

    A line is on time if it is received no earlier than it was sent and at most ``max_delay`` later.
    This check uses only the line itself, so results are independent of batch boundaries.
    """

    def __init__(self, folder: Folder, max_delay: str = "1 hour"):
        self._folder = folder
        self._max_delay = max_delay
        schema = "hour_start timestamp_ntz, word string, count bigint"
        self.updates = UpsertLog(folder / "updates", schema, "hour_start", "word")

    def start(self, lines: DataFrame) -> tuple[StreamingQuery, StreamingQuery]:
        """Start the word count query and the quarantine query."""
        classified_lines = lines.selectExpr(
            "*",
            "CASE WHEN sent_at IS NULL THEN 'no_clock'"
            " WHEN sent_at > received_at THEN 'clock_ahead'"
            f" WHEN received_at - sent_at > INTERVAL {self._max_delay} THEN 'late' END AS reason",
        )
        valid_lines = classified_lines.where("reason IS NULL")
        windowed_lines = _assign_windows(
            valid_lines, "sent_at", "1 hour", "1 hour", self._max_delay
        )
        hourly_counts = count_words(windowed_lines, "window").select(
            timestamp_to_ntz("window.start").alias("hour_start"), "word", "count"
        )
        rejected_lines = classified_lines.where("reason IS NOT NULL")
        return (
            for_each_batch(
                hourly_counts, self._folder / "checkpoint", self.updates.append
            ),
            append_to_table(
                rejected_lines,
                self._folder / "set_aside_checkpoint",
                self._folder / "set_aside",
            ),
        )

    def counts(self) -> DataFrame:
        return self.updates.latest()

    def set_aside(self) -> DataFrame:
        """Return the quarantined lines with their rejection ``reason``."""
        return self._folder.spark.read.parquet((self._folder / "set_aside").path)


class TopWords:
    """Tracks the most frequent words over sliding windows of ``received_at``.

    Each state row holds one word's counts for a group of consecutive windows, so an occurrence
    updates roughly one row instead of one per overlapping window.

    Counts never decrease, so a word can enter a window's top N only if it is in the top N of the
    words updated by a batch. Only those candidates are emitted, regardless of vocabulary size.
    """

    def __init__(
        self,
        folder: Folder,
        limit: int = 10,
        length: timedelta = timedelta(hours=6),
        slide: timedelta = timedelta(hours=2),
    ):
        self._checkpoint = folder / "checkpoint"
        self._limit = limit
        self._length, self._slide = (
            duration // timedelta(microseconds=1) for duration in (length, slide)
        )
        schema = "window_start timestamp_ntz, word string, count bigint"
        self._leaders = UpsertLog(folder / "leaders", schema, "window_start", "word")

    def start(self, lines: DataFrame) -> StreamingQuery:
        def write_batch(updated_counts: DataFrame, batch: int) -> None:
            self._leaders.append(self._top(updated_counts).drop("rank"), batch)

        return for_each_batch(self._counts(lines), self._checkpoint, write_batch)

    def _counts(self, lines: DataFrame) -> DataFrame:
        offsets = [self._slide * k for k in range(WINDOWS_PER_ROW)]
        length, slide, delay = (
            f"{micros} microseconds"
            for micros in (
                offsets[-1] + self._length,
                WINDOWS_PER_ROW * self._slide,
                self._slide,
            )
        )
        windowed_lines = _assign_windows(
            lines, "received_at", length, slide, delay
        ).withColumn("age", F.expr("unix_micros(at) - unix_micros(window.start)"))
        count_exprs = (
            f"sum(if(age >= {offset}L AND age < {offset + self._length}L, 1, 0))"
            for offset in offsets
        )
        counts = (
            tokenize(windowed_lines, "window", "age")
            .groupBy("window", "word")
            .agg(F.expr(f"array({', '.join(count_exprs)}) AS counts"))
            .selectExpr("window.start", "word", "posexplode(counts) AS (k, count)")
        )
        window_start = timestamp_to_ntz(
            f"timestamp_micros(unix_micros(start) + k * {self._slide}L)"
        )
        return counts.where("count > 0").select(
            window_start.alias("window_start"), "word", "count"
        )

    def ranking(self) -> DataFrame:
        """Return the top words for every window so far, including open windows."""
        top_words = self._top(self._leaders.latest())
        return top_words.select("window_start", "rank", "word", "count")

    def _top(self, counts: DataFrame) -> DataFrame:
        return rank_words_by_count(counts, "window_start", self._limit)
