"""Streaming jobs that read stored tables and stop once all input has been processed.

Order-independent jobs stream the table's files directly. Order-dependent jobs replay the table,
with one batch per ``period`` of arrival time. A shorter period produces smaller batches.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopeworks.operators.examples import Examples
from slopeworks.plans.inputs import DENSE_WIDTH, explode_terms, load_latest_model
from slopeworks.sources.folders import workspace
from slopeworks.sources.replay import TableReplay, period_index
from slopeworks.sources.tables import read_table, stream_table
from slopeworks.streaming.ad_ingest import AdCsvIngest
from slopeworks.streaming.online_training import LatestModelScorer, OnlineTrainer
from slopeworks.streaming.runtime import drain, running
from slopeworks.streaming.serving import LiveModelScorer, LossMonitor
from slopeworks.streaming.word_sketches import HeavyHitters, SenderTotals
from slopeworks.streaming.word_totals import (
    RunningCounts,
    WordCountTable,
    WordTotals,
    deduplicate_lines,
)
from slopeworks.streaming.word_windows import HourlyWordCounts, TopWords
from slopeworks.training.settings import Settings

ONLINE_SETTINGS = Settings(step_size=0.4)
DAY = timedelta(days=1)


def stream_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest running total emitted for each word."""
    job = WordTotals(workspace(spark, "word-totals"))
    drain(job.start(stream_table(spark, data_dir, "stream_lines")))
    return job.totals()


def stream_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence with that word's running count."""
    job = RunningCounts(workspace(spark, "running-counts"))
    drain(job.start(stream_table(spark, data_dir, "stream_lines")))
    return job.emitted()


def stream_word_count_restart(
    spark: SparkSession, data_dir: str, stop_at: str = "2025-03-07 00:00:00"
) -> DataFrame:
    """Return word counts after stopping the job at ``stop_at`` and again after resuming it."""
    work_dir = workspace(spark, "restarted-word-totals")
    batch_index = F.expr(f"int(received_at >= TIMESTAMP_NTZ '{stop_at}')")
    lines_df = read_table(spark, data_dir, "stream_lines").select("received_at", "line")
    with TableReplay.of(lines_df, batch_index) as replay:
        first_run = WordTotals(work_dir)
        replay.deliver_through(0)
        drain(first_run.start(replay.stream()))
        counts_at_stop_df = first_run.totals().toDF("word", "count_at_stop")

        second_run = WordTotals(work_dir)
        replay.deliver_through(1)
        drain(second_run.start(replay.stream()))
    joined_df = second_run.totals().join(counts_at_stop_df, "word", "left")
    return joined_df.selectExpr(
        "word", "coalesce(count_at_stop, 0) AS count_at_stop", "count"
    )


def stream_word_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after deduplicating resent lines."""
    job = WordTotals(workspace(spark, "word-totals-once"))
    drain(job.start(deduplicate_lines(stream_table(spark, data_dir, "stream_lines"))))
    return job.totals()


def stream_word_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a word count table from the batch text, then upsert counts from the stream."""
    table = WordCountTable(workspace(spark, "word-count-table"))
    table.create(read_table(spark, data_dir, "text_lines"))
    drain(table.start(stream_table(spark, data_dir, "stream_lines")))
    return table.read()


def stream_word_count_hourly(
    spark: SparkSession, data_dir: str, period: timedelta = DAY
) -> DataFrame:
    """Count words per event-time hour, using only lines received within an hour of being sent."""
    job = HourlyWordCounts(workspace(spark, "hourly-word-counts"))
    lines_df = read_table(spark, data_dir, "stream_lines")
    with (
        TableReplay.of(lines_df, period_index("received_at", period)) as replay,
        running(*job.start(replay.stream())) as queries,
    ):
        replay.feed(*queries)
    return job.counts()


def stream_top_words(
    spark: SparkSession, data_dir: str, period: timedelta = DAY
) -> DataFrame:
    """Return the ten most frequent words per six-hour window, sliding every two hours."""
    job = TopWords(workspace(spark, "top-words"))
    lines_df = read_table(spark, data_dir, "stream_lines").select("received_at", "line")
    with (
        TableReplay.of(lines_df, period_index("received_at", period)) as replay,
        running(job.start(replay.stream())) as queries,
    ):
        replay.feed(*queries)
    return job.ranking()


def stream_sender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, word count and approximate distinct word count per sender."""
    job = SenderTotals(workspace(spark, "sender-totals"))
    drain(job.start(stream_table(spark, data_dir, "stream_lines")))
    return job.totals()


def stream_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter words at a 0.1% frequency threshold, using fixed-size state."""
    job = HeavyHitters(workspace(spark, "heavy-words"), one_in=1000)
    drain(job.start(stream_table(spark, data_dir, "stream_lines")))
    return job.frequent()


def stream_ad_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV lines into training, test and quarantine tables, and count them per file."""
    job = AdCsvIngest(workspace(spark, "ad-ingest"), file_id_type="bigint")
    drain(job.start(stream_table(spark, data_dir, "ad_csv_lines")))
    return job.counts_by_file()


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed example with the model that was active at its observation time."""
    job = LiveModelScorer(workspace(spark, "live-scores"))
    load_models = partial(read_table, spark, data_dir, "weight_vectors")
    drain(
        job.start(
            stream_table(spark, data_dir, "dense_examples"), load_models, DENSE_WIDTH
        )
    )
    return job.scores()


def stream_loss_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's hourly loss and bias, updating them as late data arrives."""
    job = LossMonitor(workspace(spark, "loss-monitor"))
    examples = Examples.usable(
        stream_table(spark, data_dir, "dense_examples"), DENSE_WIDTH
    )
    drain(job.start(examples, load_latest_model(spark, data_dir)))
    return job.hours()


def stream_online_fit(
    spark: SparkSession, data_dir: str, period: timedelta = DAY
) -> DataFrame:
    """Return the model after each daily gradient update, with that day's pre-update loss."""
    trainer = OnlineTrainer(workspace(spark, "online-fit"), ONLINE_SETTINGS)
    examples_df = read_table(spark, data_dir, "dense_examples").select(
        "arrived_at", "label", "features"
    )
    with (
        TableReplay.of(examples_df, period_index("arrived_at", period)) as replay,
        running(
            trainer.start(Examples.usable(replay.stream(), DENSE_WIDTH))
        ) as queries,
    ):
        replay.feed(*queries)
    return explode_terms(trainer.history(), "batch_day", "batch_rows", "loss_before")


def stream_train_and_serve(
    spark: SparkSession, data_dir: str, period: timedelta = DAY
) -> DataFrame:
    """Train and publish models in one stream while another scores with the latest model.

    Each batch is scored before it is used for training, just as a request precedes its label. An
    example is therefore scored by a model not yet trained on it, identified by ``model_step``.
    The first batch is not scored because no model exists yet.
    """
    work_dir = workspace(spark, "train-and-serve")
    trainer = OnlineTrainer(work_dir / "trainer", ONLINE_SETTINGS)
    scorer = LatestModelScorer(work_dir / "scorer", trainer)
    examples_df = read_table(spark, data_dir, "dense_examples").drop(
        "source_id", "observed_at"
    )
    with (
        TableReplay.of(examples_df, period_index("arrived_at", period)) as replay,
        running(scorer.start(replay.stream(0))) as (scoring_query,),
        running(trainer.start(Examples.usable(replay.stream(1), DENSE_WIDTH))) as (
            training_query,
        ),
    ):
        replay.relay(scoring_query, training_query)
    return scorer.scores()
