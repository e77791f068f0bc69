"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from slopeworks import Examples, LinearModel, Settings
from slopeworks.sources.models import MODEL_SCHEMA, ModelStore
from slopeworks.sources.tables import SCHEMAS, create_literal_df
from slopeworks.sources.text import (
    literal_lines,
    stream_folder_lines,
    stream_socket_lines,
)
from slopeworks.streaming import word_totals
from slopeworks.streaming.ad_ingest import AdCsvIngest
from slopeworks.streaming.online_training import LatestModelScorer, OnlineTrainer
from slopeworks.streaming.runtime import STREAM_DEFAULTS, drain, running
from slopeworks.streaming.serving import LiveModelScorer, LossMonitor
from slopeworks.streaming.word_sketches import HeavyHitters, SenderTotals
from slopeworks.streaming.word_totals import RunningCounts, WordCountTable, WordTotals
from slopeworks.streaming.word_windows import HourlyWordCounts, TopWords
from tests.support import (
    assert_model,
    make_regression_data,
    collect_sorted_rows,
    count_words,
    write_rows,
)

NOON = datetime(2025, 3, 3, 12)
HOUR = timedelta(hours=1)


class FileStreamSource:
    """A streaming source backed by a directory that tests append Parquet files to."""

    def __init__(self, spark, path, table):
        self.spark = spark
        self.path = path
        self.schema = SCHEMAS[table]
        path.mkdir()

    def add(self, *rows):
        write_rows(
            self.path / f"{len(list(self.path.iterdir()))}.parquet", rows, self.schema
        )

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(str(self.path))


@pytest.fixture
def lines(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "lines", "stream_lines")


@pytest.fixture
def examples(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "examples", "dense_examples")


def line(text, line_id=0, sender=0, sent_at=NOON, received_at=NOON):
    return (line_id, sender, sent_at, received_at, text)


def delete_last_commit(folder):
    """Delete the last checkpoint commit to simulate a crash between batch output and commit."""
    commits_dir = Path(folder.path, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


def test_word_totals_emit_changes_and_resume_without_rereading(folder, lines):
    lines.add(line("a b a"))
    with running(WordTotals(folder).start(lines.stream())) as (query,):
        query.processAllAvailable()
        lines.add(line("--B, c!"), line(""), line(None), line("a"))
        query.processAllAvailable()
    delete_last_commit(folder)
    (lines.path / "0.parquet").write_bytes(b"made unreadable by the test")
    lines.add(line("c a"))
    for _ in range(2):
        drain(WordTotals(folder).start(lines.stream()))
    assert collect_sorted_rows(
        WordTotals(folder).updates.read().select("batch", "word", "count")
    ) == [
        *[(0, "a", 2), (0, "b", 1)],
        *[(1, "a", 3), (1, "b", 2), (1, "c", 1)],
        *[(2, "a", 4), (2, "c", 2)],
    ]
    assert collect_sorted_rows(WordTotals(folder).totals()) == [
        ("a", 4),
        ("b", 2),
        ("c", 2),
    ]
    assert all(folder.spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)


def test_totals_are_read_from_snapshot_and_later_batches(folder, lines, monkeypatch):
    monkeypatch.setattr("slopeworks.streaming.runtime.BATCHES_PER_SNAPSHOT", 2)
    job = WordTotals(folder)
    with running(job.start(lines.stream())) as (query,):
        for text in ("a b", "a", "c", "a", "b"):
            lines.add(line(text))
            query.processAllAvailable()
    assert job.updates.read().count() == 6
    for path in Path(job.updates.folder.path).glob("batch=[0-3]/*.parquet"):
        path.write_bytes(b"made unreadable by the test")
    assert collect_sorted_rows(job.totals()) == [("a", 3), ("b", 2), ("c", 1)]


def test_running_counts_emit_one_row_per_occurrence(folder, lines, monkeypatch):
    monkeypatch.setattr(word_totals, "OCCURRENCES_PER_SLICE", 3)
    texts = ["a b a", "--", "a " * 7 + "c", "b", "c a"]
    with running(RunningCounts(folder).start(lines.stream())) as (query,):
        for text in texts[:-1]:
            lines.add(line(text))
            query.processAllAvailable()
    delete_last_commit(folder)
    lines.add(line(texts[-1]))
    drain(RunningCounts(folder).start(lines.stream()))
    counts = sorted(count_words(texts).items())
    expected = [(word, k) for word, n in counts for k in range(1, n + 1)]
    assert collect_sorted_rows(RunningCounts(folder).emitted()) == expected


def test_running_counts_recover_from_sink_failure_after_state_update(
    folder, lines, monkeypatch
):
    def failing_append(df, batch_id):
        df.count()
        raise ConnectionError("made-up failure")

    job = RunningCounts(folder)
    lines.add(line("a a"))
    monkeypatch.setattr(job.updates, "append", failing_append)
    with pytest.raises(Exception, match="made-up failure"):
        drain(job.start(lines.stream()))
    drain(RunningCounts(folder).start(lines.stream()))
    assert collect_sorted_rows(job.emitted()) == [("a", 1), ("a", 2)]


def test_running_counts_update_state_only_for_words_in_batch(folder, lines):
    job = RunningCounts(folder)
    with running(job.start(lines.stream())) as (query,):
        for text in (" ".join(f"w{n}" for n in range(5000)), "w7 w7"):
            lines.add(line(text))
            query.processAllAvailable()
        updated = [
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        ]
    assert [count for count in updated if count] == [5000, 1]
    assert collect_sorted_rows(job.updates.read().where("batch = 1")) == [
        ("w7", 2, 1),
        ("w7", 3, 1),
    ]


def test_late_arriving_month_old_file_is_counted_and_ingested_once(
    spark, folder, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    word_job = WordTotals(folder / "words")
    ingest_job = AdCsvIngest(folder / "ingest")
    for name, age_days in (("new.csv", 0), ("old.csv", 30), ("newer.csv", 0)):
        (landing / name).write_text("header\n1,2,3,4,5\n")
        os.utime(landing / name, (time.time() - age_days * 86400,) * 2)
        drain(
            word_job.start(stream_folder_lines(spark, str(landing))),
            ingest_job.watch(str(landing)),
        )
    assert (
        dict(collect_sorted_rows(word_job.totals()))["header"]
        == ingest_job.train.read().count()
        == 3
    )


def test_redelivered_lines_are_deduplicated_across_restarts(folder, lines):
    lines.add(line("a b", 1), line("a b", 1), line("a b", 2))
    drain(WordTotals(folder).start(word_totals.deduplicate_lines(lines.stream())))
    delete_last_commit(folder)
    lines.add(
        line("a b", 1, received_at=NOON + 9000 * HOUR), line("A", 1), line(None, 3)
    )
    drain(WordTotals(folder).start(word_totals.deduplicate_lines(lines.stream())))
    assert collect_sorted_rows(WordTotals(folder).totals()) == [("a", 3), ("b", 2)]


def test_deduplication_shuffles_lines_once_without_digests(
    spark, folder, lines, configure, capsys
):
    for num_partitions in (3, 5):
        configure("spark.sql.shuffle.partitions", num_partitions)
        lines.add(*(line("a", line_id) for line_id in range(10 * num_partitions)))
        drain(
            query := WordTotals(folder).start(
                word_totals.deduplicate_lines(lines.stream())
            )
        )
        query.explain()
        _, word_exchange, line_exchange = capsys.readouterr().out.split(
            "Exchange hashpartitioning"
        )
        assert word_exchange.startswith("(word") and "digest#" not in line_exchange
        assert collect_sorted_rows(WordTotals(folder).totals()) == [
            ("a", 10 * num_partitions)
        ]
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(num_partitions)


def test_deduplication_handles_null_empty_and_repeated_rows(folder, lines):
    rows = [
        (None, "a"),
        (None, "a b"),
        (None, None),
        (1, None),
        (1, ""),
        (1, "c"),
        (1, "c "),
    ]
    for _ in range(2):
        lines.add(*(line(text, line_id) for line_id, text in rows * 2))
    drain(WordTotals(folder).start(word_totals.deduplicate_lines(lines.stream())))
    assert collect_sorted_rows(WordTotals(folder).totals()) == [
        ("a", 2),
        ("b", 1),
        ("c", 2),
    ]


def test_upsert_is_idempotent_on_batch_replay(spark, folder, lines):
    for text in ("a c", "c d"):
        table = WordCountTable(folder)
        table.create(literal_lines(spark, ["a b a"]))
        lines.add(line(text))
        drain(table.start(lines.stream()))
        delete_last_commit(folder)
    assert collect_sorted_rows(table.read()) == [
        ("a", 2, 3),
        ("b", 1, 1),
        ("c", 0, 2),
        ("d", 0, 1),
    ]


def test_hourly_counts_include_lateness_boundary_and_quarantine_bad_timestamps(
    folder, lines
):
    microsecond = timedelta(microseconds=1)
    job = HourlyWordCounts(folder)
    now = NOON + 2 * HOUR - microsecond
    with running(*job.start(lines.stream())) as queries:
        for batch in (
            [line("a")],
            [line("b", sent_at=now, received_at=now)],
            [
                line("x", sent_at=None, received_at=now),
                line("y", sent_at=now + microsecond, received_at=now),
            ],
            [
                line("a", sent_at=now - HOUR, received_at=now),
                line("z", sent_at=now - HOUR - microsecond, received_at=now),
            ],
        ):
            lines.add(*batch)
            for query in queries:
                query.processAllAvailable()
        assert collect_sorted_rows(job.counts()) == [
            (NOON, "a", 2),
            (NOON + HOUR, "b", 1),
        ]
    assert collect_sorted_rows(job.set_aside().select("line", "reason")) == [
        ("x", "no_clock"),
        ("y", "clock_ahead"),
        ("z", "late"),
    ]


def test_top_words_include_earlier_counts_of_previously_unranked_words(folder, lines):
    job = TopWords(folder, limit=2, length=2 * HOUR, slide=2 * HOUR)
    for text in ("a a a b b b c c", "c c d"):
        lines.add(line(text))
        drain(job.start(lines.stream()))
    assert collect_sorted_rows(job.ranking()) == [(NOON, 1, "c", 4), (NOON, 2, "a", 3)]


@pytest.mark.parametrize(
    "start",
    [
        lambda folder, stream_df: HourlyWordCounts(folder).start(stream_df),
        lambda folder, stream_df: [TopWords(folder).start(stream_df)],
    ],
    ids=["hourly", "sliding"],
)
def test_closed_window_state_is_evicted(spark, folder, lines, start):
    with running(*start(folder, lines.stream())) as queries:
        for text, event_ts in (
            ("old", NOON),
            ("new", NOON + 99 * HOUR),
            ("new", NOON + 99 * HOUR),
        ):
            lines.add(line(text, sent_at=event_ts, received_at=event_ts))
            queries[0].processAllAvailable()
    state_df = spark.read.format("statestore").load((folder / "checkpoint").path)
    assert collect_sorted_rows(state_df.select("key.word")) == [("new",)]


def test_sender_totals_persist_across_restarts(folder, lines):
    for batch in (
        [line("a b a", sender=1), line(None, sender=2)],
        [line("b c", sender=1)],
    ):
        lines.add(*batch)
        drain(SenderTotals(folder).start(lines.stream()))
    assert collect_sorted_rows(SenderTotals(folder).totals()) == [
        (1, 2, 5, 3),
        (2, 1, 0, 0),
    ]


def test_heavy_hitters_stay_within_error_bounds_with_limited_counters(spark, folder):
    job = HeavyHitters(folder, one_in=5)
    texts = [
        " ".join([*(f"w{i}_{k} " * 2 for k in range(40)), "slow"]) for i in range(4)
    ]
    texts += ["slow " * 100 + "fast " * 90, "--"]
    for batch_id, text in enumerate(texts):
        for _ in range(2):
            job.add_batch(literal_lines(spark, [text]), batch_id)
        assert len(job.summary()["counters"]) <= 20
    assert len((folder / "summaries").names()) == 2
    counts = count_words(texts)
    ((word, estimate, total),) = collect_sorted_rows(job.frequent())
    assert (word, total) == ("slow", counts.total())
    assert counts[word] <= estimate <= counts[word] + total / 20


def test_csv_files_are_ingested_once(folder, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # The malformed lines are synthetic test data.
    files = {"a.csv": 'h\n"150",1,2,3,4\n\n151,5,6,7,8\n', "b.csv": "h\n1,NA,2,3,4\n"}
    for name, text in files.items():
        (landing / name).write_text(text)
        job = AdCsvIngest(folder)
        drain(job.watch(str(landing)))
        delete_last_commit(folder)
    assert [row[1:] for row in collect_sorted_rows(job.counts_by_file())] == [
        (1, 1, 1),
        (0, 0, 1),
    ]
    assert collect_sorted_rows(job.test.read().select("label", "features")) == [
        (8.0, [5.0, 6.0, 7.0])
    ]
    assert collect_sorted_rows(
        job.quarantine.read().select("line_no", "line", "fault")
    ) == [
        (2, "1,NA,2,3,4", "bad_number"),
        (3, "", "wrong_field_count"),
    ]


def test_scores_are_appended_once_using_point_in_time_model(spark, folder, examples):
    model_rows = [
        (1, NOON, [1.0], 0.0),
        (3, NOON + HOUR, [3.0], 0.0),
        (2, NOON + HOUR, [2.0], 0.0),
    ]
    models_df = create_literal_df(spark, model_rows, MODEL_SCHEMA)
    for batch in (
        [
            (1, 0, NOON - HOUR, NOON, None, [1.0]),
            (2, 0, NOON, NOON + 5 * HOUR, None, [1.0]),
        ],
        [(3, 0, None, NOON + HOUR, None, [1.0]), (4, 0, NOON, NOON, None, [])],
    ):
        examples.add(*batch)
        drain(LiveModelScorer(folder).start(examples.stream(), lambda: models_df, 1))
        delete_last_commit(folder)
    expected = [(1, None, None), (2, 1, 1.0), (3, 3, 3.0), (4, 1, None)]
    assert collect_sorted_rows(LiveModelScorer(folder).scores()) == expected


def test_new_model_is_used_without_restart(folder, examples):
    job = LiveModelScorer(folder)
    store = ModelStore(folder / "models")
    with running(job.start(examples.stream(), store.read, 1)) as (query,):
        for model_id in (1, 2):
            store.add(model_id, LinearModel.of([10.0 * model_id]))
            examples.add((model_id, 0, None, datetime(2200, 1, 1), None, [1.0]))
            query.processAllAvailable()
    assert collect_sorted_rows(job.scores()) == [(1, 1, 10.0), (2, 2, 20.0)]


def test_rows_are_kept_unscored_when_no_model_is_valid(spark, folder, examples):
    examples.add((1, 0, NOON, NOON, None, [1.0]))
    models_df = create_literal_df(spark, [(1, NOON, [None], 0.0)], MODEL_SCHEMA)
    drain(LiveModelScorer(folder).start(examples.stream(), lambda: models_df, 1))
    assert collect_sorted_rows(LiveModelScorer(folder).scores()) == [(1, None, None)]


def test_late_row_updates_hourly_loss(folder, examples):
    job = LossMonitor(folder)
    valid_examples = Examples.usable(examples.stream(), 1)
    with running(job.start(valid_examples, LinearModel.of([1.0]))) as (query,):
        for observed_at, x in (
            (NOON, 2.0),
            (NOON + 999 * HOUR, 1.0),
            (NOON + HOUR / 2, -4.0),
        ):
            examples.add((0, 0, observed_at, NOON + 999 * HOUR, 0.0, [x]))
            query.processAllAvailable()
    assert collect_sorted_rows(job.updates.read())[:2] == [
        (NOON, 1, 2.0, 2.0, 0),
        (NOON, 2, 5.0, -1.0, 2),
    ]
    assert collect_sorted_rows(job.hours())[0] == (NOON, 2, 5.0, -1.0)


def test_online_training_takes_one_step_per_day_regardless_of_batch_boundaries(
    folder, examples
):
    x, y = make_regression_data(30, 2)
    rows = [
        (i, 0, None, NOON + i // 10 * 48 * HOUR, y[i], list(x[i])) for i in range(30)
    ]
    for batch in (rows[:4], rows[4:25], rows[25:]):
        examples.add(*batch)
        trainer = OnlineTrainer(folder, Settings(step_size=0.4))
        drain(trainer.start(Examples.usable(examples.stream(), 2)))
        delete_last_commit(folder)

    w, b, expected = np.zeros(2), 0.0, []
    for t, day_idx in enumerate(np.split(np.arange(30), 3), 1):
        residuals = x[day_idx] @ w + b - y[day_idx]
        w = w - 0.4 / t**0.5 * residuals @ x[day_idx] / 10
        b = b - 0.4 / t**0.5 * residuals.mean()
        expected.append(
            (t, 10, pytest.approx(np.mean(residuals * residuals) / 2), pytest.approx(b))
        )
    history_df = trainer.history().select(
        "step", "batch_rows", "loss_before", "intercept"
    )
    assert collect_sorted_rows(history_df) == expected
    assert_model(trainer.published()[1], w, b)
    assert trainer.set_aside().count() == 0

    examples.add(rows[0], (30, 0, None, NOON + 999 * HOUR, y[0], list(x[0])))
    for _ in range(2):
        drain(trainer.start(Examples.usable(examples.stream(), 2)))
        delete_last_commit(folder)
    assert collect_sorted_rows(trainer.set_aside().drop("batch")) == [rows[0][3:]]
    assert collect_sorted_rows(trainer.history().select("step", "batch_rows"))[2:] == [
        (3, 10),
        (4, 1),
    ]


def test_running_scorer_loads_each_published_model(spark, folder, examples, tmp_path):
    requests = FileStreamSource(spark, tmp_path / "requests", "dense_examples")
    trainer = OnlineTrainer(
        folder / "trainer", Settings(step_size=0.25, schedule="constant")
    )
    scorer = LatestModelScorer(folder / "scorer", trainer)
    with (
        running(trainer.start(Examples.usable(examples.stream(), 1))) as (
            training_query,
        ),
        running(scorer.start(requests.stream())) as (scoring_query,),
    ):
        for day in range(3):
            row = (day, 0, None, NOON + day * 24 * HOUR, 4.0, [1.0])
            requests.add(row)
            scoring_query.processAllAvailable()
            examples.add(row)
            training_query.processAllAvailable()
    assert collect_sorted_rows(scorer.scores()) == [
        (0, None, None, None),
        (1, 1, 2.0, 2.0),
        (2, 2, 3.0, 0.5),
    ]


def test_socket_stream_is_defined_without_connecting(spark):
    stream_df = stream_socket_lines(spark, "example.invalid", 9999)
    assert stream_df.isStreaming and stream_df.dtypes == [("line", "string")]
    with pytest.raises(ValueError, match="host and port"):
        stream_socket_lines(spark, "example.invalid", 0)
