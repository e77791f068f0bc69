"""Tests for exactly-once writes, upserts and file ingestion."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest

from slopeworks import LinearModel
from slopeworks.operators.ad_csv import AdCsvTable
from slopeworks.operators.ad_reports import ScoreTable, market_examples, write_split
from slopeworks.operators.words import daily_count_table, merge_daily_counts
from slopeworks.sources.folders import CheckpointStore, shared_root
from slopeworks.sources.tables import SCHEMAS, create_literal_df
from slopeworks.training.ad_versions import ModelVersions
from tests.support import collect_sorted_rows


def test_publish_is_atomic_and_does_not_overwrite(spark, folder, tmp_path):
    with pytest.raises(Exception, match="made-up failure"):
        failing_expr = "if(id < 3, id, raise_error('made-up failure')) AS id"
        folder.publish(spark.range(0, 4, 1, 1).selectExpr(failing_expr))
    assert list(tmp_path.iterdir()) == []
    folder.publish(spark.range(2))
    with pytest.raises(FileExistsError):
        folder.publish(spark.range(5))
    assert collect_sorted_rows(folder.read("id bigint")) == [(0,), (1,)]


def test_checkpoint_store_orders_positions_numerically(folder):
    store = CheckpointStore(folder)
    assert store.last() is None
    for position in (10, 9):
        store.append(position, state={"at": position})
    assert store.last() == {"at": 10}
    with pytest.raises(FileExistsError):
        store.append(9, state={})


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)


def test_daily_count_merge_is_idempotent_and_order_independent(spark, folder):
    days = [date(2025, 3, day) for day in range(1, 7)]
    rows = [(day, f"a a d{day.day % 2}") for day in days]
    lines_df = create_literal_df(spark, rows, "day date, line string")
    assert daily_count_table(folder).read().count() == 0

    merge_daily_counts(
        daily_count_table(folder), lines_df.where("day = '2025-03-04'"), "day"
    )
    assert collect_sorted_rows(daily_count_table(folder).read()) == [
        ("a", 2, days[3], days[3]),
        ("d0", 1, days[3], days[3]),
    ]
    for _ in range(2):
        merge_daily_counts(daily_count_table(folder), lines_df, "day")
        assert collect_sorted_rows(daily_count_table(folder).read()) == [
            ("a", 12, days[0], days[5]),
            ("d0", 3, days[1], days[5]),
            ("d1", 3, days[0], days[4]),
        ]
    assert len((folder / "snapshots").names()) == 1


def test_retry_completes_interrupted_merge(spark, folder, monkeypatch):
    rows = [(date(2025, 3, day), "a") for day in range(1, 7)]
    lines_df = create_literal_df(spark, rows, "day date, line string")
    failing_table = daily_count_table(folder)

    def raise_connection_error():
        raise ConnectionError("made-up failure")

    monkeypatch.setattr(failing_table, "compact", raise_connection_error)
    with pytest.raises(ConnectionError):
        merge_daily_counts(failing_table, lines_df, "day")
    assert failing_table.read().first()["count"] == 4
    merge_daily_counts(daily_count_table(folder), lines_df, "day")
    assert daily_count_table(folder).read().first()["count"] == 6


def test_daily_count_merge_raises_on_null_day(spark, folder):
    lines_df = create_literal_df(
        spark, [(date(2025, 3, 1), "a"), (None, "b")], "day date, line string"
    )
    merge_daily_counts(daily_count_table(folder), lines_df.dropna(), "day")
    with pytest.raises(ValueError, match="no load"):
        merge_daily_counts(daily_count_table(folder), lines_df, "day")


def test_corrections_upsert_and_delete_rows(spark, folder):
    def apply_corrections(day, *corrections):
        rows = [
            (report_id, revision, datetime(2025, 3, day), tv is None, tv, 0.0, 0.0, 0.0)
            for report_id, revision, tv in corrections
        ]
        table.merge(create_literal_df(spark, rows, SCHEMAS["ad_corrections"]))
        return collect_sorted_rows(table.read())

    table = ScoreTable(folder, LinearModel.of([1, 0, 0]))
    reports = [(report_id, None, None, 1.0, 0.0, 0.0, None) for report_id in (1, 2, 2)]
    table.create(create_literal_df(spark, reports, SCHEMAS["ad_reports"]))
    assert collect_sorted_rows(table.read()) == [(1, 0, 1.0), (2, 0, 1.0)]
    for _ in range(2):
        assert apply_corrections(3, (1, 2, 5.0), (2, 3, None), (3, 1, 7.0)) == [
            (1, 2, 5.0),
            (3, 1, 7.0),
        ]
    assert apply_corrections(5, (1, 1, 6.0), (2, 2, 6.0)) == [(1, 2, 5.0), (3, 1, 7.0)]
    assert apply_corrections(4, (2, 4, 8.0)) == [(1, 2, 5.0), (2, 4, 8.0), (3, 1, 7.0)]


def test_csv_reload_appends_only_new_lines(spark, folder):
    # The malformed line is synthetic test data.
    first_batch = [
        (1, 1, "1,1,1,1,1"),
        (1, 2, '"007",1,2,3,4e1'),
        (1, 3, "7.0,1,2,3,4"),
    ]
    second_batch = [(1, 4, "8,1,2,3,4"), (2, 1, ""), (2, 2, "8,1,2,3,4")]
    table = AdCsvTable(folder, "bigint")
    assert table.rows().count() == 0
    for lines, expected_count in (
        (first_batch, 1),
        (first_batch, 1),
        (first_batch + second_batch, 3),
    ):
        table.load(create_literal_df(spark, lines, SCHEMAS["ad_csv_lines"]))
        assert table.rows().count() == expected_count
    assert collect_sorted_rows(table.rows())[0] == (1, 2, 7, 1.0, 2.0, 3.0, 40.0)
    assert collect_sorted_rows(table.quarantine()) == [(1, 3, "7.0,1,2,3,4", "bad_id")]


def test_train_and_test_sets_are_written_to_separate_partitions(spark, folder):
    rows = [
        (i, None, market, 1.0, 2.0, 3.0, 4.0)
        for i, market in enumerate(['"150"', "151", "x"])
    ]
    write_split(
        market_examples(create_literal_df(spark, rows, SCHEMAS["ad_reports"])), folder
    )
    schema = "market_id bigint, label double, features array<double>"
    assert collect_sorted_rows((folder / "split=train").read(schema)) == [
        (150, 4.0, [1.0, 2.0, 3.0])
    ]
    assert collect_sorted_rows((folder / "split=test").read(schema)) == [
        (151, 4.0, [1.0, 2.0, 3.0])
    ]


def test_out_of_order_lines_are_loaded_exactly_once(spark, folder):
    table = AdCsvTable(folder, "bigint")
    for line_numbers in ([3, 64, 127], [2, 3, 63, 67, 128], [63, 127]):
        lines = [(1, n, "8,1,2,3,4") for n in line_numbers]
        table.load(create_literal_df(spark, lines, SCHEMAS["ad_csv_lines"]))
    assert [row[1] for row in collect_sorted_rows(table.rows())] == [
        2,
        3,
        63,
        64,
        67,
        127,
        128,
    ]


def test_same_day_corrections_keep_latest_revision(spark, folder):
    table = ScoreTable(folder, LinearModel.of([1, 0, 0]))
    for revision, hour in ((1, 9), (2, 17), (2, 17), (1, 9)):
        row = (
            1,
            revision,
            datetime(2025, 3, 3, hour),
            False,
            float(hour),
            0.0,
            0.0,
            0.0,
        )
        table.merge(create_literal_df(spark, [row], SCHEMAS["ad_corrections"]))
    assert collect_sorted_rows(table.read()) == [(1, 2, 17.0)]
    assert len((folder / "loads").names()) == 2


def test_daily_count_merge_rejects_changes_to_merged_day(spark, folder):
    rows = [(date(2025, 3, 2), "a"), (date(2025, 3, 2), "a"), (date(2025, 3, 1), "b")]
    original_df, changed_df = (
        create_literal_df(spark, rows[:n], "day date, line string") for n in (1, 3)
    )
    merge_daily_counts(daily_count_table(folder), original_df, "day")
    with pytest.raises(ValueError, match="2025-03-02 was merged before"):
        merge_daily_counts(daily_count_table(folder), changed_df, "day")
    assert collect_sorted_rows(
        daily_count_table(folder).read().select("word", "count")
    ) == [("a", 1)]


def test_each_correction_batch_creates_one_immutable_model_version(spark, folder):
    reports = [
        (n, None, None, tv, 1.0, 2.0, 3.0) for n, tv in enumerate([10.0, 20.0, 1e300])
    ]
    corrections = [
        (2, 2, datetime(2025, 3, 3), False, 30.0, 1.0, 2.0, 3.0),
        (2, 1, datetime(2025, 3, 4), False, 1e300, 1.0, 2.0, 3.0),
        *((n, 3, datetime(2025, 3, 5), True, *[None] * 4) for n in range(3)),
        (0, 9, datetime(2025, 3, 3), True, *[None] * 4),
    ]

    def update_versions(num_corrections):
        ModelVersions(folder).update(
            create_literal_df(spark, reports, SCHEMAS["ad_reports"]),
            create_literal_df(
                spark, corrections[:num_corrections], SCHEMAS["ad_corrections"]
            ),
        )
        return collect_sorted_rows(ModelVersions(folder).read())

    (first_version,) = update_versions(1)
    assert first_version[:2] == (date(2025, 3, 3), 3) and first_version[-1] < 4.5
    assert (
        update_versions(5)
        == update_versions(5)
        == [first_version, (date(2025, 3, 4), *map(pytest.approx, first_version[1:]))]
    )
    with pytest.raises(ValueError, match="2025-03-03 has changed"):
        update_versions(6)
