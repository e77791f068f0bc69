"""Tests for reading multiple CSV files, split or compressed, with synthetic malformed lines."""

import gzip

import pytest

from slopeworks.operators.ad_csv import (
    FIELDS,
    AdCsvTable,
    csv_lines,
    parse_lines,
    validate_files,
)
from slopeworks.sources import text
from slopeworks.sources.folders import Folder
from slopeworks.sources.tables import create_literal_df
from slopeworks.sources.text import number_lines
from slopeworks.training.ad_regression import run_ad_regression
from tests.support import assert_same_table, collect_sorted_rows

VALID_LINES = [
    "1,1,1,1,1",
    *(f'"{n % 200 + 1}",{n},{n % 7},{n % 5},{n / 10}' for n in range(300)),
]
FILES = {
    "clean.csv": VALID_LINES,
    "dirty.csv": [
        *VALID_LINES[:3],
        "",
        *VALID_LINES[3:250],
        "1,NA,2,3,4",
        *VALID_LINES[250:],
        "x,1,2,3,4",
    ],
    "header.csv": ["id"],
    "packed.csv.gz": [*VALID_LINES, "1,2"],
}


@pytest.fixture
def landing(tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    (tmp_path / "landing").mkdir()
    for name, lines in FILES.items():
        data = "".join(f"{line}\r\n" for line in lines).encode()
        (tmp_path / "landing" / name).write_bytes(
            gzip.compress(data) if ".gz" in name else data
        )
    return tmp_path / "landing"


@pytest.fixture
def numbered(spark, landing):
    rows = [
        (f"file:{landing}/{name}", *line)
        for name in FILES
        for line in enumerate(FILES[name], 1)
    ]
    return create_literal_df(spark, rows, "file_id string, line_no bigint, line string")


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_lines_are_numbered_across_splits(
    spark, monkeypatch, landing, numbered, broadcast_bytes
):
    monkeypatch.setattr("slopeworks.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    with csv_lines(spark, str(landing)) as lines_df:
        assert collect_sorted_rows(number_lines(lines_df)) == collect_sorted_rows(
            numbered
        )


def test_parse_validate_and_load_match_prenumbered_input(
    spark, folder, landing, numbered
):
    with csv_lines(spark, str(landing)) as lines_df:
        actual, expected = (
            parse_lines(df).select(*FIELDS, "fault") for df in (lines_df, numbered)
        )
        assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
        assert collect_sorted_rows(validate_files(lines_df)) == collect_sorted_rows(
            validate_files(numbered)
        )
        AdCsvTable(folder).load(lines_df)
    assert [row[1] for row in collect_sorted_rows(AdCsvTable(folder).quarantine())] == [
        4,
        252,
        304,
        302,
    ]


@pytest.mark.parametrize("named_files", [0, 1000])
def test_regression_quarantine_preserves_source_line_numbers(
    spark, monkeypatch, folder, landing, numbered, named_files
):
    monkeypatch.setattr(text, "MAX_NAMED_FILES", named_files)
    with csv_lines(spark, str(landing)) as lines_df:
        actual = run_ad_regression(lines_df, folder / "found")
    assert_same_table(
        actual.toArrow(), run_ad_regression(numbered, folder / "expected").toArrow()
    )
    quarantined, expected = (
        spark.read.parquet((folder / name).path) for name in ("found", "expected")
    )
    assert (
        collect_sorted_rows(quarantined) == collect_sorted_rows(expected)
        and quarantined.count() == 4
    )


def test_clean_files_are_scanned_once_and_nothing_is_written(
    spark, monkeypatch, folder, landing
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.delattr(Folder, "write")
    monkeypatch.delattr(text, "checkpointed")
    with csv_lines(spark, str(landing / "clean.csv")) as lines_df:
        result = run_ad_regression(
            lines_df.mapInArrow(count_rows, lines_df.schema), folder
        )
    assert result.first()[:3] == (250, 50, 0) and rows_read.value == len(VALID_LINES)
