"""Tests for the command-line interface, using generated input files."""

from pathlib import Path

import numpy as np
import pytest

from slopeworks.cli import JOBS, main, parse_arguments
from slopeworks.operators.ad_csv import AdCsvTable
from tests.support import brute_force_descent, collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command and return its stdout, split into lines and tab-separated fields."""

    def run_cli(*arguments):
        main([str(argument) for argument in arguments])
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()]

    return run_cli


@pytest.fixture
def markets(tmp_path):
    """Write a CSV of 200 synthetic markets and one malformed line; return (path, x, y)."""
    rng = np.random.default_rng(0)
    x = rng.uniform(0, [200, 50, 60], (200, 3)).round(1)
    y = (x @ [0.05, 0.2, 0.0] + rng.normal(3, 1, 200)).round(1)
    rows = [
        f'"{i}",{",".join(map(str, row))}'
        for i, row in enumerate(np.column_stack([x, y]), 1)
    ]
    path = tmp_path / "markets.csv"
    path.write_text(
        "\n".join(['"","tv","radio","newspaper","label"', *rows, '"9",NA,1,1,1'])
    )
    return path, x, y


def test_regression_prints_model_and_holdout_error(run, markets, folder):
    path, x, y = markets
    header, values = run("regression", path, "--quarantine", folder.path)
    w, b, steps = brute_force_descent(x[:150], y[:150], 0.0001, 1000, threshold=0.001)
    losses = [
        np.mean((x[150:] @ w + intercept - y[150:]) ** 2) / 2 for intercept in (b, 0)
    ]
    assert header[-1] == "holdout_error"
    np.testing.assert_allclose(
        np.array(values, dtype=float), [150, 50, 1, steps, *w, b, *losses]
    )
    assert collect_sorted_rows(folder.read("line_no bigint, line string")) == [
        (202, '"9",NA,1,1,1')
    ]


def test_regression_fails_on_malformed_line_in_strict_mode_or_empty_test_set(
    run, markets
):
    with pytest.raises(SystemExit, match="1 lines cannot be read"):
        run("regression", markets[0], "--strict")
    with pytest.raises(SystemExit, match="no test examples"):
        run("regression", markets[0], "--cut", 200)


def test_csv_files_are_validated_and_loaded_idempotently(run, markets, folder):
    assert run("check-csv", markets[0])[1][1:] == ["201", "0", "0", "1", "202", "False"]
    for _ in range(2):
        run("load-csv", markets[0], "--table", folder.path)
    assert AdCsvTable(folder).rows().count() == 200


def test_word_count_accepts_files_or_literal_lines(run, tmp_path):
    (tmp_path / "text").write_text("--Rain, rain\n\ngo\n")
    from_file = run("word-count", tmp_path / "text")
    from_lines = run("word-count", "--line=--Rain, rain", "--line=", "--line=go")
    expected = [["", "2"], ["go", "1"], ["rain", "2"]]
    assert sorted(from_file[1:]) == sorted(from_lines[1:]) == expected


@pytest.mark.parametrize(
    ("options", "printed"),
    [
        ([], [["a", "4"]]),
        (["--every-occurrence"], [["a", "3"], ["a", "4"]]),
        (["--quiet"], []),
    ],
)
def test_stream_word_count_prints_updates_and_resumes(
    run, tmp_path, folder, options, printed
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, text in (("first", "a b a"), ("second", "A, a")):
        (input_dir / name).write_text(text)
        path_args = ("--folder", input_dir, "--state", folder.path)
        actual = run("stream-word-count", *path_args, "--once", *options)
    assert actual == printed


def test_builtin_job_writes_output(run, data_root, folder):
    assert run("job", "fit_l2", data_root / "sf0.001", "--output", folder.path) == []
    assert folder.read("weight double").count() == 21


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []


def test_host_and_port_are_accepted():
    args = parse_arguments(["stream-word-count", "example.invalid", "9999"])
    assert (args.host, args.port) == ("example.invalid", 9999)


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "regression",
        "regression a.csv --step-size 0",
        "word-count",
        "word-count a.txt --line b",
        "stream-word-count",
        "stream-word-count host",
        "stream-word-count host port",
        "stream-word-count host 70000",
        "stream-word-count host 9999 extra",
        "stream-word-count host 9999 --folder inbox",
        "stream-word-count host 9999 --once",
        "job unknown tables",
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        parse_arguments(arguments.split())
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err
