"""The command line: ``python -m slopeworks <command>``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slopeworks.operators.ad_csv import AdCsvTable, csv_lines, validate_files
from slopeworks.operators.ad_reports import LAST_TRAINING_MARKET
from slopeworks.operators.words import count_words
from slopeworks.plans import (
    advertising,
    evaluation,
    fitting,
    preparation,
    streams,
    texts,
    tuning,
)
from slopeworks.session import get_or_create_session
from slopeworks.sources import text
from slopeworks.sources.console import print_rows
from slopeworks.sources.folders import Folder, workspace
from slopeworks.streaming.ad_ingest import AdCsvIngest
from slopeworks.streaming.runtime import drain
from slopeworks.streaming.word_totals import RunningCounts, WordTotals
from slopeworks.training.ad_regression import AD_SETTINGS, run_ad_regression

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        advertising,
        preparation,
        fitting,
        tuning,
        evaluation,
        texts,
        streams,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def regression(spark: SparkSession, args: Namespace) -> None:
    """Train on advertising CSV files and print the model with its holdout error."""
    quarantine = _folder(spark, args.quarantine, "quarantine")
    with csv_lines(spark, *args.files) as lines:
        print_rows(
            run_ad_regression(lines, quarantine, args.strict, args.settings, args.cut)
        )


def check_csv(spark: SparkSession, args: Namespace) -> None:
    """Print what is wrong with each advertising CSV file."""
    with csv_lines(spark, *args.files) as lines:
        print_rows(validate_files(lines))


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load advertising CSV files into a typed table, skipping what it has already."""
    with csv_lines(spark, *args.files) as lines:
        AdCsvTable(Folder(spark, args.table)).load(lines)


def ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Append advertising CSV files to training and test tables as they land in a folder."""
    _await_query(
        AdCsvIngest(Folder(spark, args.state), cut=args.cut).watch(args.folder),
        args.once,
    )


def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count the words of text files or of literal lines."""
    if args.files:
        lines = text.read_lines(spark, *args.files)
    else:
        lines = text.literal_lines(spark, args.line)
    _write_output(count_words(lines, keep_empty=True), args.output)


def stream_word_count(spark: SparkSession, args: Namespace) -> None:
    """Keep running word totals for a socket, or for the files that land in a folder."""
    if args.folder:
        lines = text.stream_folder_lines(spark, args.folder)
    else:
        lines = text.stream_socket_lines(spark, args.host, args.port)
    state = _folder(spark, args.state, "word-stream")
    counter = RunningCounts(state) if args.every_occurrence else WordTotals(state)
    _await_query(counter.start(lines, echo=not args.quiet), args.once)


def job(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job on a folder of tables."""
    _write_output(JOBS[args.name](spark, args.data_dir), args.output)


def _folder(spark: SparkSession, path: str | None, purpose: str) -> Folder:
    return Folder(spark, path) if path else workspace(spark, purpose)


def _write_output(rows: DataFrame, output: str | None) -> None:
    if output:
        Folder(rows.sparkSession, output).publish(rows)
    else:
        print_rows(rows)


def _await_query(query: StreamingQuery, once: bool) -> None:
    if once:
        drain(query)
    else:
        query.awaitTermination()


def _port(argument: str) -> int:
    if not (argument.isdecimal() and 0 < int(argument) < 65536):
        raise ArgumentTypeError(f"{argument!r} is not a port from 1 to 65535")
    return int(argument)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="slopeworks")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[SparkSession, Namespace], None]) -> Callable:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        return sub.add_argument

    files = {"nargs": "+", "help": "files, folders or patterns"}
    cut = {
        "type": int,
        "default": LAST_TRAINING_MARKET,
        "help": "the highest id that trains",
    }
    once = {
        "action": "store_true",
        "help": "stop when the files that have landed are done",
    }
    output = {"help": "write Parquet to this new folder instead of printing"}

    add = command(regression)
    add("files", **files)
    add("--strict", action="store_true", help="fail if any line is bad")
    add("--quarantine", help="a new folder for the bad lines")
    add("--cut", **cut)
    add("--step-size", type=float, default=AD_SETTINGS.step_size)
    add("--max-iterations", type=int, default=AD_SETTINGS.max_iterations)
    add("--threshold", type=float, default=AD_SETTINGS.threshold)

    command(check_csv)("files", **files)

    add = command(load_csv)
    add("files", **files)
    add("--table", required=True, help="the table's folder")

    add = command(ingest_csv)
    add("folder", help="where the files land")
    add("--state", required=True, help="the folder for the tables and the checkpoint")
    add("--cut", **cut)
    add("--once", **once)

    add = command(word_count)
    add("files", **files | {"nargs": "*"})
    add("--line", action="append", help="a literal line; may be repeated")
    add("--output", **output)

    add = command(stream_word_count)
    add("host", nargs="?")
    add("port", nargs="?", type=_port)
    add("--folder", help="watch this folder instead of a socket")
    add(
        "--state",
        help="the folder for the updates and the checkpoint; reuse it to resume",
    )
    add(
        "--every-occurrence",
        action="store_true",
        help="emit a total for each single word",
    )
    add("--quiet", action="store_true", help="do not print the updates")
    add("--once", **once)

    add = command(job)
    add("name", choices=JOBS, metavar="name", help=", ".join(JOBS))
    add("data_dir", help="the folder that holds the Parquet tables")
    add("--output", **output)
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """The checked arguments. Wrong ones end in a usage message before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is word_count and bool(args.files) == bool(args.line):
        parser.error("word-count takes either files or --line")
    if args.run is stream_word_count:
        if not (args.host is None if args.folder else args.host and args.port):
            parser.error(
                "stream-word-count takes either a host and a port, or --folder"
            )
        if args.once and not args.folder:
            parser.error("--once needs --folder")
    if args.run is regression:
        given = {
            name: getattr(args, name)
            for name in ("step_size", "max_iterations", "threshold")
        }
        try:
            args.settings = replace(AD_SETTINGS, **given)
        except ValueError as refusal:
            parser.error(str(refusal))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    try:
        args.run(get_or_create_session(f"slopeworks {args.run.__name__}"), args)
    except (ValueError, FileExistsError) as refusal:
        raise SystemExit(f"slopeworks: {refusal}") from refusal
