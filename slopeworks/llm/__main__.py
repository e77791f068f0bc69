"""Command-line interface for corpus jobs: ``python -m slopeworks.llm <job> <tables> <output>``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from slopeworks.llm.jobs import JOBS
from slopeworks.session import get_or_create_session
from slopeworks.sources.folders import Folder


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="slopeworks.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "tables", help="the folder that holds the Parquet tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = get_or_create_session(f"slopeworks {args.job.__name__}")
    Folder(spark, args.output).require_new().publish(args.job(spark, args.tables))


if __name__ == "__main__":
    main()
