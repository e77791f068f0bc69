"""Console output for job results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_rows(df: DataFrame, header: bool = True) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time."""
    if header:
        print(*df.columns, sep="\t")
    for row in df.toLocalIterator(prefetchPartitions=True):
        print(*row, sep="\t")
