"""Event-time helpers for ``timestamp_ntz`` columns, independent of the session time zone.

Watermarks require ``timestamp`` values, but a plain cast uses the session time zone, where daylight
saving time skips and repeats hours. These functions always interpret ``timestamp_ntz`` as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(ntz_col: str) -> Column:
    """Return microseconds since the Unix epoch."""
    return F.expr(f"bigint(cast({ntz_col} - {_EPOCH} AS decimal(20, 6)) * 1000000)")


def ntz_to_timestamp(ntz_col: str) -> Column:
    """Convert ``timestamp_ntz`` to ``timestamp``, interpreting it as UTC."""
    return F.timestamp_micros(epoch_micros(ntz_col))


def timestamp_to_ntz(timestamp_col: str) -> Column:
    """Convert ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return F.expr(
        f"{_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({timestamp_col})"
    )


def truncate_to_hour(ntz_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of the hour."""
    return F.expr(
        f"cast(date({ntz_col}) AS timestamp_ntz) + INTERVAL '1' HOUR * hour({ntz_col})"
    )
