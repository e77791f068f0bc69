"""Numeric literals, finiteness checks and strict parsing of numeric strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate before casting, since Spark also accepts padding, "NaN", hexadecimal and type suffixes.
INTEGER_PATTERN = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def double_sql(value: float) -> str:
    """Build SQL that represents a double exactly, including infinities and NaN."""
    return f"double('{float(value)!r}')"


def array_sql(values: Iterable[float]) -> str:
    """Build SQL that represents an array of doubles exactly."""
    return f"cast(split('{','.join(repr(float(v)) for v in values)}', ',') AS array<double>)"


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap a value in a generator so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(value))


def is_finite(*columns: str) -> Column:
    """Check that no column is null, NaN or infinite. Never null; supports predicate pushdown."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL AND {name} > double('-inf') AND {name} < double('inf')"
            for name in columns
        )
    )


def parse_quoted_id(text: str) -> Column:
    """Remove all double quotes and parse a 32-bit integer, returning null if invalid."""
    unquoted = f"replace({text}, '\"', '')"
    return F.expr(
        f"if({unquoted} RLIKE r'{INTEGER_PATTERN}', bigint(try_cast({unquoted} AS int)), NULL)"
    )


def parse_decimal(text: str) -> Column:
    """Parse a decimal with optional sign and exponent, or return null. May overflow to infinity."""
    return F.expr(
        f"if({text} RLIKE r'{DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"
    )
