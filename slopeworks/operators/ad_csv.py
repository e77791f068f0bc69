"""Strict parsing and ingestion of advertising CSV files.

The input has ``file_id``, ``line_no`` and ``line``, or is read directly from files. Line 1 is
always treated as the header. Other lines are split on every comma into an optionally quoted market
id and four unquoted decimals. Spark's CSV reader is too permissive for this: it trims and unquotes
numbers, accepts ``NaN``, drops blank lines, and cannot report the line number of an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slopeworks.functions.numbers import is_finite, parse_decimal, parse_quoted_id
from slopeworks.session import preferring
from slopeworks.sources.folders import Folder
from slopeworks.sources.tables import BYTES_PER_TASK
from slopeworks.sources.text import (
    number_lines,
    number_lines_with_gaps,
    read_lines,
    resolve_line_numbers,
)

CHANNELS = ("tv", "radio", "newspaper")
NUMERIC_FIELDS = (*CHANNELS, "label")
FIELDS = ("id", *NUMERIC_FIELDS)
ERROR_CODES = ("wrong_field_count", "bad_id", "bad_number")

QUARANTINE_COLUMNS = ("file_id", "line_no", "line", "fault")

# Nearly all lines match this pattern, so they can skip parsing when only errors are needed.
_FAST_PATH_PREDICATE = (
    r"""line RLIKE r'\A"?\d{1,9}+"?(?:,\d{1,99}+\.?\d{0,99}+){4}\z'"""
)

# Loaded lines are tracked in a bitmap: one bit per line, one bigint per range of 64 lines.
_STRETCH = "shiftright(line_no, 6) AS stretch"
_LINE_BIT = "shiftleft(1L, int(line_no & 63))"


@contextmanager
def csv_lines(spark: SparkSession, *paths: str) -> Iterator[DataFrame]:
    """Yield CSV lines with the path as file id. All scans in the context use the same file splits."""
    # Pin the split size, which Spark otherwise derives from the core count and each scan's files.
    (total_bytes,) = (
        spark.read.format("binaryFile")
        .load(list(paths))
        .selectExpr("sum(length)")
        .first()
    )
    split_bytes = min(
        max((total_bytes or 0) // spark.sparkContext.defaultParallelism, 4 << 20),
        BYTES_PER_TASK,
    )
    split_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionBytes": split_bytes,
    }
    with preferring(spark, split_conf):
        yield read_lines(spark, *paths)


def _parse(lines: DataFrame) -> DataFrame:
    # Limit the split: one extra field is enough to detect a line with too many.
    split_df = lines.withColumn("pieces", F.split("line", ",", len(FIELDS) + 1))
    values = F.struct(
        F.expr(f"size(pieces) = {len(FIELDS)} AS complete"),
        parse_quoted_id("get(pieces, 0)").alias("id"),
        *(
            parse_decimal(f"get(pieces, {i})").alias(name)
            for i, name in enumerate(NUMERIC_FIELDS, 1)
        ),
    )
    position_cols = [
        name for name in ("file_id", "block", "line_no") if name in lines.columns
    ]
    # The generator stops the optimizer from inlining the parse expressions into downstream filters.
    parsed_df = split_df.select(*position_cols, "line", F.inline(F.array(values)))
    error_code = (
        F.when(F.expr("complete IS NOT TRUE"), "wrong_field_count")
        .when(F.isnull("id"), "bad_id")
        .when(~is_finite(*NUMERIC_FIELDS), "bad_number")
    )
    return parsed_df.withColumn("fault", error_code).drop("complete")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines into typed fields, with the first error code or null in ``fault``.

    Runs in a single scan. Line numbers are approximate for lines read directly from files.
    """
    return _parse(number_lines_with_gaps(lines).where("line_no != 1"))


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their file id, line number and first error code (``fault``)."""
    candidates_df = parse_lines(
        number_lines_with_gaps(lines).where(f"({_FAST_PATH_PREDICATE}) IS NOT TRUE")
    )
    return resolve_line_numbers(candidates_df.where("fault IS NOT NULL"), lines).select(
        *QUARANTINE_COLUMNS
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Report each file's data line count, counts by first error, and strict validation result."""
    line_to_parse = F.expr(
        f"if(line_no = 1 OR {_FAST_PATH_PREDICATE}, NULL, coalesce(line, ''))"
    )
    parsed_df = _parse(number_lines(lines).withColumn("line", line_to_parse))
    validated_df = parsed_df.withColumn(
        "fault", F.expr("if(line IS NULL, NULL, fault)")
    )
    return validated_df.groupBy("file_id").agg(
        F.expr("count_if(line_no != 1) AS data_lines"),
        *(
            F.expr(f"count_if(fault = '{error_code}') AS {error_code}")
            for error_code in ERROR_CODES
        ),
        F.expr("min(if(fault IS NULL, NULL, line_no)) AS first_bad_line"),
        F.expr("count(fault) = 0 AS accepted"),
    )


class AdCsvTable:
    """Table of typed advertising rows, quarantined lines, and bitmaps of the lines already loaded.

    Each load writes all three to a new folder that is published atomically. A failed load leaves
    no partial output, and repeating a load adds no rows.
    """

    def __init__(self, folder: Folder, file_id_type: str = "string"):
        self._loads = folder.create()
        self._place = f"file_id {file_id_type}, line_no bigint"
        self._marks = f"file_id {file_id_type}, stretch bigint, loaded bigint"
        self._schema = StructType.fromDDL(
            f"{self._place}, id bigint, {', '.join(f'{name} double' for name in NUMERIC_FIELDS)},"
            " line string, fault string, part string"
        )

    def load(self, lines: DataFrame) -> None:
        """Append the lines that have not been loaded yet. Lines may arrive out of order."""
        lines = number_lines(lines)
        completed_loads = self._loads.names()
        if completed_loads:
            bitmaps_df = self._loads.spark.read.schema(self._marks).parquet(
                *(
                    (self._loads / name / "_files" / "marks").path
                    for name in completed_loads
                )
            )
            loaded_df = bitmaps_df.groupBy("file_id", "stretch").agg(
                F.expr("bit_or(loaded) AS loaded")
            )
            joined_df = lines.selectExpr("*", _STRETCH).join(
                loaded_df, ["file_id", "stretch"], "left"
            )
            lines = joined_df.where(f"coalesce(loaded, 0) & {_LINE_BIT} = 0")
        routed_df = parse_lines(lines).withColumns(
            {
                "part": F.expr("if(fault IS NULL, 'rows', 'quarantine')"),
                "line": F.expr("if(fault IS NULL, NULL, line)"),
            }
        )
        with (self._loads / f"load={len(completed_loads) + 1}").publishing() as staging:
            staging.write_parts(routed_df, by="part")
            grouped_lines = staging.read(self._place).groupBy(
                "file_id", F.expr(_STRETCH)
            )
            bitmaps_df = grouped_lines.agg(F.expr(f"bit_or({_LINE_BIT}) AS loaded"))
            (staging / "_files" / "marks").write(bitmaps_df)

    def rows(self) -> DataFrame:
        return self._part("rows").select("file_id", "line_no", *FIELDS)

    def quarantine(self) -> DataFrame:
        return self._part("quarantine").select(*QUARANTINE_COLUMNS)

    def _part(self, name: str) -> DataFrame:
        return self._loads.read(self._schema).where(f"part = '{name}'")
