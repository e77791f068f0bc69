"""Labeled feature vectors for training, and their validation checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slopeworks.functions.numbers import is_finite
from slopeworks.functions.vectors import (
    dense_to_sparse,
    first_validation_error,
    is_valid_vector,
    mixed_to_sparse,
    sparse_to_dense,
)
from slopeworks.sources.folders import Folder
from slopeworks.sources.tables import create_literal_df


class NoExamplesError(ValueError):
    """Raised when a required set of examples is empty."""

    def __init__(self, subset_name: str = "usable"):
        super().__init__(f"there are no {subset_name} examples")


def has_sparse_features(df: DataFrame) -> bool:
    return isinstance(df.schema["features"].dataType, StructType)


@dataclass(frozen=True)
class Examples:
    """Rows with a finite ``label`` and valid fixed-width ``features``. Other columns pass through.

    Create with :meth:`usable` or :meth:`strict`, unless the rows are valid by construction.
    """

    rows: DataFrame
    width: int

    @classmethod
    def usable(cls, df: DataFrame, width: int) -> Examples:
        """Build examples, dropping rows with an invalid label or features."""
        has_valid_features = is_valid_vector("features", width, has_sparse_features(df))
        return cls(df.where(is_finite("label") & has_valid_features), width)

    @classmethod
    def strict(cls, df: DataFrame, width: int) -> Examples:
        """Build examples that raise an error on first evaluation if any row is invalid."""
        status = validation_status(width, has_sparse_features(df))
        error_expr = F.raise_error(F.concat(F.lit("unusable example: "), status))
        return cls(df.where(F.when(status == "ok", True).otherwise(error_expr)), width)

    @property
    def is_sparse(self) -> bool:
        return has_sparse_features(self.rows)

    def where(self, condition: Column | str) -> Examples:
        return Examples(self.rows.where(condition), self.width)

    def with_column(self, name: str, column: Column) -> Examples:
        return Examples(self.rows.withColumn(name, column), self.width)

    def draw(self, seed: int) -> Column:
        """Return a pseudorandom 64-bit hash per row that is deterministic for the same input.

        Parquet rows are hashed by file position, so duplicates get independent values and file
        splits do not affect the result. Other rows are hashed by their position in their partition.
        """
        try:
            metadata = self.rows.metadataColumn("_metadata")
            position_cols = [
                metadata[name] for name in ("file_name", "file_size", "row_index")
            ]
            self.rows.select(position_cols)
        except AnalysisException:
            position_cols = [F.monotonically_increasing_id()]
        return F.xxhash64(*position_cols, F.lit(seed))

    def sample(self, fraction: float, seed: int) -> Examples:
        """Sample each row with probability ``fraction``, deterministically for a seed and input."""
        return self.where(is_sampled(self.draw(seed), fraction))

    def as_dense(self) -> Examples:
        if not self.is_sparse:
            return self
        return self.with_column("features", sparse_to_dense("features", self.width))

    def as_sparse(self) -> Examples:
        if self.is_sparse:
            return self
        return self.with_column("features", dense_to_sparse("features", self.width))

    def with_signed_labels(self) -> Examples:
        """Binarize labels for classification: 1 if positive, otherwise -1."""
        return self.with_column("label", F.expr("if(label > 0, 1D, -1D)"))

    def with_class_labels(self) -> Examples:
        """Map labels 0 and -1 to -1, and 1 to 1. Other labels raise an error on first evaluation."""
        error_expr = "raise_error('a classifier needs labels of 1, and of 0 or -1, not ' || label)"
        label_expr = (
            f"if(label = 1, 1D, if(label = 0 OR label = -1, -1D, {error_expr}))"
        )
        return self.with_column("label", F.expr(label_expr))


def is_sampled(random_bits: Column, fraction: float) -> Column:
    """Return a predicate that is true with probability ``fraction``, given a random 64-bit value."""
    return F.shiftrightunsigned(random_bits, 11) < round(fraction * 2**53)


def require_rows(examples: Examples, subset_name: str) -> Examples:
    """Return the examples unchanged, or raise :class:`NoExamplesError` if there are none."""
    if examples.rows.isEmpty():
        raise NoExamplesError(subset_name)
    return examples


def is_held_out(id_col: str, modulus: int = 4) -> Column:
    """Hold out ids divisible by ``modulus``. Duplicates share an id, so never leak across splits."""
    return F.expr(f"{id_col} % {modulus} = 0")


def assemble_features(
    df: DataFrame, feature_cols: tuple[str, ...], unit: float = 1.0
) -> Examples:
    """Assemble numeric columns, in order and divided by ``unit``, into dense feature vectors.

    Rows with a non-finite feature or label are dropped.
    """
    entries = ", ".join(f"double({name}) / {unit}D" for name in feature_cols)
    valid_df = df.where(is_finite(*feature_cols, "label"))
    return Examples(
        valid_df.withColumn("features", F.expr(f"array({entries})")), len(feature_cols)
    )


def from_mixed(df: DataFrame, width: int) -> DataFrame:
    """Convert mixed ``features`` to the sparse format, which every operator accepts."""
    return df.withColumn("features", mixed_to_sparse("features", width))


def densify(df: DataFrame, width: int) -> DataFrame:
    """Convert mixed or sparse ``features`` to dense, dropping invalid vectors. Labels are not checked."""
    valid_df = from_mixed(df, width).where(
        is_valid_vector("features", width, sparse=True)
    )
    return valid_df.withColumn("features", sparse_to_dense("features", width))


def validation_status(width: int, sparse: bool) -> Column:
    """Return ``bad_label``, the first feature validation error, or ``ok``, in that priority."""
    feature_status = F.coalesce(
        first_validation_error("features", width, sparse), F.lit("ok")
    )
    return F.when(is_finite("label"), feature_status).otherwise("bad_label")


def validate(
    df: DataFrame, width: int, quarantine: Folder, strict: bool = False
) -> DataFrame:
    """Quarantine rows that are invalid for training and return row counts by validation status.

    The input is scanned once: valid rows are counted while the rest are written to ``quarantine``.
    If ``strict`` is set, a rejected row or empty input raises an error after that write.
    """
    observation = Observation()
    validated_df = df.withColumn(
        "verdict", validation_status(width, has_sparse_features(df))
    ).observe(
        observation,
        F.expr("count(*) AS total"),
        F.expr("count_if(verdict = 'ok') AS good"),
        F.expr("min(if(verdict = 'ok', example_id, NULL)) AS first_good"),
    )
    rejected_df = quarantine.publish(validated_df.where("verdict != 'ok'"))
    total, valid_count, first_valid_id = (
        observation.get[name] for name in ("total", "good", "first_good")
    )
    if strict and valid_count < total:
        raise ValueError(
            f"{total - valid_count} of {total} examples were rejected; see {quarantine.path}"
        )
    if strict and total == 0:
        raise NoExamplesError
    counts_df = rejected_df.groupBy("verdict").agg(
        F.expr("count(*) AS row_count"), F.expr("min(example_id) AS first_example_id")
    )
    valid_summary = [("ok", valid_count, first_valid_id)] if valid_count else []
    return counts_df.union(
        create_literal_df(df.sparkSession, valid_summary, counts_df.schema.toDDL())
    )
