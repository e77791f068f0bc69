"""Feature assembly, train/test splitting by market, and score storage for advertising reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.numbers import (
    with_optimizer_barrier,
    is_finite,
    parse_quoted_id,
)
from slopeworks.model import LinearModel
from slopeworks.operators.ad_csv import CHANNELS
from slopeworks.operators.examples import Examples, assemble_features
from slopeworks.operators.scoring import dense_score
from slopeworks.sources.folders import Folder
from slopeworks.sources.keyed_table import KeyedTable

LAST_TRAINING_MARKET = 150
"""Highest market id in the training set. The rest of the 200 markets form the test set."""

ORIGINAL_PRECEDENCE = -(1 << 32)
"""Precedence of an original report, lower than that of any 32-bit revision."""


def with_market_id(reports: DataFrame) -> DataFrame:
    """Add ``market_id`` by unquoting and parsing ``market``; null if it is not an integer."""
    return reports.withColumn(
        "market_id", with_optimizer_barrier(parse_quoted_id("market"))
    )


def market_examples(reports: DataFrame) -> Examples:
    """Build examples with per-channel spend as features, from reports with a valid ``market_id``."""
    return assemble_features(
        with_market_id(reports).where("market_id IS NOT NULL"), CHANNELS
    )


def is_test_market(
    market_id_col: str = "market_id", cut: int = LAST_TRAINING_MARKET
) -> Column:
    return F.expr(f"{market_id_col} > {cut}")


def split_name(
    market_id_col: str = "market_id", cut: int = LAST_TRAINING_MARKET
) -> Column:
    """Return ``train`` for market ids up to and including ``cut``, and ``test`` for higher ids."""
    return F.when(is_test_market(market_id_col, cut), "test").otherwise("train")


def write_split(
    examples: Examples, folder: Folder, cut: int = LAST_TRAINING_MARKET
) -> DataFrame:
    """Write the ``split=train`` and ``split=test`` partitions in one pass and return their rows."""
    columns = ("report_id", "market_id", "label", "features")
    split_df = examples.rows.select(*columns, split_name(cut=cut).alias("split"))
    return folder.publish(split_df, "split")


class ScoreTable:
    """Table holding the score of each report at its highest revision.

    A withdrawn report is kept as a tombstone, so that a late-arriving lower revision cannot
    restore it.
    """

    def __init__(self, folder: Folder, model: LinearModel):
        spend = f"array({', '.join(CHANNELS)})"
        self._score = F.when(is_finite(*CHANNELS), dense_score(model, spend)).alias(
            "score"
        )
        self._table = KeyedTable(
            folder,
            "report_id bigint, precedence bigint, withdrawn boolean, score double",
            self._winners,
            idempotent=True,
        )

    @staticmethod
    def _winners(versions: DataFrame, *group_cols: str) -> DataFrame:
        return versions.groupBy("report_id", *group_cols).agg(
            F.expr("max(precedence) AS precedence"),
            F.expr("max_by(withdrawn, precedence) AS withdrawn"),
            F.expr("max_by(score, precedence) AS score"),
        )

    def create(self, reports: DataFrame) -> None:
        """Initialize the table with the original reports' scores, unless already initialized."""
        originals = reports.select(
            "report_id",
            F.expr(f"{ORIGINAL_PRECEDENCE}L AS precedence"),
            F.expr("false AS withdrawn"),
            self._score,
        )
        self._table.create(self._winners(originals))

    def merge(self, corrections: DataFrame) -> None:
        """Upsert one load per ``received_at`` date. A date may be replayed or arrive in parts."""
        versions = corrections.select(
            "report_id",
            F.expr("bigint(revision) AS precedence"),
            "withdrawn",
            self._score,
            F.expr("string(date(received_at)) AS load"),
        )
        self._table.merge_each(self._winners(versions, "load"), "load")

    def read(self) -> DataFrame:
        revision = (
            f"int(if(precedence = {ORIGINAL_PRECEDENCE}L, 0, precedence)) AS revision"
        )
        return (
            self._table.read()
            .where("NOT withdrawn")
            .selectExpr("report_id", revision, "score")
        )
