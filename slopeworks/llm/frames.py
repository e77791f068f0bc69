"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopeworks.operators.examples import is_sampled
from slopeworks.session import preferring
from slopeworks.sources.folders import Folder, workspace

# With a few numeric columns, this many rows produce a broadcast hash table of about 64 MB.
BROADCAST_ROWS = 1_000_000

_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Upstream shuffle files are no longer needed once the DataFrame is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows can be megabytes wide, and by default Parquet only checks buffer sizes every 100 rows.
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
    "parquet.compression.codec.zstd.level": "1",
}


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with ``''``."""
    return docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def materialize(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` under a shared folder and read it back, so that it survives executor loss."""
    table = folder / uuid.uuid4().hex
    with preferring(df.sparkSession, _STORE_SETTINGS):
        table.write(df)
    return table.read(df.schema)


def materialize_result(job: str, df: DataFrame) -> DataFrame:
    """Materialize ``df`` in its own folder so that the job's temporary folder can be deleted."""
    return materialize(df, workspace(df.sparkSession, job))


def hash_sample(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows, selected and ordered by a 64-bit hash.

    Rows are downsampled first, because a plain limit would collect ``size`` rows from every task.
    """
    sampled = df.where(
        is_sampled(hash_col, min((4 * size + 64) / max(df.count(), 1), 1))
    )
    return sampled.distinct().orderBy(hash_col).limit(size)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows.

    Triggers a count and expects a materialized DataFrame with a few numeric columns. Broadcasting
    avoids shuffling the text side of the join. Larger DataFrames fall back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def anti_join_docs(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left anti join ``docs`` to a materialized lookup table on ``doc_id``, keeping all columns."""
    return _join_on_doc_id(docs, lookup, "left_anti")


def semi_join_docs(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left semi join ``docs`` to a materialized lookup table on ``doc_id``, keeping all columns."""
    return _join_on_doc_id(docs, lookup, "left_semi")


def _join_on_doc_id(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(lookup.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)
