"""Size-bounded corpus sharding with extendible hashing, using only the DataFrame API.

A shard holds the rows whose hash starts with its prefix. An oversized bucket splits on the next bit
without affecting other buckets, so as the corpus grows, a row moves only if its own shard
overflows. ``shard_id`` is the prefix with a leading 1 bit: the root is 1, and the children of
shard ``n`` are ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopeworks.llm.frames import broadcast_if_small, materialize_result, materialize
from slopeworks.sources.folders import Folder, temp_folder

HASH_BITS = 62
# The low bits also hash the payload, so that rows with the same key can still be split.
PAYLOAD_BITS = 22
# Number of bucket levels whose sizes are computed in one aggregation pass.
BITS_PER_PASS = 12


@dataclass(frozen=True)
class Sharding:
    """Shards rows by the hash of ``key``, with up to ``max_bytes`` of ``payload`` per shard.

    A null payload counts as zero bytes, and a null key is hashed like any other. A shard is
    ``oversized`` only if it cannot be split: it holds a single row or duplicates of one row. All
    rows and columns are preserved.
    """

    max_bytes: int = 16 << 20
    key: str = "doc_id"
    payload: str = "text"

    def __post_init__(self):
        if self.max_bytes < 1:
            raise ValueError("max_bytes must be positive")

    def directory(self, docs: DataFrame) -> DataFrame:
        """Return each shard with its ``depth``, ``prefix``, ``shard_rows`` and ``shard_bytes``.

        The prefixes cover the whole hash space, so shards may be empty. Empty input has one shard.
        """
        shard_dfs = []
        with temp_folder(docs.sparkSession) as folder:
            size = F.coalesce(F.octet_length(self.payload), F.lit(0))
            pending = materialize(docs.select(self._path(), size.alias("size")), folder)
            for min_depth in range(0, HASH_BITS, BITS_PER_PASS):
                max_depth = min(min_depth + BITS_PER_PASS, HASH_BITS)
                buckets = materialize(
                    self._buckets(pending, min_depth, max_depth), folder
                )
                nodes = buckets.where(f"splits AND depth < {max_depth}").selectExpr(
                    "explode(array(2 * shard_id, 2 * shard_id + 1)) AS shard_id"
                )
                if min_depth == 0:
                    nodes = nodes.union(docs.sparkSession.range(1, 2, numPartitions=1))
                shard_dfs.append(
                    nodes.join(buckets, "shard_id", "left").where("splits IS NOT TRUE")
                )
                overflowing = buckets.where(f"splits AND depth = {max_depth}")
                if overflowing.isEmpty():
                    break
                join_cond = _bucket_at_depth(max_depth) == overflowing["shard_id"]
                pending = materialize(
                    pending.join(overflowing, join_cond, "left_semi"), folder
                )
            directory = reduce(DataFrame.union, shard_dfs).selectExpr(
                "shard_id",
                "length(bin(shard_id)) - 1 AS depth",
                "substring(bin(shard_id), 2) AS prefix",
                "coalesce(shard_rows, 0) AS shard_rows",
                "coalesce(shard_bytes, 0) AS shard_bytes",
                f"coalesce(shard_bytes, 0) > {self.max_bytes} AS oversized",
            )
            return materialize_result("shard-directory", directory)

    def assign(self, docs: DataFrame, directory: DataFrame) -> DataFrame:
        """Add a ``shard_id`` column, replacing any existing column with that name."""
        num_shards, max_depth = directory.selectExpr("count(*)", "max(depth)").first()
        # Cap the slot table size. Deeper shards share a slot and are matched on the remaining bits.
        bits = min(max_depth, num_shards.bit_length() + 1)
        slot_range = f"sequence(shard_id << ({bits} - depth), ((shard_id + 1) << ({bits} - depth)) - 1)"
        shared_slot = f"array(shiftright(shard_id, depth - {bits}))"
        slots = directory.selectExpr(
            "shard_id",
            "depth",
            f"explode(if(depth <= {bits}, {slot_range}, {shared_slot})) AS slot",
        )
        columns = [
            docs[f"`{name}`"] for name in docs.columns if name.lower() != "shard_id"
        ]
        rows = docs.select(F.struct(*columns).alias("row"), self._path())
        join_cond = (_bucket_at_depth(bits) == F.col("slot")) & (
            _bucket_at_depth("depth") == F.col("shard_id")
        )
        return rows.join(broadcast_if_small(slots), join_cond).select(
            "row.*", "shard_id"
        )

    def write(self, docs: DataFrame, folder: Folder) -> tuple[DataFrame, DataFrame]:
        """Write one Parquet file per shard, plus the shard directory, to a new folder.

        Returns the rows and the directory, read back from storage.
        """
        folder.require_new()
        directory = self.directory(docs)
        rows = self.assign(docs, directory)
        # Shard ids at one depth are consecutive, so they balance partitions better than a hash.
        partitioned = rows.repartitionById(
            directory.count(), F.expr(f"int(shard_id % {1 << 31})")
        )
        with folder.publishing() as staging:
            (staging / "shards").write(
                partitioned.sortWithinPartitions("shard_id", self.key), "shard_id"
            )
            (staging / "directory").write(directory)
        return (folder / "shards").read(rows.schema), (folder / "directory").read(
            directory.schema
        )

    def _path(self) -> Column:
        """Return the row hash with a leading 1 bit, which is its bucket id at maximum depth."""
        key_hash = F.shiftrightunsigned(
            F.xxhash64(self.key), 64 - HASH_BITS + PAYLOAD_BITS
        )
        payload_hash = F.shiftrightunsigned(
            F.xxhash64(self.key, self.payload), 64 - PAYLOAD_BITS
        )
        return (
            F.shiftleft(key_hash, PAYLOAD_BITS) + payload_hash + (1 << HASH_BITS)
        ).alias("path")

    def _buckets(self, rows: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
        """Compute the size and ``splits`` flag of each bucket in an inclusive range of depths."""
        leaf_stats = rows.groupBy(_bucket_at_depth(max_depth).alias("cell")).agg(
            F.expr("count(*) AS n"),
            F.expr("sum(size) AS size"),
            F.expr("min(path) AS low"),
            F.expr("max(path) AS high"),
        )
        return (
            leaf_stats.withColumn(
                "depth", F.expr(f"explode(sequence({min_depth}, {max_depth}))")
            )
            .groupBy(
                F.expr(f"cell >> ({max_depth} - depth)").alias("shard_id"), "depth"
            )
            .agg(
                F.expr("sum(n) AS shard_rows"),
                F.expr("sum(size) AS shard_bytes"),
                F.expr(
                    f"sum(size) > {self.max_bytes} AND min(low) < max(high) AS splits"
                ),
            )
        )


def _bucket_at_depth(depth: int | str) -> Column:
    return F.expr(f"path >> ({HASH_BITS} - {depth})")
