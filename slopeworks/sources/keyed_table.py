"""Upserts into a Parquet table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from slopeworks.sources.folders import Folder
from slopeworks.sources.tables import create_literal_df

# Compact once a few loads are pending and their total size reaches a tenth of the snapshot's,
# so the amortized cost of a load is proportional to its own size, not the table's.
MIN_PENDING_LOADS = 4
MAX_PENDING_LOADS = 64
PENDING_RATIO = 0.1

_LOAD_MANIFEST_FILE = "_loads.json"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserting named loads.

    ``combine`` reduces rows to one per key. It must be commutative and associative, like a sum or
    selecting the highest revision. A load then only needs to store its changed keys, and is
    visible as soon as it is written. Merging the same load again is a no-op.
    Set ``idempotent`` if duplicate rows do not affect the result of ``combine``.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        idempotent: bool = False,
    ):
        self.idempotent = idempotent
        self.schema = schema
        self.combine = combine
        self._spark = folder.spark
        self._loads = folder / "loads"
        self._snapshots = folder / "snapshots"

    def create(self, df: DataFrame) -> None:
        """Initialize the table from rows with unique keys, unless a snapshot already exists."""
        if not self._snapshots.names():
            self._write_snapshot(df, covered=[])

    def merge(self, load_id: str, changes: DataFrame) -> None:
        """Upsert the changes, unless this load has already been merged."""
        if not (self._loads / load_id).exists():
            (self._loads / load_id).publish(changes)
            self._compact_if_due()

    def merge_each(self, changes: DataFrame, load_column: str) -> None:
        """Merge one load per value of ``load_column``, in order, scanning ``changes`` only once.

        A load that is resubmitted with different rows is also merged if the table is
        ``idempotent``. Otherwise this raises ``ValueError`` and nothing is merged.
        """
        with self._loads.draft() as staging:
            partitions = staging.write_parts(changes, by=load_column)
            moves = [
                (src, self._place_for(load_id, src))
                for load_id, src in partitions.items()
            ]
            for src, dest in moves:
                if not dest.exists():
                    src.move_to(dest)
                    self._compact_if_due()

    def _place_for(self, load_id: str, src: Folder) -> Folder:
        dest = self._loads / load_id
        if not dest.exists() or (digest := self._digest(src)) == self._digest(dest):
            return dest
        if not self.idempotent:
            raise ValueError(f"load {load_id} was merged before, with other rows")
        return self._loads / f"{load_id}+{digest}"

    def _digest(self, load: Folder) -> str:
        hashes = load.read(self.schema).selectExpr(
            "CAST(xxhash64(*) AS decimal(20)) AS hashed"
        )
        return "-".join(map(str, hashes.selectExpr("count(*)", "sum(hashed)").first()))

    def read(self) -> DataFrame:
        """Return the current rows: the latest snapshot merged with any pending loads."""
        snapshot, pending = self._current()
        paths = [folder.path for folder in [snapshot, *pending] if folder]
        if not paths:
            return create_literal_df(self._spark, [], self.schema)
        df = self._spark.read.schema(self.schema).parquet(*paths)
        return self.combine(df) if pending else df

    def compact(self) -> None:
        """Compact all loads into a new snapshot. Older snapshots are kept for active readers."""
        self._write_snapshot(self.read(), covered=self._loads.names())

    def _current(self) -> tuple[Folder | None, list[Folder]]:
        """Return the latest snapshot and the loads not yet compacted into it."""
        versions = self._snapshots.names()
        snapshot = self._snapshots / versions[-1] if versions else None
        covered = set(snapshot.read_json(_LOAD_MANIFEST_FILE)) if snapshot else set()
        return snapshot, [
            self._loads / load for load in self._loads.names() if load not in covered
        ]

    def _compact_if_due(self) -> None:
        snapshot, pending = self._current()
        if len(pending) >= MIN_PENDING_LOADS and (
            snapshot is None
            or len(pending) >= MAX_PENDING_LOADS
            or sum(load.size() for load in pending) >= PENDING_RATIO * snapshot.size()
        ):
            self.compact()

    def _write_snapshot(self, df: DataFrame, covered: list[str]) -> None:
        version = int(max(self._snapshots.names(), default=0)) + 1
        with (self._snapshots / f"{version:012d}").publishing() as staging:
            staging.write(df)
            staging.write_json(_LOAD_MANIFEST_FILE, covered)
