"""Directories on the cluster's shared file system, with atomic writes.

Output is staged under a hidden name and then renamed, so readers never see partial results and a
retried job never writes duplicates. Existing paths are never overwritten. Like Spark's own
streaming checkpoints, this requires a file system with atomic renames and one writer at a time.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slopeworks.session import is_local, preferring

# Concurrent writers let a task write to a few partitions without sorting its rows first.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "10"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def require_new(self) -> Folder:
        """Fail fast with ``FileExistsError`` if this path already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        return self

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Fetch all paths as one string; a Py4J call per path would slow down long-running streams.
        statuses = self._files.listStatus(self._location)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        names = (
            path.rpartition("/")[2] for path in listing.mkString("\n").splitlines()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet files under this folder."""
        return self.spark.read.schema(schema).parquet(self.path)

    def write(self, rows: DataFrame, *partition_by: str) -> None:
        """Write Parquet directly to this new folder, which should be at or under a staging path."""
        with preferring(rows.sparkSession, _WRITE_SETTINGS if partition_by else {}):
            rows.write.partitionBy(*partition_by).parquet(self.path)

    def move_to(self, target: Folder) -> Folder:
        target._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")
        return target

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a new hidden sibling path for staging. Anything left there is deleted on exit."""
        parent = self._location.getParent().toString() or "."
        staging = Folder(self.spark, f"{parent}/_draft-{uuid.uuid4().hex}")
        try:
            yield staging
        finally:
            staging._discard()

    def _discard(self) -> None:
        self._files.delete(self._location, True)

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a staging path and atomically rename it to this path if the block succeeds."""
        with self.draft() as staging:
            yield staging
            staging.move_to(self)

    def publish(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Atomically write the rows to this folder, which must not exist, and read them back."""
        with self.require_new().publishing() as staging:
            staging.write(rows, *partition_by)
        return self.read(rows.schema)

    def write_parts(self, rows: DataFrame, by: str) -> dict[str, Folder]:
        """Write the rows partitioned by column ``by`` in one pass; map each value to its folder."""
        self.write(rows, by)
        partitions = {
            unquote(name.removeprefix(f"{by}=")): self / name for name in self.names()
        }
        if _NULL_PARTITION in partitions:
            raise ValueError(f"some rows have no {by}")
        return partitions

    def write_json(self, name: str, document: Any) -> None:
        """Atomically write a small JSON document to this folder."""
        with (self / name).publishing() as staging:
            stream = self._files.create(staging._location, False)
            try:
                stream.write(json.dumps(document).encode())
            finally:
                stream.close()

    def read_json(self, name: str) -> Any:
        stream = self._files.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class CheckpointStore:
    """Stores a job's checkpoints as small JSON documents, ordered by one or more integers.

    If ``history`` is false, a run retains only the last two of the checkpoints it wrote itself.
    """

    def __init__(self, folder: Folder, history: bool = True):
        self.folder = folder
        self._history = history
        self._saved: list[Folder] = []

    def append(self, *position: int, state: dict) -> None:
        filename = "-".join(f"{number:012d}" for number in position) + ".json"
        self.folder.write_json(filename, state)
        if not self._history:
            self._saved.append(self.folder / filename)
            if len(self._saved) > 2:
                self._saved.pop(0)._discard()

    def last(self) -> dict | None:
        """Return the checkpoint with the highest position, or ``None`` if there are none."""
        filenames = self.folder.names()
        return self.folder.read_json(filenames[-1]) if filenames else None

    def read(self, schema: str) -> DataFrame:
        """Read all checkpoints as a DataFrame."""
        return self.folder.spark.read.schema(schema).json(self.folder.create().path)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="slopeworks-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, job_name: str) -> Folder:
    """Return a unique shared folder for one run of a job."""
    return Folder(spark, shared_root(spark)) / f"{job_name}-{uuid.uuid4().hex}"


def temp_folder(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Return a context manager for a temporary shared folder that is deleted on exit."""
    return workspace(spark, "scratch").draft()


@contextmanager
def rolling_store(
    spark: SparkSession, keep: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a loop's DataFrames, retaining only the last ``keep``."""
    with temp_folder(spark) as folder:
        table_dirs: list[Folder] = []

        def materialize(df: DataFrame) -> DataFrame:
            table_dirs.append(folder / uuid.uuid4().hex)
            table_dirs[-1].write(df)
            if len(table_dirs) > keep:
                table_dirs.pop(0)._discard()
            return table_dirs[-1].read(df.schema)

        yield materialize


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to shared storage so that they survive executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()
