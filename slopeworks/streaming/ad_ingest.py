"""Streaming ingestion of advertising CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopeworks.operators.ad_csv import CHANNELS, parse_lines
from slopeworks.operators.ad_reports import LAST_TRAINING_MARKET, split_name
from slopeworks.sources.folders import Folder
from slopeworks.sources.text import number_lines, stream_folder_lines
from slopeworks.streaming.runtime import BatchLog, for_each_batch


class AdCsvIngest:
    """Routes valid lines to ``train`` or ``test``, and invalid lines to ``quarantine``.

    Valid lines are appended as labeled vectors. Each batch is parsed and staged once, then each
    partition is moved into its table unless already present, so a restart never loads duplicates.
    """

    def __init__(
        self,
        folder: Folder,
        file_id_type: str = "string",
        cut: int = LAST_TRAINING_MARKET,
    ):
        self._folder = folder
        self._cut = cut
        key_ddl = f"file_id {file_id_type}, line_no bigint"
        example_ddl = f"{key_ddl}, label double, features array<double>"
        self.train = BatchLog(folder / "train", example_ddl)
        self.test = BatchLog(folder / "test", example_ddl)
        self.quarantine = BatchLog(
            folder / "quarantine", f"{key_ddl}, line string, fault string"
        )
        self._tables = {
            "train": self.train,
            "test": self.test,
            "quarantine": self.quarantine,
        }

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start ingesting a stream with ``file_id``, ``line_no`` and ``line`` columns."""
        return for_each_batch(lines, self._folder / "checkpoint", self.add_batch)

    def watch(self, landing_dir: str) -> StreamingQuery:
        """Start ingesting CSV files as they arrive in ``landing_dir``."""
        return self.start(stream_folder_lines(self._folder.spark, landing_dir))

    def add_batch(self, lines: DataFrame, batch_id: int) -> None:
        target = F.when(F.isnull("fault"), split_name("id", self._cut)).otherwise(
            "quarantine"
        )
        routed_df = (
            parse_lines(number_lines(lines))
            .withColumn("target", target)
            .selectExpr(
                "target",
                "file_id",
                "line_no",
                "if(fault IS NULL, label, NULL) AS label",
                f"if(fault IS NULL, array({', '.join(CHANNELS)}), NULL) AS features",
                "if(fault IS NULL, NULL, line) AS line",
                "fault",
            )
        )
        with self.train.folder.draft() as staging:
            for name, partition in staging.write_parts(routed_df, by="target").items():
                if not self._tables[name].part(batch_id).exists():
                    partition.move_to(self._tables[name].part(batch_id))

    def counts_by_file(self) -> DataFrame:
        """Count ``train_rows``, ``test_rows`` and ``bad_lines`` per file in the stored tables."""
        train_df, test_df, quarantine_df = (
            table.read().selectExpr("file_id", f"'{name}' AS target")
            for name, table in self._tables.items()
        )
        return (
            train_df.union(test_df)
            .union(quarantine_df)
            .groupBy("file_id")
            .agg(
                F.expr("count_if(target = 'train') AS train_rows"),
                F.expr("count_if(target = 'test') AS test_rows"),
                F.expr("count_if(target = 'quarantine') AS bad_lines"),
            )
        )
