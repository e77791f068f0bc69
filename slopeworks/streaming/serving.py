"""Scoring and monitoring streams of dense examples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopeworks.functions.clock import truncate_to_hour
from slopeworks.model import LinearModel
from slopeworks.operators.examples import Examples
from slopeworks.operators.live_models import score_with_live_model
from slopeworks.operators.metrics import ERROR, SQUARED_LOSS
from slopeworks.operators.scoring import scored
from slopeworks.sources.folders import Folder
from slopeworks.streaming.runtime import BatchLog, UpsertLog, for_each_batch


class LiveModelScorer:
    """Appends a score for each example, using the model that was live at its event time."""

    def __init__(self, folder: Folder):
        self._checkpoint = folder / "checkpoint"
        self._log = BatchLog(
            folder / "scores", "example_id bigint, model_id bigint, score double"
        )

    def start(
        self, examples: DataFrame, read_models: Callable[[], DataFrame], width: int
    ) -> StreamingQuery:
        """Start scoring, reloading the models for every batch.

        Event time is ``observed_at``, falling back to ``arrived_at`` when it is null.
        """

        def score_batch(df: DataFrame, batch_id: int) -> None:
            event_time = "coalesce(observed_at, arrived_at)"
            scores = score_with_live_model(
                df, read_models(), width, event_time, "example_id"
            )
            self._log.append(scores.select("example_id", "model_id", "score"), batch_id)

        input_df = examples.select(
            "example_id", "observed_at", "arrived_at", "features"
        )
        return for_each_batch(input_df, self._checkpoint, score_batch)

    def scores(self) -> DataFrame:
        return self._log.read().drop("batch")


class LossMonitor:
    """Tracks a model's mean loss and bias per hour of ``observed_at``.

    The state is only three sums per hour, so no watermark is needed: however late a row arrives,
    its hour is re-emitted with updated metrics.
    """

    def __init__(self, folder: Folder):
        self._checkpoint = folder / "checkpoint"
        schema = (
            "hour_start timestamp_ntz, row_count bigint, mean_loss double, bias double"
        )
        self.updates = UpsertLog(folder / "updates", schema, "hour_start")

    def start(self, examples: Examples, model: LinearModel) -> StreamingQuery:
        scored_df = scored(examples.where("observed_at IS NOT NULL"), model)
        hourly_metrics = scored_df.groupBy(
            truncate_to_hour("observed_at").alias("hour_start")
        ).agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"avg({SQUARED_LOSS}) AS mean_loss"),
            F.expr(f"avg({ERROR}) AS bias"),
        )
        return for_each_batch(hourly_metrics, self._checkpoint, self.updates.append)

    def hours(self) -> DataFrame:
        return self.updates.latest()
