"""Online training on one stream, and serving the latest model on another."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slopeworks.model import LinearModel
from slopeworks.operators.examples import Examples
from slopeworks.operators.scoring import predict
from slopeworks.sources.folders import Folder, CheckpointStore
from slopeworks.streaming.runtime import BatchLog, for_each_batch
from slopeworks.training.settings import Settings
from slopeworks.training.summaries import Summary, summarize_by_key

_HISTORY_SCHEMA = (
    "batch bigint, step int, batch_day date, batch_rows bigint, loss_before double,"
    " model struct<weights: array<double>, intercept: double>"
)


class OnlineTrainer:
    """Takes one gradient step per ``arrived_at`` date, evaluating on that day's rows first.

    Batch boundaries may fall anywhere. The latest day's loss and gradient sums are checkpointed
    with the model it started from, so further rows for that day revise its step instead of adding
    another. Every checkpointed step publishes its model. Rows dated before the latest day of an
    earlier batch are stored separately as late data.
    """

    def __init__(self, folder: Folder, settings: Settings):
        self._checkpoint = folder / "checkpoint"
        self._journal = CheckpointStore(folder / "steps")
        self._late = BatchLog(folder / "late", "arrived_at timestamp_ntz, label double")
        self._settings = settings

    def start(self, examples: Examples) -> StreamingQuery:
        return for_each_batch(
            examples.rows.select("arrived_at", "label", "features"),
            self._checkpoint,
            lambda df, batch_id: self.add_batch(Examples(df, examples.width), batch_id),
        )

    def add_batch(self, examples: Examples, batch_id: int) -> None:
        state = self._journal.last()
        # A retried batch may be partly checkpointed. Reuse its cutoff so the rest is not late.
        cutoff = (
            state["first_open" if state["batch"] == batch_id else "batch_day"]
            if state
            else ""
        )
        has_late_rows = False
        for date, summary in summarize_by_key(examples, F.expr("date(arrived_at)")):
            day = date.isoformat() if date else ""
            if not day or day < cutoff:
                has_late_rows = True
            elif not state or (batch_id, day) > (state["batch"], state["batch_day"]):
                state = self._step(state, day, summary) | {
                    "batch": batch_id,
                    "first_open": cutoff,
                }
                self._journal.append(batch_id, state["step"], state=state)
        if has_late_rows:
            is_on_time = f"string(date(arrived_at)) >= '{cutoff}'"
            self._late.append(
                examples.rows.where(f"({is_on_time}) IS NOT TRUE"), batch_id
            )

    def _step(self, state: dict | None, day: str, stats: Summary) -> dict:
        if state is None:
            step = 1
            base = LinearModel.zeros(stats.width)
            sums = 0.0
        elif day > state["batch_day"]:
            step = state["step"] + 1
            base = LinearModel.of(**state["model"])
            sums = 0.0
        else:
            step = state["step"]
            base = LinearModel.of(**state["before"])
            sums = state["sums"]
        gradient = stats.gradient(base)
        sums = (
            stats.count
            * np.r_[gradient.weights, gradient.intercept, stats.loss(base), 1]
            + sums
        )
        *weight_grads, intercept_grad, loss, _ = sums / sums[-1]
        updated = self._settings.step(
            base, LinearModel.of(weight_grads, intercept_grad), step
        )
        return {
            "step": step,
            "batch_day": day,
            "batch_rows": int(sums[-1]),
            "loss_before": loss,
            "model": updated.to_dict(),
            "before": base.to_dict(),
            "sums": sums.tolist(),
        }

    def set_aside(self) -> DataFrame:
        """Return rows that arrived too late for their day's step or have a null ``arrived_at``."""
        folder = self._late.folder
        return (
            folder.spark.read.parquet(folder.path)
            if folder.names()
            else self._late.read()
        )

    def published(self) -> tuple[int, LinearModel] | None:
        """Return the latest step number and its model, or ``None`` before the first step."""
        state = self._journal.last()
        return (state["step"], LinearModel.of(**state["model"])) if state else None

    def history(self) -> DataFrame:
        """Return each step's day, row count, pre-update loss, and updated weights and intercept."""
        columns = "batch_day, batch_rows, loss_before, model.*"
        final = F.expr(f"max_by(struct({columns}), batch) AS final")
        return (
            self._journal.read(_HISTORY_SCHEMA)
            .groupBy("step")
            .agg(final)
            .select("step", "final.*")
        )


class LatestModelScorer:
    """Scores each batch of a stream with a trainer's latest published model.

    The scorer and trainer share only the trainer's folder, so they can run in separate
    applications. Rows that arrive before the first model are kept, with null step, score and loss.
    """

    def __init__(self, folder: Folder, trainer: OnlineTrainer):
        self._checkpoint = folder / "checkpoint"
        self._trainer = trainer
        schema = "example_id bigint, model_step int, score double, loss double"
        self._scores = BatchLog(folder / "scores", schema)

    def start(self, examples: DataFrame) -> StreamingQuery:
        input_df = examples.select("example_id", "label", "features")
        return for_each_batch(input_df, self._checkpoint, self.add_batch)

    def add_batch(self, examples: DataFrame, batch_id: int) -> None:
        if published := self._trainer.published():
            step, model = published
            df = predict(examples, model)
            columns = (f"{step} AS model_step", "score", "loss")
        else:
            df = examples
            columns = (
                "int(NULL) AS model_step",
                "double(NULL) AS score",
                "double(NULL) AS loss",
            )
        self._scores.append(df.selectExpr("example_id", *columns), batch_id)

    def scores(self) -> DataFrame:
        return self._scores.read().drop("batch")
