"""Train many regression models from a single scan: one per group or one per requested run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopeworks.functions.arrow import from_matrix
from slopeworks.model import LinearModel
from slopeworks.operators.examples import Examples
from slopeworks.operators.moments import MAX_WIDTH, Moments, moments_table
from slopeworks.sources.folders import Folder, checkpointed
from slopeworks.training.settings import Settings, UpdateRule
from slopeworks.training.summaries import (
    ScanSummary,
    Summary,
    fit_summary,
    summarize_examples,
)
from slopeworks.training.wide_groups import fit_wide_groups

_log = logging.getLogger(__name__)

FIT_COLUMNS = (
    "weights array<double>, intercept double, iterations int, final_loss double"
)
_RUN_COLUMNS = f"setting_id bigint, {FIT_COLUMNS}, reason string, outcome string"

Evaluator = Callable[[np.ndarray, LinearModel], tuple[np.ndarray, LinearModel]]
"""Maps model indices and their stacked weights to the corresponding losses and gradients."""

_SETTING_COLUMNS = {
    "penalty": "penalty",
    "reg_constant": "reg_constant",
    "step_size": "step_size",
    "rate_method": "schedule",
    "decay": "decay",
    "max_iterations": "max_iterations",
    "threshold": "threshold",
}


def fit_per_group(
    examples: Examples, key: str, settings: Settings, min_rows: int = 1
) -> DataFrame:
    """Fit one regression per key with at least ``min_rows`` rows. Each stops independently.

    Rows are aggregated into moments before the shuffle, so skewed groups add no extra cost. Each
    task then trains a batch of groups with vectorized updates. Rows too wide for moments require
    one scan per iteration, regardless of the number of groups.
    """
    if examples.width > MAX_WIDTH:
        return fit_wide_groups(examples, key, settings, min_rows)
    moments_df = moments_table(examples, F.col(key)).where(f"row_count >= {min_rows}")
    width = examples.width

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = fit_batched(Moments.of_batch(batch, width), settings)
            yield pa.record_batch(
                {key: batch["key"], "row_count": batch["row_count"], **fits}
            )

    key_type = moments_df.schema["key"].dataType.simpleString()
    return moments_df.mapInArrow(
        fit_partition, f"{key} {key_type}, row_count bigint, {FIT_COLUMNS}"
    )


def fit_batched(moments: Moments, settings: Settings) -> dict:
    """Fit one regression per group from batched moments and return the ``FIT_COLUMNS``."""

    def evaluate(
        active: np.ndarray, models: LinearModel
    ) -> tuple[np.ndarray, LinearModel]:
        active_moments = (
            moments if len(active) == len(moments.count) else moments[active]
        )
        return active_moments.loss(models), active_moments.gradient(models)

    return minimize_batched(evaluate, len(moments.count), moments.width, settings)


def minimize_batched(
    evaluate: Evaluator, size: int, width: int, settings: Settings
) -> dict:
    """Train ``size`` zero-initialized models that stop independently; return ``FIT_COLUMNS``."""
    if not settings.is_entrywise:
        settings = replace(settings, penalty=_vectorize_update_rule(settings.penalty))
    weights = np.zeros((size, width))
    intercepts = np.zeros(size)
    iterations = np.zeros(size, dtype=np.int32)
    active = np.arange(size)
    losses, gradient = evaluate(active, LinearModel(weights, intercepts))
    for step in range(1, settings.max_iterations + 1):
        model = settings.step(
            LinearModel(weights[active], intercepts[active]), gradient, step
        )
        previous_losses, (new_losses, gradient) = losses[active], evaluate(
            active, model
        )
        weights[active], intercepts[active] = model.weights, model.intercept
        iterations[active], losses[active] = step, new_losses
        if settings.threshold is not None:
            still_active = settings.loss_still_moves(previous_losses, new_losses)
            active = active[still_active]
            gradient = LinearModel(
                gradient.weights[still_active], gradient.intercept[still_active]
            )
            if active.size == 0:
                break
    return {
        "weights": from_matrix(weights),
        "intercept": intercepts,
        "iterations": iterations,
        "final_loss": losses,
    }


def _vectorize_update_rule(rule: UpdateRule) -> UpdateRule:
    return lambda weights, gradients, *args: np.array(
        [rule(w, g, *args) for w, g in zip(weights, gradients)]
    )


def fit_requested_runs(examples: Examples, requests_df: DataFrame) -> DataFrame:
    """Fit one regression on all examples per row of a settings table. Nulls use the defaults.

    Each result row has ``outcome`` set to ``trained`` with a model, or ``refused`` with a
    ``reason``. Narrow examples are scanned once and the runs are parallelized across all cores.
    For wide examples, each run needs the whole cluster, so the runs execute sequentially.
    """
    summary = summarize_examples(examples)
    spark = requests_df.sparkSession
    schema = StructType.fromDDL(_RUN_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def fit_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [
                request | _fit_request(summary, request)
                for request in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(runs, arrow_schema)

    if isinstance(summary, ScanSummary):
        single_row_batches = (
            pa.RecordBatch.from_pylist([row.asDict()])
            for row in requests_df.toLocalIterator()
        )
        run_dfs = (
            checkpointed(spark.createDataFrame(pa.table(run), schema))
            for run in fit_runs(single_row_batches)
        )
        return reduce(DataFrame.union, run_dfs, spark.createDataFrame([], schema))
    num_partitions = spark.sparkContext.defaultParallelism
    return requests_df.repartition(num_partitions, "setting_id").mapInArrow(
        fit_runs, schema
    )


def store_runs(runs: DataFrame, folder: Folder) -> DataFrame:
    """Write runs partitioned by ``outcome``, warn about refused runs, and return trained runs."""
    observation = Observation()
    observed_df = runs.observe(
        observation, F.expr("count_if(outcome = 'refused') AS refused")
    )
    stored_df = folder.publish(observed_df, "outcome")
    if refused_count := observation.get["refused"]:
        _log.warning(
            "%d settings were refused; see %s/outcome=refused",
            refused_count,
            folder.path,
        )
    return stored_df.where("outcome = 'trained'").drop("outcome", "reason")


def load_run(folder: Folder, setting_id: int) -> LinearModel:
    """Load the model that :func:`store_runs` wrote for ``setting_id``, ready for scoring."""
    run = folder.read(_RUN_COLUMNS).where(F.col("setting_id") == setting_id).first()
    if run is None or run.outcome != "trained":
        reason = run.reason if run else "unknown id"
        raise ValueError(f"setting {setting_id} has no model: {reason}")
    return LinearModel.of(run.weights, run.intercept)


def _fit_request(summary: Summary, request: dict) -> dict:
    params = {name: request[column] for column, name in _SETTING_COLUMNS.items()}
    try:
        settings = Settings(
            **{name: value for name, value in params.items() if value is not None}
        )
    except ValueError as error:
        return {"outcome": "refused", "reason": str(error)}
    result = fit_summary(summary, settings)
    return {
        "outcome": "trained",
        "iterations": result.iterations,
        "final_loss": result.loss,
        **result.model.to_dict(),
    }
