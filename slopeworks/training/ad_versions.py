"""Versioned advertising regression models, refitted for each daily load of report corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopeworks.operators.ad_csv import CHANNELS, NUMERIC_FIELDS
from slopeworks.operators.ad_reports import ORIGINAL_PRECEDENCE
from slopeworks.operators.examples import Examples, assemble_features
from slopeworks.operators.moments import Moments, compute_moments_by_key
from slopeworks.sources.folders import Folder, CheckpointStore
from slopeworks.training.ad_regression import AD_SETTINGS
from slopeworks.training.descent import fit_moments
from slopeworks.training.settings import Settings

LOADS_PER_SCAN = 32

_VERSION_SCHEMA = (
    "as_of date, train_rows bigint, iterations int, w_tv double, w_radio double,"
    " w_newspaper double, intercept double, final_loss double"
)


class ModelVersions:
    """Stores one model per ``received_at`` date, trained on the reports as of that date.

    Each model is fitted on a point-in-time snapshot rather than by subtracting old values from a
    running sum, so a corrected outlier has no effect on later versions.
    """

    def __init__(self, folder: Folder, settings: Settings = AD_SETTINGS):
        self._journal = CheckpointStore(folder)
        self._settings = settings

    def update(self, reports: DataFrame, corrections: DataFrame) -> None:
        """Add a model version for each new daily load in the full history of ``corrections``.

        Loads that already have a version are skipped. Raises ``ValueError`` if such a load has
        changed since its version was stored.
        """
        dated_corrections = corrections.withColumn("day", F.expr("date(received_at)"))
        distinct_revisions = dated_corrections.select(
            "day", "report_id", "revision"
        ).distinct()
        digests = dict(
            distinct_revisions.groupBy("day")
            .agg(F.bit_xor(F.xxhash64(*distinct_revisions.columns)))
            .collect()
        )
        stored_digests = dict(self._journal.read("as_of date, digest bigint").collect())
        if changed_days := [
            day
            for day in digests
            if stored_digests.get(day, digests[day]) != digests[day]
        ]:
            raise ValueError(
                f"the load of {min(changed_days)} has changed since its model was stored"
            )
        new_days = sorted(digests.keys() - stored_digests.keys())
        examples = _build_report_history(reports, dated_corrections)
        for days in (
            new_days[i : i + LOADS_PER_SCAN]
            for i in range(0, len(new_days), LOADS_PER_SCAN)
        ):
            date_literals = ", ".join(f"DATE '{day}'" for day in days)
            validity_predicate = "as_of -> (as_of < day OR as_of >= until) IS NOT TRUE"
            moments_by_day = compute_moments_by_key(
                examples,
                F.expr(f"filter(array({date_literals}), {validity_predicate})"),
            )
            for day in days:
                state = {
                    "digest": digests[day],
                    **self._version(day, moments_by_day.get(day)),
                }
                self._journal.append(day.toordinal(), state=state)

    def _version(self, day: date, train_moments: Moments | None) -> dict:
        if train_moments is None:
            return {"as_of": day.isoformat(), "train_rows": 0}
        result = fit_moments(train_moments, self._settings)
        return {
            "as_of": day.isoformat(),
            "train_rows": train_moments.count,
            "iterations": result.iterations,
            **{
                f"w_{channel}": weight
                for channel, weight in zip(CHANNELS, result.model.weights)
            },
            "intercept": result.model.intercept,
            "final_loss": result.loss,
        }

    def read(self) -> DataFrame:
        """Return all model versions with a non-empty training set."""
        return self._journal.read(_VERSION_SCHEMA).where("train_rows > 0")


def _build_report_history(reports: DataFrame, corrections: DataFrame) -> Examples:
    """Return valid report versions, each effective over ``[day, until)``. Null means unbounded."""
    numeric_columns = ", ".join(NUMERIC_FIELDS)
    original_expr = f"struct({ORIGINAL_PRECEDENCE}L AS revision, false AS withdrawn, {numeric_columns}) AS state"
    correction_expr = (
        f"struct(bigint(revision) AS revision, withdrawn, {numeric_columns})"
    )
    states = reports.selectExpr("report_id", "date(NULL) AS day", original_expr).union(
        corrections.selectExpr("report_id", "day", correction_expr)
    )
    daily_states = states.groupBy("report_id", "day").agg(F.max("state").alias("state"))
    report_window = Window.partitionBy("report_id").orderBy("day")
    history = daily_states.withColumns(
        {
            "until": F.lead("day").over(report_window),
            "state": F.max("state").over(report_window),
        }
    )
    return assemble_features(
        history.select("day", "until", "state.*").where("NOT withdrawn"), CHANNELS
    )
