"""End-to-end advertising regression: parse CSV lines, fit a model and compute its holdout error."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.operators.ad_csv import CHANNELS, get_invalid_lines, parse_lines
from slopeworks.operators.ad_reports import LAST_TRAINING_MARKET, split_name
from slopeworks.operators.examples import Examples, NoExamplesError
from slopeworks.operators.moments import compute_moments_by_key
from slopeworks.sources.folders import Folder
from slopeworks.sources.tables import create_literal_df
from slopeworks.training.descent import fit_moments
from slopeworks.training.settings import Settings

_log = logging.getLogger(__name__)

AD_SETTINGS = Settings(step_size=0.0001, max_iterations=1000, threshold=0.001)
"""The step size is small because the spend features are unscaled."""

TEST_MARKETS = 50
"""The fixed divisor of the holdout error."""


def run_ad_regression(
    lines: DataFrame,
    quarantine: Folder,
    strict: bool = False,
    settings: Settings = AD_SETTINGS,
    last_training_market: int = LAST_TRAINING_MARKET,
) -> DataFrame:
    """Train on markets up to ``last_training_market``, test on the rest and return one result row.

    ``holdout_loss`` is the mean squared loss on the test set. ``holdout_error`` evaluates only the
    channel weights: it is the total loss without the intercept, divided by ``TEST_MARKETS``.

    Training and evaluation share a single scan. If it finds invalid lines, a second scan writes
    them to ``quarantine``, after which a ``strict`` run raises ``ValueError``.
    """
    quarantine.require_new()
    spend_sql = ", ".join(f"if(fault IS NULL, {channel}, 0D)" for channel in CHANNELS)
    rows = parse_lines(lines).selectExpr(
        "id",
        "fault",
        f"array({spend_sql}) AS features",
        "if(fault IS NULL, label, 0D) AS label",
    )
    split_key = F.when(
        F.isnull("fault"), split_name("id", last_training_market)
    ).otherwise("bad")
    moments_by_split = compute_moments_by_key(Examples(rows, len(CHANNELS)), split_key)

    invalid_count = moments_by_split["bad"].count if "bad" in moments_by_split else 0
    if invalid_count:
        quarantine.publish(get_invalid_lines(lines))
        message = f"{invalid_count} lines cannot be read; see {quarantine.path}"
        if strict:
            raise ValueError(message)
        _log.warning(message)
    if "train" not in moments_by_split or "test" not in moments_by_split:
        raise NoExamplesError("test" if "train" in moments_by_split else "training")

    train_moments = moments_by_split["train"]
    test_moments = moments_by_split["test"]
    result = fit_moments(train_moments, settings)
    model = result.model
    holdout_error = (
        test_moments.loss(model.without_intercept()) * test_moments.count / TEST_MARKETS
    )
    counts = (train_moments.count, test_moments.count, invalid_count, result.iterations)
    return create_literal_df(
        lines.sparkSession,
        [
            (
                *counts,
                *model.weights,
                model.intercept,
                test_moments.loss(model),
                holdout_error,
            )
        ],
        "train_rows bigint, test_rows bigint, bad_lines bigint, iterations int,"
        " w_tv double, w_radio double, w_newspaper double, intercept double,"
        " holdout_loss double, holdout_error double",
    )
