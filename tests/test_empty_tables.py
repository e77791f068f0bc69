"""Test that jobs given empty input return no rows, return nulls or raise NoExamplesError."""

import pytest

from slopeworks.cli import JOBS
from slopeworks.operators.examples import NoExamplesError
from slopeworks.plans import advertising, evaluation, texts
from slopeworks.sources.tables import SCHEMAS
from tests.support import collect_sorted_rows, write_rows

FIT_JOBS = {name for name in JOBS if name.startswith("fit_")} - {"fit_per_advertiser"}
JOBS_REQUIRING_EXAMPLES = FIT_JOBS | {
    "ad_channel_selection",
    "ad_influential_reports",
    "ad_least_squares",
    "ad_regression_job",
    "classifier_holdout_metrics",
    "cross_validate_l2",
    "feature_correlations",
    "feature_importance",
    "grid_search_holdout",
    "l1_regularization_path",
    "mean_gradient",
    "mean_gradient_sparse",
    "mean_loss",
    "prediction_intervals",
    "retrain_and_promote",
    "step_size_sweep",
    "wide_regression_job",
}
JOBS_RETURNING_NULLS = {"holdout_loss", "sampled_gradient"}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory, awkward_tables):
    """Create a dataset in which only the stored model and settings tables have rows."""
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        if name in ("weight_vectors", "solver_settings"):
            (folder / f"{name}.parquet").symlink_to(awkward_tables / f"{name}.parquet")
        else:
            write_rows(folder / f"{name}.parquet", [], schema)
    return str(folder)


@pytest.mark.parametrize("name", sorted(JOBS_REQUIRING_EXAMPLES))
def test_job_raises_without_examples(spark, empty_tables, name):
    with pytest.raises(NoExamplesError):
        JOBS[name](spark, empty_tables)


@pytest.mark.parametrize(
    "name", sorted(set(JOBS) - JOBS_REQUIRING_EXAMPLES - JOBS_RETURNING_NULLS)
)
def test_job_returns_no_rows(spark, empty_tables, name):
    assert JOBS[name](spark, empty_tables).collect() == []


def test_holdout_loss_is_null_for_empty_test_set(spark, empty_tables):
    assert advertising.holdout_loss(spark, empty_tables).first()[:2] == (0, None)


def test_sampled_gradient_is_null_for_empty_sample(spark, empty_tables):
    actual = collect_sorted_rows(evaluation.sampled_gradient(spark, empty_tables))
    assert actual == [(index, 0, None) for index in range(-1, 20)]


def test_text_regression_with_empty_vocabulary_fits_only_intercept(spark, tmp_path):
    rows = [(1, 2.0, "rare"), (2, 6.0, None)]
    write_rows(tmp_path / "labeled_lines.parquet", rows, SCHEMAS["labeled_lines"])
    actual = collect_sorted_rows(texts.fit_text_regression(spark, str(tmp_path)))
    assert actual == [("(intercept)", 4 * (1 - 0.5**10))]
