"""Test every job with an exact result against its DuckDB reference query."""

import re

import pytest

from slopeworks.plans import (
    advertising,
    advertising_sql,
    evaluation,
    evaluation_sql,
    fitting,
    fitting_sql,
    preparation,
    preparation_sql,
    streams,
    streams_sql,
    texts,
    texts_sql,
    tuning,
    tuning_sql,
)
from tests.support import assert_same_table, run_sql

SQL_BY_JOB = {
    advertising.ad_regression_job: advertising_sql.AD_REGRESSION,
    advertising.ad_csv_load: advertising_sql.VALID_CSV_ROWS,
    advertising.ad_csv_validate: advertising_sql.CSV_ERRORS_BY_FILE,
    advertising.ad_holdout_split: advertising_sql.REPORTS_BY_SPLIT,
    advertising.ad_holdout_loss_by_model: advertising_sql.HOLDOUT_LOSS_BY_MODEL,
    advertising.ad_score_upsert: advertising_sql.CURRENT_REPORT_SCORES,
    advertising.ad_refit_on_corrections: advertising_sql.MODEL_PER_LOAD,
    advertising.ad_least_squares: advertising_sql.LEAST_SQUARES,
    advertising.ad_channel_selection: advertising_sql.LOSS_BY_CHANNEL_SUBSET,
    advertising.ad_learning_curve: advertising_sql.LEARNING_CURVE,
    advertising.fit_per_advertiser: advertising_sql.MODEL_PER_ADVERTISER,
    advertising.step_size_sweep: advertising_sql.LOSS_BY_STEP_SIZE,
    advertising.fit_custom_prediction: advertising_sql.POISSON_WEIGHTS,
    advertising.parse_quoted_id: advertising_sql.MARKET_SPELLINGS,
    advertising.holdout_loss: advertising_sql.LOSS_PER_TEST_MARKET,
    advertising.ad_influential_reports: advertising_sql.INFLUENTIAL_REPORTS,
    advertising.fit_estimator: advertising_sql.TEST_MARKET_PREDICTIONS,
    preparation.validate_examples: preparation_sql.VALIDATION_COUNTS,
    preparation.densify_vectors: preparation_sql.DENSIFIED_ENTRIES,
    preparation.feature_summary: preparation_sql.FEATURE_SUMMARY,
    preparation.feature_correlations: preparation_sql.FEATURE_CORRELATIONS,
    evaluation.predict_dense: evaluation_sql.DENSE_PREDICTIONS,
    evaluation.predict_sparse: evaluation_sql.SPARSE_PREDICTIONS,
    evaluation.mean_loss: evaluation_sql.LOSS_BY_MODEL,
    evaluation.mean_gradient: evaluation_sql.DENSE_GRADIENT,
    evaluation.mean_gradient_sparse: evaluation_sql.SPARSE_GRADIENT,
    evaluation.high_loss_rows: evaluation_sql.HIGH_LOSS_ROWS,
    evaluation.error_metrics_by_source: evaluation_sql.ERRORS_BY_SOURCE,
    evaluation.calibration_by_decile: evaluation_sql.CALIBRATION_BY_DECILE,
    fitting.fit_from_settings: fitting_sql.WEIGHTS_BY_SETTING,
    fitting.fit_one_step: fitting_sql.WEIGHTS_AFTER_ONE_STEP,
    fitting.fit_fixed_iterations: fitting_sql.UNPENALIZED_WEIGHTS,
    fitting.fit_until_converged: fitting_sql.CONVERGED_WEIGHTS,
    fitting.fit_l2: fitting_sql.RIDGE_WEIGHTS,
    fitting.fit_l1: fitting_sql.LASSO_WEIGHTS,
    fitting.fit_elastic_net: fitting_sql.ELASTIC_NET_WEIGHTS,
    fitting.fit_nonnegative: fitting_sql.NONNEGATIVE_WEIGHTS,
    fitting.fit_warm_start: fitting_sql.WARM_STARTED_WEIGHTS,
    fitting.fit_schedules: fitting_sql.WEIGHTS_BY_SCHEDULE,
    fitting.fit_resume_after_stop: fitting_sql.WEIGHTS_AT_STOP_AND_END,
    fitting.fit_standardized: fitting_sql.STANDARDIZED_WEIGHTS,
    fitting.fit_sparse_l2: fitting_sql.SPARSE_RIDGE_WEIGHTS,
    fitting.fit_sparse_l1: fitting_sql.SPARSE_LASSO_WEIGHTS,
    fitting.fit_mixed_vectors: fitting_sql.MIXED_VECTOR_WEIGHTS,
    fitting.fit_logistic_loss: fitting_sql.LOGISTIC_WEIGHTS,
    fitting.fit_hinge_loss: fitting_sql.HINGE_WEIGHTS,
    fitting.fit_huber_loss: fitting_sql.HUBER_WEIGHTS,
    fitting.fit_one_vs_rest: fitting_sql.BEST_CLASS_PER_VECTOR,
    fitting.fit_sparse_logistic: fitting_sql.SPARSE_LOGISTIC_WEIGHTS,
    fitting.fit_saturating_response: fitting_sql.SATURATING_WEIGHTS,
    tuning.prediction_intervals: tuning_sql.SCORES_WITH_INTERVALS,
    tuning.grid_search_holdout: tuning_sql.RANKED_GRID,
    tuning.cross_validate_l2: tuning_sql.LOSS_BY_FOLD,
    tuning.walk_forward_backtest: tuning_sql.NEXT_DAY_LOSS,
    tuning.l1_regularization_path: tuning_sql.LASSO_PATH,
    tuning.fit_loss_history: tuning_sql.LOSS_HISTORY,
    tuning.retrain_and_promote: tuning_sql.PROMOTION,
    tuning.classifier_holdout_metrics: tuning_sql.CLASSIFIER_METRICS,
    tuning.weight_drift_by_day: tuning_sql.WEIGHTS_PER_DAY,
    tuning.feature_importance: tuning_sql.FEATURE_ABLATION_LOSS,
    texts.word_count_job: texts_sql.WORD_COUNTS_WITH_EMPTY,
    texts.tokenize_lines: texts_sql.WORD_POSITIONS,
    texts.word_count_merge: texts_sql.WORD_COUNTS_WITH_DAYS,
    texts.top_words_by_collection: texts_sql.TOP_WORDS_BY_COLLECTION,
    texts.word_vocabulary: texts_sql.VOCABULARY_BY_FREQUENCY,
    texts.word_share_shift: texts_sql.WORD_SHARE_RATIOS,
    texts.word_count_vectors: texts_sql.WORD_COUNT_VECTORS,
    texts.fit_text_regression: texts_sql.WEIGHT_PER_WORD,
    texts.tokenize_keep_empty: texts_sql.WORD_POSITIONS_WITH_EMPTY,
    streams.stream_word_count_job: streams_sql.WORD_TOTALS,
    streams.stream_running_count: streams_sql.RUNNING_COUNTS,
    streams.stream_word_count_restart: streams_sql.TOTALS_AT_STOP_AND_END,
    streams.stream_word_count_once: streams_sql.DEDUPLICATED_WORD_TOTALS,
    streams.stream_word_count_upsert: streams_sql.TOTALS_WITH_INITIAL_STATE,
    streams.stream_word_count_hourly: streams_sql.HOURLY_WORD_COUNTS,
    streams.stream_top_words: streams_sql.TOP_WORDS_BY_WINDOW,
    streams.stream_ad_csv_ingest: streams_sql.CSV_ROUTES_BY_FILE,
    streams.stream_predict: streams_sql.SCORES_BY_LIVE_MODEL,
    streams.stream_loss_monitor: streams_sql.LOSS_BY_HOUR,
    streams.stream_online_fit: streams_sql.WEIGHTS_BY_DAY,
}


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame collected, checkpointed or written in a test."""
    df_class = type(spark.range(0))
    captured_plans = []

    def with_plan_capture(action):
        def wrapper(df, *args):
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    for name in ("collect", "toArrow", "checkpoint"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return captured_plans


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, plans, job):
    expected = run_sql(SQL_BY_JOB[job], tables)
    assert expected.num_rows > 0
    assert_same_table(job(spark, str(tables)).toArrow(), expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_word_count_job,
        streams.stream_running_count,
        streams.stream_word_count_once,
        streams.stream_word_count_upsert,
        streams.stream_ad_csv_ingest,
        streams.stream_predict,
        streams.stream_loss_monitor,
    ],
    ids=lambda job: job.__name__,
)
def test_stream_matches_reference_sql_with_one_microbatch_per_file(
    spark, monkeypatch, folder, awkward_tables, job
):
    monkeypatch.setattr("slopeworks.sources.tables.BYTES_PER_TASK", 1)
    monkeypatch.setattr(streams, "workspace", lambda session, name: folder)
    actual = job(spark, str(awkward_tables)).toArrow()
    assert (folder / "checkpoint" / "commits").names() == ["0", "1", "2"]
    assert_same_table(actual, run_sql(SQL_BY_JOB[job], awkward_tables))
