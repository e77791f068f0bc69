"""DuckDB SQL for the expected results of the advertising jobs."""

from __future__ import annotations

from itertools import combinations

from slopeworks.plans.shared_sql import (
    CSV_CTE,
    MEAN_LOSS,
    SCORE,
    descent,
    models,
    build_query,
    parse_quoted_id,
)

_CHANNELS = ("tv", "radio", "newspaper")

_ADS_CTE = f"""ads AS MATERIALIZED (
    SELECT *, row_number() OVER () AS place, {parse_quoted_id("market")} AS market_id,
           [tv, radio, newspaper] AS x, label AS y
    FROM ad_reports
    WHERE isfinite(tv) AND isfinite(radio) AND isfinite(newspaper) AND isfinite(label))"""


def _descent_until_converged(**kwargs: str) -> str:
    return descent(
        "0.0001 / sqrt(t)", width=3, steps="1000", threshold="0.001", **kwargs
    )


def _residuals(target: str, regressors: tuple[str, ...]) -> str:
    """Build a subquery with ``e``, the least-squares residual of ``target`` on ``regressors``.

    The fit uses only the training rows. Each regressor in turn is projected out of the remaining
    columns (Gram-Schmidt), which avoids matrix inversion. Assumes a unique solution.
    """
    passthrough_cols = "place, report_id, trains, label"
    columns = [*regressors, target]
    ctes = [
        "left0 AS (SELECT *, 1e0 AS intercept, market_id <= 150 AS trains FROM ads)"
    ]
    for i, pivot in enumerate(regressors):
        residual_exprs = ", ".join(
            f"{name} - {pivot} * (SELECT sum({name} * {pivot}) / sum({pivot} * {pivot})"
            f" FROM left{i} WHERE trains) AS {name}"
            for name in columns[i + 1 :]
        )
        ctes.append(
            f"left{i + 1} AS MATERIALIZED (SELECT {passthrough_cols}, {residual_exprs} FROM left{i})"
        )
    return f"({build_query(*ctes, f'SELECT {passthrough_cols}, {target} AS e FROM left{len(regressors)}')})"


AD_REGRESSION = build_query(
    CSV_CTE,
    _descent_until_converged(
        train="SELECT 0 AS run, x, y FROM csv WHERE fault IS NULL AND id <= 150"
    ),
    f"""SELECT row_count AS train_rows, count(*) AS test_rows,
               (SELECT count(fault) FROM csv) AS bad_lines, t AS iterations,
               w[1] AS w_tv, w[2] AS w_radio, w[3] AS w_newspaper, b AS intercept,
               {MEAN_LOSS} AS holdout_loss,
               sum(pow(list_dot_product(w, x) - y, 2) / 2 / 50) AS holdout_error
        FROM fitted, csv WHERE fault IS NULL AND id > 150 GROUP BY row_count, t, w, b""",
)

VALID_CSV_ROWS = build_query(
    CSV_CTE,
    """SELECT file_id, line_no, id, x[1] AS tv, x[2] AS radio, x[3] AS newspaper, y AS label
       FROM csv WHERE fault IS NULL""",
)

CSV_ERRORS_BY_FILE = build_query(
    CSV_CTE,
    """SELECT file_id, count(line_no) AS data_lines,
              count(*) FILTER (fault = 'wrong_field_count') AS wrong_field_count,
              count(*) FILTER (fault = 'bad_id') AS bad_id,
              count(*) FILTER (fault = 'bad_number') AS bad_number,
              min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
              count(fault) = 0 AS accepted
       FROM (SELECT DISTINCT file_id FROM ad_csv_lines) LEFT JOIN csv USING (file_id)
       GROUP BY file_id""",
)

MARKET_SPELLINGS = f"""
    SELECT market, {parse_quoted_id("market")} AS market_id, count(*) AS row_count
    FROM ad_reports GROUP BY market"""

REPORTS_BY_SPLIT = build_query(
    _ADS_CTE,
    """SELECT report_id, market_id, if(market_id <= 150, 'train', 'test') AS split, label,
              tv AS x0, radio AS x1, newspaper AS x2
       FROM ads WHERE market_id IS NOT NULL""",
)

LOSS_PER_TEST_MARKET = build_query(
    _ADS_CTE,
    models(3),
    """SELECT count(*) AS test_rows,
              sum(pow(list_dot_product(w, x) - y, 2) / 2 / 50) AS holdout_loss,
              w[1] AS w_tv, w[2] AS w_radio, w[3] AS w_newspaper, b AS intercept
       FROM stored, ads WHERE market_id > 150 GROUP BY w, b""",
)

HOLDOUT_LOSS_BY_MODEL = build_query(
    _ADS_CTE,
    models(3),
    f"""SELECT *, (row_number() OVER (ORDER BY round(holdout_loss, 6), model_id))::INT AS rank
        FROM (
            SELECT model_id, count(*) AS test_rows, {MEAN_LOSS} AS holdout_loss,
                   avg(pow(list_dot_product(w, x) - y, 2)) / 2 AS holdout_loss_no_intercept
            FROM models, ads WHERE market_id > 150 GROUP BY model_id)""",
)

CURRENT_REPORT_SCORES = """
    SELECT report_id, revision,
           CASE WHEN isfinite(tv) AND isfinite(radio) AND isfinite(newspaper)
                THEN 0.09375 * tv + 0.0625 * radio + 0.015625 * newspaper + 1 END AS score
    FROM (
        SELECT report_id, false AS corrected, 0 AS revision, false AS withdrawn,
               tv, radio, newspaper
        FROM ad_reports
        UNION ALL
        SELECT report_id, true, revision, withdrawn, tv, radio, newspaper FROM ad_corrections)
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY corrected DESC, revision DESC) = 1
        AND NOT withdrawn"""

_TERMS = ("intercept", *_CHANNELS)

LEAST_SQUARES = build_query(
    _ADS_CTE,
    f"best AS (SELECT sum(e * e) AS s, count(*) AS n FROM {_residuals('y', _TERMS)} WHERE trains)",
    " UNION ALL ".join(
        f"""SELECT '{term}' AS term, sum(e * label) / sum(e * e) AS coefficient,
                   sqrt(s / (n - 4) / sum(e * e)) AS std_error, s / (2 * n) AS best_loss
            FROM best, {_residuals(term, tuple(other for other in _TERMS if other != term))}
            WHERE trains GROUP BY s, n""" for term in _TERMS
    ),
)

_LEVERAGE_BY_AXIS = " UNION ALL ".join(
    f"""SELECT place, e * e / sum(e * e) OVER () AS h
        FROM {_residuals(term, _TERMS[:i])} WHERE trains"""
    for i, term in enumerate(_TERMS)
)

INFLUENTIAL_REPORTS = build_query(
    _ADS_CTE,
    f"leverages AS (SELECT place, sum(h) AS leverage FROM ({_LEVERAGE_BY_AXIS}) GROUP BY place)",
    f"""SELECT report_id, label, label - e AS score, leverage,
               e * e * leverage / pow(1 - leverage, 2)
                   / (4 * sum(e * e) OVER () / (count(*) OVER () - 4)) AS cooks_distance
        FROM {_residuals("y", _TERMS)} JOIN leverages USING (place)
        QUALIFY cooks_distance > 4 / count(*) OVER ()""",
)

LOSS_BY_CHANNEL_SUBSET = build_query(
    _ADS_CTE,
    " UNION ALL ".join(
        f"""SELECT '{"+".join(subset)}' AS channels, avg(e * e / 2) FILTER (trains) AS train_loss,
                   avg(e * e / 2) FILTER (NOT trains) AS test_loss
            FROM {_residuals("y", ("intercept", *subset))}"""
        for size in (1, 2, 3)
        for subset in combinations(_CHANNELS, size)
    ),
)

LEARNING_CURVE = build_query(
    _ADS_CTE,
    _descent_until_converged(
        runs="SELECT unnest([10, 25, 50, 100, 150]) AS run",
        train="SELECT run, x, y FROM runs, ads WHERE market_id <= run",
    ),
    f"""tests AS (
        SELECT run, {MEAN_LOSS} AS test_loss
        FROM fitted, ads WHERE market_id > 150 GROUP BY run)""",
    """SELECT run AS cut, row_count AS train_rows, t AS iterations, final_loss AS train_loss,
              test_loss
       FROM fitted LEFT JOIN tests USING (run)""",
)

MODEL_PER_ADVERTISER = build_query(
    _ADS_CTE,
    _descent_until_converged(
        runs="SELECT advertiser_id AS run FROM ads GROUP BY run HAVING count(advertiser_id) >= 20",
        train="SELECT advertiser_id AS run, x, y FROM ads",
    ),
    """SELECT run AS advertiser_id, row_count, t AS iterations, w[1] AS w_tv, w[2] AS w_radio,
              w[3] AS w_newspaper, b AS intercept, final_loss
       FROM fitted""",
)

MODEL_PER_LOAD = build_query(
    "loads AS (SELECT DISTINCT received_at::DATE AS run FROM ad_corrections)",
    """states AS (
        SELECT run, report_id, NULL::INT revision, false AS withdrawn, tv, radio, newspaper, label
        FROM loads, ad_reports
        UNION ALL
        SELECT run, report_id, revision, withdrawn, tv, radio, newspaper, label
        FROM loads JOIN ad_corrections ON received_at::DATE <= run)""",
    """in_force AS (
        SELECT DISTINCT ON (run, report_id) * FROM states ORDER BY revision DESC NULLS LAST)""",
    _descent_until_converged(
        runs="FROM loads",
        train="""SELECT run, [tv, radio, newspaper] AS x, label AS y FROM in_force
                 WHERE NOT withdrawn AND isfinite(tv) AND isfinite(radio) AND isfinite(newspaper)
                     AND isfinite(label)""",
    ),
    """SELECT run AS as_of, row_count AS train_rows, t AS iterations, w[1] AS w_tv,
              w[2] AS w_radio, w[3] AS w_newspaper, b AS intercept, final_loss
       FROM fitted""",
)

LOSS_BY_STEP_SIZE = build_query(
    _ADS_CTE,
    descent(
        "run / sqrt(t)",
        runs="SELECT unnest([1e-6, 1e-5, 1e-4, 1e-3]) AS run",
        train="SELECT run, x, y FROM runs, ads",
        width=3,
    ),
    """SELECT run AS step_size, start_loss, final_loss,
              NOT (isfinite(final_loss) AND final_loss <= start_loss) AS diverged
       FROM fitted, (SELECT avg(y * y) / 2 AS start_loss FROM ads)""",
)

POISSON_WEIGHTS = build_query(
    _ADS_CTE,
    descent(
        "0.02 / sqrt(t)",
        train="""SELECT 0 AS run, [tv / 100, radio / 100, newspaper / 100] AS x, y
                 FROM ads WHERE y >= 0""",
        width=3,
        slope="exp(s) - y",
        loss="exp(s) - y * s",
    ),
    "SELECT feature_index, weight, final_loss FROM terms",
)

TEST_MARKET_PREDICTIONS = build_query(
    _ADS_CTE,
    _descent_until_converged(
        train="SELECT 0 AS run, x, y FROM ads WHERE market_id <= 150"
    ),
    f"""SELECT report_id, market_id, label, {SCORE} AS prediction
        FROM fitted, ads WHERE market_id > 150""",
)
