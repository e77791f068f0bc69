"""DuckDB reference queries for the tuning jobs."""

from __future__ import annotations

from slopeworks.plans.shared_sql import (
    UPDATE_BY_PENALTY,
    DENSE_CTE,
    MEAN_LOSS,
    UNPENALIZED_UPDATE,
    SCORE,
    SIGNED_ROWS,
    TRAINING_ROWS,
    descent,
    models,
    build_query,
    soft_threshold,
    is_valid_dense,
    unnest_terms,
)


def _test_loss_cte(is_test: str = "example_id % 4 = 0", of: str = "fitted") -> str:
    """Build the ``tests`` CTE with the test row count and loss for each model in table ``of``."""
    return f"""tests AS (
        SELECT run, t, count(*) AS test_rows, {MEAN_LOSS} AS test_loss
        FROM {of}, dense WHERE {is_test} GROUP BY run, t)"""


RANKED_GRID = build_query(
    DENSE_CTE,
    descent(
        "step_size / sqrt(t)",
        runs="""SELECT row_number() OVER () AS run, *
                FROM unnest(['l1', 'l2']) a(penalty), unnest([2e-3, 2e-2, 2e-1]) b(reg_constant),
                     unnest([1e-1, 4e-1]) c(step_size)""",
        train=TRAINING_ROWS,
        update=UPDATE_BY_PENALTY,
    ),
    _test_loss_cte(),
    """SELECT penalty, reg_constant, step_size, final_loss AS train_loss, test_loss,
              (row_number() OVER (
                  ORDER BY round(test_loss, 6), penalty, reg_constant, step_size))::INT AS rank
       FROM fitted JOIN tests USING (run)""",
)

_FOLD = "(example_id % 5 + 5) % 5"

LOSS_BY_FOLD = build_query(
    DENSE_CTE,
    descent(
        "0.4 / sqrt(t)",
        runs="""SELECT row_number() OVER () AS run, *
                FROM unnest([0e0, 2e-2, 2e-1]) a(reg_constant), unnest([0, 1, 2, 3, 4]) b(fold)""",
        train=f"SELECT run, x, y FROM runs, dense WHERE {_FOLD} != fold",
        update=f"{UNPENALIZED_UPDATE} - h * reg_constant * w[j]",
    ),
    _test_loss_cte(f"{_FOLD} = fold"),
    """SELECT reg_constant, fold, test_rows, test_loss,
              avg(test_loss) OVER (PARTITION BY reg_constant) AS cv_loss
       FROM fitted JOIN tests USING (run)""",
)

NEXT_DAY_LOSS = build_query(
    DENSE_CTE,
    descent(
        "0.3 / sqrt(t)",
        runs="SELECT DISTINCT arrived_at::DATE AS run FROM dense",
        train="SELECT run, x, y FROM runs, dense WHERE arrived_at::DATE < run",
    ),
    _test_loss_cte("arrived_at::DATE = run"),
    """SELECT run AS test_day, row_count AS train_rows, test_rows, final_loss AS train_loss,
              test_loss
       FROM fitted JOIN tests USING (run)""",
)

WEIGHTS_PER_DAY = build_query(
    DENSE_CTE,
    descent(
        "0.3 / sqrt(t)",
        runs="SELECT DISTINCT arrived_at::DATE AS run FROM dense",
        train="SELECT arrived_at::DATE AS run, x, y FROM dense",
    ),
    "SELECT run AS day, feature_index, weight, row_count, final_loss FROM terms",
)

FEATURE_ABLATION_LOSS = build_query(
    DENSE_CTE,
    descent(
        "0.4 / sqrt(t)",
        runs="SELECT range::INT AS run FROM range(-1, 20)",
        train=TRAINING_ROWS,
        update=f"if(j = run + 1, 0e0, {UNPENALIZED_UPDATE})",
    ),
    _test_loss_cte(),
    """SELECT run AS feature_index, test_loss,
              test_loss - (SELECT test_loss FROM tests WHERE run = -1) AS loss_increase
       FROM tests WHERE run >= 0""",
)

_STAGE = "((t + 3) // 4)"
_STAGE_CONSTANT = f"[1e0, 5e-1, 2e-1, 5e-2, 1e-2][{_STAGE}]"

LASSO_PATH = build_query(
    DENSE_CTE,
    descent(
        "0.4 / sqrt((t - 1) % 4 + 1)",
        steps="20",
        update=soft_threshold(UNPENALIZED_UPDATE, f"h * {_STAGE_CONSTANT}"),
    ),
    f"""SELECT {_STAGE} AS stage, {_STAGE_CONSTANT} AS reg_constant, feature_index, weight
        FROM {unnest_terms("path")} WHERE t > 0 AND t % 4 = 0""",
)

LOSS_HISTORY = build_query(
    DENSE_CTE,
    descent("0.4 / sqrt(t)", train=TRAINING_ROWS),
    _test_loss_cte(of="path"),
    f"""progress AS (
        SELECT t, avg(r * r) / 2 AS train_loss,
               sqrt(pow(avg(r), 2) + {" + ".join(f"pow(avg(r * x[{j}]), 2)" for j in range(1, 21))})
                   AS gradient_norm
        FROM (SELECT t, x, {SCORE} - y AS r FROM path, train) GROUP BY t)""",
    """SELECT t AS iteration, train_loss, test_loss, gradient_norm,
              abs(train_loss / nullif(lag(train_loss) OVER (ORDER BY t), 0) - 1) AS relative_change
       FROM progress JOIN tests USING (t)""",
)

PROMOTION = build_query(
    DENSE_CTE,
    models(20),
    descent("0.4 / sqrt(t)", train=TRAINING_ROWS, steps="5", from_stored=True),
    _test_loss_cte(of="path"),
    """SELECT model_id AS old_model_id, old_loss, new_loss, new_loss < old_loss AS promoted,
              if(promoted, (SELECT max(model_id) + 1 FROM weight_vectors), model_id)
                  AS live_model_id
       FROM stored,
            (SELECT arg_min(test_loss, t) AS old_loss, arg_max(test_loss, t) AS new_loss
             FROM tests)""",
)

CLASSIFIER_METRICS = build_query(
    DENSE_CTE,
    descent(
        "1 / sqrt(t)",
        train=f"{SIGNED_ROWS} WHERE example_id % 4 != 0",
        slope="-y / (1 + exp(y * s))",
    ),
    f"held AS (SELECT y > 0 AS positive, {SCORE} AS s FROM fitted, dense WHERE example_id % 4 = 0)",
    """ranked AS (
        SELECT *, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2 AS midrank
        FROM held)""",
    """SELECT count(*) FILTER (positive AND s > 0) AS true_positives,
              count(*) FILTER (NOT positive AND s > 0) AS false_positives,
              count(*) FILTER (positive AND s <= 0) AS false_negatives,
              count(*) FILTER (NOT positive AND s <= 0) AS true_negatives,
              avg(ln(1 + exp(if(positive, -s, s)))) AS log_loss,
              (avg(midrank) FILTER (positive) - (count(*) FILTER (positive) + 1) / 2)
                  / nullif(count(*) FILTER (NOT positive), 0) AS auc
       FROM ranked""",
)

SCORES_WITH_INTERVALS = build_query(
    DENSE_CTE,
    descent(
        "0.4 / sqrt(t)",
        train="SELECT run, x, y FROM runs, dense WHERE example_id & 3 >= 2",
    ),
    f"errors AS (SELECT abs({SCORE} - y) AS q FROM fitted, dense WHERE example_id & 3 = 1)",
    """radius AS (
        SELECT q FROM errors
        QUALIFY row_number() OVER (ORDER BY q) = (9 * (count(*) OVER () + 1) + 9) // 10)""",
    f"""targets AS MATERIALIZED (
        SELECT example_id, features AS x, if(isfinite(label), label, NULL) AS y FROM dense_examples
        WHERE {is_valid_dense("features", 20)} AND (example_id & 3 = 0 OR y IS NULL))""",
    f"""SELECT example_id, {SCORE} AS score, score - q AS lower_bound, score + q AS upper_bound,
               abs(score - y) <= q AS covered
        FROM targets, fitted, radius""",
)
