"""DuckDB SQL for the expected results of the model evaluation jobs."""

from __future__ import annotations

from slopeworks.plans.shared_sql import (
    VALIDATED_SCORE,
    DENSE_CTE,
    MEAN_LOSS,
    SCORED_CTE,
    SPARSE_CTE,
    models,
    build_query,
    is_valid_sparse,
    sparse_gradient,
)

_WITH_LOSS = """
    SELECT example_id, model_id, score, if(isfinite(label), pow(score - label, 2) / 2, NULL) AS loss
    FROM scores"""

DENSE_PREDICTIONS = build_query(
    models(20),
    f"scores AS (SELECT *, {VALIDATED_SCORE} AS score FROM dense_examples, stored)",
    _WITH_LOSS,
)

_STORED_SPARSE_CTE = f"""{models(65536)},
    weights0 AS MATERIALIZED (
        SELECT unnest(range(65536))::INT AS feature, unnest(w) AS w FROM stored),
    intercept0 AS (SELECT model_id, b FROM stored)"""

SPARSE_PREDICTIONS = build_query(
    _STORED_SPARSE_CTE,
    """dots AS (
        SELECT example_id, sum(value * w) AS dot FROM weights0 JOIN (
            SELECT example_id, unnest(features.indices) AS feature, unnest(features.values) AS value
            FROM sparse_examples
        ) USING (feature) GROUP BY example_id)""",
    f"""scores AS (
        SELECT *, if({is_valid_sparse(65536)}, coalesce(dot, 0) + b, NULL) AS score
        FROM intercept0, sparse_examples LEFT JOIN dots USING (example_id))""",
    _WITH_LOSS,
)

LOSS_BY_MODEL = build_query(
    DENSE_CTE,
    models(20),
    f"""losses AS (
        SELECT model_id, count(*) AS row_count, {MEAN_LOSS} AS mean_loss
        FROM models, dense GROUP BY model_id)""",
    """SELECT losses.*,
              mean_loss + 0.2 * list_sum(list_transform(w, lambda v: abs(v))) AS l1_objective,
              mean_loss + 0.2 * list_dot_product(w, w) / 2 AS l2_objective
       FROM losses JOIN models USING (model_id)""",
)

DENSE_GRADIENT = build_query(
    SCORED_CTE,
    """SELECT j::INT AS feature_index, avg(if(j = -1, r, r * x[j + 1])) AS gradient,
              count(*) AS row_count
       FROM scored, range(-1, 20) places(j) GROUP BY j""",
)

SPARSE_GRADIENT = build_query(
    SPARSE_CTE,
    _STORED_SPARSE_CTE,
    sparse_gradient(0),
    """SELECT feature AS feature_index, g AS gradient FROM slopes0
       UNION ALL SELECT -1, avg(r) FROM residuals0""",
)

HIGH_LOSS_ROWS = build_query(
    SCORED_CTE,
    """SELECT example_id, source_id, y AS label, score, r * r / 2 / mean AS loss_ratio
       FROM scored, (SELECT avg(r * r / 2) AS mean FROM scored) WHERE r * r / 2 > 10 * mean""",
)

ERRORS_BY_SOURCE = build_query(
    SCORED_CTE,
    """SELECT source_id, count(*) AS row_count, avg(r) AS bias, avg(abs(r)) AS mae,
              sqrt(avg(r * r)) AS rmse, if(min(y) < max(y), 1 - avg(r * r) / var_pop(y), NULL) AS r2
       FROM scored GROUP BY source_id""",
)

CALIBRATION_BY_DECILE = build_query(
    SCORED_CTE,
    """placed AS (
        SELECT *, 10 * (row_number() OVER (ORDER BY score, example_id) - 1) // count(*) OVER () AS k
        FROM scored)""",
    """SELECT (k + 1)::INT AS decile, count(*) AS row_count, min(score) AS min_score,
              max(score) AS max_score, avg(score) AS mean_score, avg(y) AS mean_label,
              avg(r * r / 2) AS mean_loss
       FROM placed GROUP BY k""",
)
