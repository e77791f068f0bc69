"""DuckDB SQL for the expected results of the training jobs."""

from __future__ import annotations

from slopeworks.plans.shared_sql import (
    UPDATE_BY_PENALTY,
    DENSE_CTE,
    MIXED_CTE,
    UNPENALIZED_UPDATE,
    SCORE,
    SIGNED_ROWS,
    SPARSE_CTE,
    descent,
    models,
    build_query,
    soft_threshold,
    is_valid_dense,
    is_valid_sparse,
    sparse_descent,
    unnest_terms,
)

_WEIGHTS = "SELECT feature_index, weight FROM terms"
_WEIGHTS_AND_LOSS = "SELECT feature_index, weight, final_loss FROM terms"

_VALID_SETTINGS = """
    SELECT * FROM (
        SELECT setting_id AS run, coalesce(penalty, 'none') AS penalty,
               coalesce(reg_constant, 0.0001) AS reg_constant,
               coalesce(step_size, 0.1) AS step_size,
               coalesce(rate_method, 'inv_sqrt') AS rate_method, coalesce(decay, 0.75) AS decay,
               coalesce(max_iterations, 10) AS max_iterations, threshold
        FROM solver_settings)
    WHERE penalty IN ('none', 'l1', 'l2') AND rate_method IN ('constant', 'inv_sqrt', 'power')
        AND isfinite(reg_constant) AND isfinite(step_size) AND isfinite(decay)
        AND isfinite(coalesce(threshold, 0))
        AND step_size > 0 AND reg_constant >= 0 AND max_iterations >= 1"""

WEIGHTS_BY_SETTING = build_query(
    DENSE_CTE,
    descent(
        """step_size * CASE rate_method WHEN 'constant' THEN 1 WHEN 'inv_sqrt' THEN 1 / sqrt(t)
               ELSE pow(1 + reg_constant * step_size * t, -decay) END""",
        runs=_VALID_SETTINGS,
        steps="max_iterations",
        threshold="threshold",
        update=UPDATE_BY_PENALTY,
    ),
    "SELECT run AS setting_id, feature_index, weight, t AS iterations FROM terms",
)

WEIGHTS_AFTER_ONE_STEP = build_query(
    DENSE_CTE,
    models(20),
    descent(
        "4e-1",
        runs="""SELECT run, run AS penalty, 2e-1 AS reg_constant
                FROM unnest(['none', 'l1', 'l2']) penalties(run)""",
        steps="1",
        update=UPDATE_BY_PENALTY,
        from_stored=True,
    ),
    "SELECT penalty, feature_index, weight FROM terms",
)

UNPENALIZED_WEIGHTS = build_query(DENSE_CTE, descent("0.4 / sqrt(t)"), _WEIGHTS)

CONVERGED_WEIGHTS = build_query(
    DENSE_CTE,
    descent("0.5 / sqrt(t)", steps="1000", threshold="0.001"),
    """SELECT feature_index, weight, t AS iterations, final_loss,
              CASE WHEN NOT isfinite(final_loss) THEN 'diverged'
                   WHEN earlier > 0 AND abs(earlier - final_loss) / earlier >= 0.001
                   THEN 'max_iterations' ELSE 'converged' END AS stop_reason
       FROM terms""",
)

RIDGE_WEIGHTS = build_query(
    DENSE_CTE,
    descent("0.4 / sqrt(t)", update=f"{UNPENALIZED_UPDATE} - h * 0.2 * w[j]"),
    _WEIGHTS,
)

LASSO_WEIGHTS = build_query(
    DENSE_CTE,
    descent("0.4 / sqrt(t)", update=soft_threshold(UNPENALIZED_UPDATE, "h * 0.2")),
    _WEIGHTS,
)

ELASTIC_NET_WEIGHTS = build_query(
    DENSE_CTE,
    descent(
        "0.4 / sqrt(t)",
        update=soft_threshold(f"{UNPENALIZED_UPDATE} - h * 0.1 * w[j]", "h * 0.1"),
    ),
    _WEIGHTS,
)

NONNEGATIVE_WEIGHTS = build_query(
    DENSE_CTE,
    descent("0.4 / sqrt(t)", update=f"greatest(0, {UNPENALIZED_UPDATE})"),
    _WEIGHTS,
)

WARM_STARTED_WEIGHTS = build_query(
    DENSE_CTE,
    models(20),
    descent("0.4 / sqrt(t)", steps="5", from_stored=True),
    f"""SELECT feature_index, arg_min(weight, t) AS start_weight, arg_max(weight, t) AS weight
        FROM {unnest_terms("path")} GROUP BY feature_index""",
)

WEIGHTS_BY_SCHEDULE = build_query(
    DENSE_CTE,
    descent(
        """0.2 * CASE run WHEN 'constant' THEN 1 WHEN 'inv_sqrt' THEN 1 / sqrt(t)
               WHEN 'power_down' THEN pow(1 + 0.04 * t, -0.75) ELSE pow(1 + 0.04 * t, 0.75) END""",
        runs="SELECT unnest(['constant', 'inv_sqrt', 'power_down', 'power_up']) AS run",
    ),
    "SELECT run AS schedule, feature_index, weight, final_loss FROM terms",
)

WEIGHTS_AT_STOP_AND_END = build_query(
    DENSE_CTE,
    descent("0.3 / sqrt(t)"),
    f"""SELECT feature_index, any_value(weight) FILTER (t = 4) AS weight_at_stop,
               arg_max(weight, t) AS weight
        FROM {unnest_terms("path")} GROUP BY feature_index""",
)

STANDARDIZED_WEIGHTS = build_query(
    DENSE_CTE,
    """units AS (
        SELECT list(m ORDER BY j) AS center, list(if(varies, 1 / s, 0) ORDER BY j) AS scale
        FROM (
            SELECT j, avg(x[j]) AS m, stddev_pop(x[j]) AS s, min(x[j]) < max(x[j]) AS varies
            FROM dense, range(1, 21) places(j) GROUP BY j))""",
    descent(
        "0.4 / sqrt(t)",
        train="""SELECT 0 AS run, list_transform(x, lambda v, j: (v - center[j]) * scale[j]) AS x, y
                 FROM dense, units""",
    ),
    """restored AS (
        SELECT list_transform(w, lambda v, j: v * scale[j]) AS w, b, center FROM fitted, units)""",
    f"""SELECT feature_index, weight
        FROM {unnest_terms("restored", intercept="b - list_dot_product(w, center)")}""",
)

_SPARSE_WEIGHTS = """
    SELECT -1 AS feature_index, b AS weight FROM intercept
    UNION ALL SELECT feature, w FROM weights"""

SPARSE_RIDGE_WEIGHTS = build_query(
    SPARSE_CTE,
    sparse_descent("0.5 / sqrt(t)", "w - h * (g + 0.2 * w)"),
    _SPARSE_WEIGHTS,
)

SPARSE_LASSO_WEIGHTS = build_query(
    SPARSE_CTE,
    sparse_descent("0.5 / sqrt(t)", soft_threshold("w - h * g", "h * 0.001")),
    f"{_SPARSE_WEIGHTS} WHERE w != 0",
)

SPARSE_LOGISTIC_WEIGHTS = build_query(
    SPARSE_CTE,
    sparse_descent(
        "2 / sqrt(t)", "w - h * g", 5, slope="1 / (1 + exp(-s)) - (y > 0)::INT"
    ),
    _SPARSE_WEIGHTS,
)

MIXED_VECTOR_WEIGHTS = build_query(
    MIXED_CTE,
    descent(
        "0.5 / sqrt(t)",
        train="SELECT 0 AS run, x, y FROM mixed WHERE isfinite(y)",
        width=48,
    ),
    _WEIGHTS,
)

LOGISTIC_WEIGHTS = build_query(
    DENSE_CTE,
    descent(
        "1 / sqrt(t)",
        train=SIGNED_ROWS,
        slope="-y / (1 + exp(y * s))",
        loss="ln(1 + exp(-y * s))",
    ),
    _WEIGHTS_AND_LOSS,
)

HINGE_WEIGHTS = build_query(
    DENSE_CTE,
    descent(
        "0.5 / sqrt(t)",
        train=SIGNED_ROWS,
        slope="if(y * s < 1, -y, 0)",
        loss="greatest(0, 1 - y * s)",
        update=f"{UNPENALIZED_UPDATE} - h * 0.02 * w[j]",
    ),
    _WEIGHTS_AND_LOSS,
)

HUBER_WEIGHTS = build_query(
    DENSE_CTE,
    descent(
        "0.5 / sqrt(t)",
        slope="greatest(-1, least(1, s - y))",
        loss="if(abs(s - y) <= 1, (s - y) * (s - y) / 2, abs(s - y) - 0.5)",
    ),
    _WEIGHTS_AND_LOSS,
)

BEST_CLASS_PER_VECTOR = build_query(
    f"""vectors AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS x FROM embeddings
        WHERE label IS NOT NULL AND {is_valid_dense("embedding", 64)})""",
    descent(
        "1 / sqrt(t)",
        runs="SELECT DISTINCT label AS run FROM vectors WHERE vec_id % 4 != 0",
        train="SELECT run, x, (label = run)::DOUBLE AS y FROM runs, vectors WHERE vec_id % 4 != 0",
        width=64,
    ),
    f"""SELECT vec_id, label, run AS predicted_label, {SCORE} AS score
        FROM vectors, fitted WHERE vec_id % 4 = 0
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, run) = 1""",
)


def _saturating_weights_sql(table: str, width: int) -> str:
    sparse_features = f"struct_update(features, indices := coalesce(features.indices, range({width})))"
    ctes = [
        f"""examples AS MATERIALIZED (
            FROM (SELECT example_id AS id, label AS y, {sparse_features} AS features FROM {table})
            WHERE isfinite(y) AND {is_valid_sparse(width)})""",
        """entries AS MATERIALIZED (
            SELECT id, j, sum(x) AS x FROM (
                SELECT id, unnest(features.indices) AS j, unnest(features.values) AS x
                FROM examples UNION ALL SELECT id, -1, 1 FROM examples)
            GROUP BY ALL)""",
        f"w0 AS (SELECT range::INT AS j, 0e0 AS w FROM range(-1, {width}))",
    ]
    for t in range(11):
        ctes += [
            f"""r{t} AS MATERIALIZED (
                SELECT id, sum(if(j < 0, w, tanh(w * x))) - any_value(y) AS r
                FROM entries JOIN w{t} USING (j) JOIN examples USING (id) GROUP BY id)""",
            f"""w{t + 1} AS MATERIALIZED (
                SELECT j, w - 0.5 / sqrt({t + 1}) * coalesce(g, 0) AS w FROM w{t} LEFT JOIN (
                    SELECT j, sum(r * if(j < 0, 1, x * (1 - pow(tanh(w * x), 2))))
                              / (SELECT count(*) FROM examples) AS g
                    FROM entries JOIN w{t} USING (j) JOIN r{t} USING (id) GROUP BY j
                ) USING (j))""",
        ]
    final_select = f"""SELECT '{table}' AS table_name, j AS feature_index, w AS weight,
                        (SELECT avg(r * r) / 2 FROM r10) AS final_loss FROM w10"""
    return f"({build_query(*ctes, final_select)})"


SATURATING_WEIGHTS = f"{_saturating_weights_sql('mixed_examples', 48)} UNION ALL {_saturating_weights_sql('sparse_examples', 65536)}"
