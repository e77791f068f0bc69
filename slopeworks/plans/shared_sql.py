"""Shared DuckDB SQL fragments for the reference queries that the jobs are tested against.

The queries are intentionally unoptimized: every gradient descent iteration scans all rows.
"""

from __future__ import annotations


def build_query(*parts: str) -> str:
    """Build a query from CTE definitions followed by a final ``SELECT``."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def all_finite(values: str) -> str:
    return f"len(list_filter({values}, lambda v: isfinite(v))) = len({values})"


def is_valid_dense(vector: str, width: int) -> str:
    return f"len({vector}) = {width} AND {all_finite(vector)}"


def indices_in_range(width: int) -> str:
    valid_indices = (
        f"list_filter(features.indices, lambda i: i BETWEEN 0 AND {width - 1})"
    )
    return f"len({valid_indices}) = len(features.indices)"


def is_valid_sparse(width: int) -> str:
    return (
        f"features.size = {width} AND len(features.indices) = len(features.values)"
        f" AND {indices_in_range(width)} AND {all_finite('features.values')}"
    )


def parse_quoted_id(text: str) -> str:
    unquoted = f"""replace({text}, '"', '')"""
    return f"if(regexp_full_match({unquoted}, '[+-]?[0-9]+'), try_cast({unquoted} AS INT), NULL)::BIGINT"


def models(width: int) -> str:
    """Build the CTEs ``models`` (valid models of the given width) and ``stored`` (the latest)."""
    return f"""
    models AS MATERIALIZED (
        SELECT model_id, valid_from, weights AS w, intercept AS b FROM weight_vectors
        WHERE isfinite(intercept) AND {is_valid_dense("weights", width)}),
    stored AS (SELECT * FROM models ORDER BY model_id DESC LIMIT 1)"""


def tokens_cte(table: str, cte_name: str = "tokens") -> str:
    """Build a CTE that tokenizes the ``line`` column into one row per ``word`` occurrence."""
    return (
        f"{cte_name} AS (SELECT * EXCLUDE (line), unnest({WORDS}) AS word FROM {table})"
    )


def unnest_terms(table: str, weights: str = "w", intercept: str = "b") -> str:
    """Build a subquery that unnests each model into (``feature_index``, ``weight``) rows."""
    return f"""(
        SELECT *, unnest(range(-1, len({weights})))::INT AS feature_index,
               unnest(list_prepend({intercept}, {weights})) AS weight
        FROM {table})"""


def soft_threshold(value: str, shrinkage: str) -> str:
    return f"sign({value}) * greatest(0, abs({value}) - {shrinkage}) + 0e0"


# Unicode lowercases a dotted capital I to an i plus a combining dot, but DuckDB omits the dot.
LOWER_LINE = "lower(replace(line, 'İ', 'i' || chr(775)))"
WORDS = f"regexp_extract_all({LOWER_LINE}, '[a-z0-9_]+')"
SCORE = "(list_dot_product(w, x) + b)"
VALIDATED_SCORE = (
    f"if({is_valid_dense('features', 20)},"
    " list_sum(list_transform(features, lambda v, j: v * w[j])) + b, NULL)"
)
MEAN_LOSS = f"avg(pow({SCORE} - y, 2)) / 2"

UNPENALIZED_UPDATE = "w[j] - h * g[j]"
UPDATE_BY_PENALTY = f"""CASE penalty WHEN 'l2' THEN {UNPENALIZED_UPDATE} - h * reg_constant * w[j]
    WHEN 'l1' THEN {soft_threshold(UNPENALIZED_UPDATE, "h * reg_constant")} ELSE {UNPENALIZED_UPDATE} END"""

DENSE_CTE = f"""dense AS MATERIALIZED (
    SELECT example_id, source_id, observed_at, arrived_at, features AS x, label AS y
    FROM dense_examples WHERE isfinite(label) AND {is_valid_dense("features", 20)})"""

SCORED_CTE = f"""{DENSE_CTE}, {models(20)},
    scored AS (SELECT dense.*, {SCORE} AS score, {SCORE} - y AS r FROM dense, stored)"""

SIGNED_ROWS = "SELECT run, x, if(y > 0, 1e0, -1e0) AS y FROM runs, dense"
TRAINING_ROWS = "SELECT run, x, y FROM runs, dense WHERE example_id % 4 != 0"

SPARSE_CTE = f"""
    examples AS MATERIALIZED (
        SELECT example_id AS id, label AS y, features FROM sparse_examples
        WHERE isfinite(label) AND {is_valid_sparse(65536)}),
    entries AS MATERIALIZED (
        SELECT id, unnest(features.indices) AS feature, unnest(features.values) AS value
        FROM examples),
    all_features AS (SELECT range::INT AS feature FROM range(65536))"""

MIXED_CTE = f"""mixed AS MATERIALIZED (
    SELECT example_id, label AS y, features.values AS x FROM mixed_examples
    WHERE features.size = 48 AND features.indices IS NULL AND {is_valid_dense("features.values", 48)}
    UNION ALL
    SELECT example_id, label, list_transform(range(48), lambda j: coalesce(
        list_sum(list_filter(features.values, lambda v, k: features.indices[k] = j)), 0e0))
    FROM mixed_examples WHERE {is_valid_sparse(48)})"""

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CSV_CTE = f"""csv AS MATERIALIZED (
    SELECT file_id, line_no, id, numbers[1:3] AS x, numbers[4] AS y,
           CASE WHEN len(fields) != 5 THEN 'wrong_field_count' WHEN id IS NULL THEN 'bad_id'
                WHEN NOT {all_finite("numbers")} THEN 'bad_number' END AS fault
    FROM (
        SELECT *, {parse_quoted_id("fields[1]")} AS id, list_transform(fields[2:5], lambda f:
                   if(regexp_full_match(f, '{_DECIMAL_PATTERN}'), try_cast(f AS DOUBLE), NULL)) AS numbers
        FROM (SELECT *, string_split(line, ',') AS fields FROM ad_csv_lines WHERE line_no != 1)))"""


def descent(
    learning_rate: str,
    *,
    runs: str = "SELECT 0 AS run",
    train: str = "SELECT run, x, y FROM runs, dense",
    step_rows: str = "true",
    width: int = 20,
    steps: str = "10",
    threshold: str = "NULL",
    update: str = UNPENALIZED_UPDATE,
    slope: str = "s - y",
    loss: str = "(s - y) * (s - y) / 2",
    from_stored: bool = False,
) -> str:
    """Build dense gradient descent CTEs that fit each ``run`` in ``runs`` on its ``train`` rows.

    Defines ``path`` (run, t, w, b) with the model after each iteration, ``fitted`` with the final
    model, run settings, ``row_count`` and ``final_loss``, and ``terms`` with one row per weight.
    """
    initial_model = (
        "w, b FROM runs, stored"
        if from_stored
        else f"repeat([0e0], {width}), 0e0 FROM runs"
    )
    gradient = ", ".join(f"avg(r * x[{j}])" for j in range(1, width + 1))
    relative_change = "abs(earlier - loss) / earlier"
    return f"""
    runs AS MATERIALIZED ({runs}),
    train AS MATERIALIZED ({train}),
    path(run, t, earlier, w, b) AS (
        SELECT run, 0, NULL::DOUBLE, {initial_model}
        UNION ALL
        SELECT run, t, loss, list_transform(range(1, {width + 1}), lambda j: {update}), b - h * g_b
        FROM (
            SELECT *, {learning_rate} AS h
            FROM (
                SELECT run, t + 1 AS t, any_value(earlier) AS earlier, any_value(w) AS w,
                       any_value(b) AS b, [{gradient}] AS g, avg(r) AS g_b, avg({loss}) AS loss
                FROM (
                    SELECT *, {slope} AS r
                    FROM (
                        SELECT *, {SCORE} AS s FROM path JOIN train USING (run) WHERE {step_rows}))
                GROUP BY ALL
            ) JOIN runs USING (run))
        WHERE t <= {steps} AND (t = 1 OR {threshold} IS NULL
            OR earlier > 0 AND NOT isnan({relative_change}) AND {relative_change} >= {threshold})),
    last AS MATERIALIZED (SELECT * FROM path QUALIFY t = max(t) OVER (PARTITION BY run)),
    fitted AS (
        SELECT * FROM last JOIN runs USING (run) JOIN (
            SELECT run, count(*) AS row_count, avg({loss}) AS final_loss
            FROM (SELECT *, {SCORE} AS s FROM last JOIN train USING (run)) GROUP BY run
        ) USING (run)),
    terms AS (FROM {unnest_terms("fitted")})"""


def sparse_gradient(t: int, slope: str = "s - y") -> str:
    """Build the ``residuals<t>`` and ``slopes<t>`` CTEs from ``weights<t>`` and ``intercept<t>``."""
    return f"""
    residuals{t} AS MATERIALIZED (
        SELECT id, coalesce(dot, 0) + b AS s, {slope} AS r FROM intercept{t}, examples LEFT JOIN (
            SELECT id, sum(value * w) AS dot
            FROM entries JOIN weights{t} USING (feature) GROUP BY id
        ) USING (id)),
    slopes{t} AS MATERIALIZED (
        SELECT feature, w, coalesce(total, 0) / (SELECT count(*) FROM examples) AS g
        FROM weights{t} LEFT JOIN (
            SELECT feature, sum(r * value) AS total
            FROM entries JOIN residuals{t} USING (id) GROUP BY feature
        ) USING (feature))"""


def sparse_descent(
    learning_rate: str, update: str, steps: int = 10, slope: str = "s - y"
) -> str:
    """Build sparse gradient descent CTEs over ``examples`` and ``entries``.

    The final model is defined by ``weights`` and ``intercept``.
    """
    ctes = [
        "weights0 AS (SELECT feature, 0e0 AS w FROM all_features)",
        "intercept0 AS (SELECT 0e0 AS b)",
    ]
    for t in range(steps):
        rate_subquery = f"(SELECT {learning_rate} AS h FROM (SELECT {t + 1} AS t))"
        ctes += [
            sparse_gradient(t, slope),
            f"weights{t + 1} AS MATERIALIZED (SELECT feature, {update} AS w FROM slopes{t}, {rate_subquery})",
            f"""intercept{t + 1} AS MATERIALIZED (
                SELECT b - h * (SELECT avg(r) FROM residuals{t}) AS b FROM intercept{t}, {rate_subquery})""",
        ]
    ctes += [
        f"weights AS (FROM weights{steps})",
        f"intercept AS (FROM intercept{steps})",
    ]
    return ",\n".join(ctes)
