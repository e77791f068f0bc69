"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from __future__ import annotations

from slopeworks.plans.shared_sql import (
    VALIDATED_SCORE,
    CSV_CTE,
    DENSE_CTE,
    SCORED_CTE,
    descent,
    models,
    build_query,
    unnest_terms,
    tokens_cte,
)

_TOKENS_CTE = tokens_cte("stream_lines")
_COUNTS = "SELECT word, count(*) AS count FROM tokens GROUP BY word"

WORD_TOTALS = build_query(_TOKENS_CTE, _COUNTS)

RUNNING_COUNTS = build_query(
    _TOKENS_CTE,
    "SELECT word, row_number() OVER (PARTITION BY word) AS running_count FROM tokens",
)

TOTALS_AT_STOP_AND_END = build_query(
    _TOKENS_CTE,
    """SELECT word, count(*) FILTER (received_at < TIMESTAMP '2025-03-07') AS count_at_stop,
              count(*) AS count
       FROM tokens GROUP BY word""",
)

DEDUPLICATED_WORD_TOTALS = build_query(
    tokens_cte("(SELECT DISTINCT line_id, line FROM stream_lines)"), _COUNTS
)

TOTALS_WITH_INITIAL_STATE = build_query(
    tokens_cte("""(SELECT true AS stored, line FROM text_lines
            UNION ALL SELECT false, line FROM stream_lines)"""),
    """SELECT word, count(*) FILTER (stored) AS start_count, count(*) AS count
       FROM tokens GROUP BY word""",
)

HOURLY_WORD_COUNTS = build_query(
    _TOKENS_CTE,
    """SELECT date_trunc('hour', sent_at) AS hour_start, word, count(*) AS count FROM tokens
       WHERE received_at BETWEEN sent_at AND sent_at + INTERVAL 1 HOUR GROUP BY ALL""",
)

TOP_WORDS_BY_WINDOW = build_query(
    _TOKENS_CTE,
    """counts AS (
        SELECT time_bucket(INTERVAL 2 HOUR, received_at) - to_hours(back) AS window_start, word,
               count(*) AS count
        FROM tokens, unnest([0, 2, 4]) hours(back) GROUP BY ALL)""",
    """SELECT window_start,
              row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word)::INT AS rank,
              word, count
       FROM counts QUALIFY rank <= 10""",
)

CSV_ROUTES_BY_FILE = build_query(
    CSV_CTE,
    """SELECT file_id, count(*) FILTER (fault IS NULL AND id <= 150) AS train_rows,
              count(*) FILTER (fault IS NULL AND id > 150) AS test_rows, count(fault) AS bad_lines
       FROM csv GROUP BY file_id""",
)

SCORES_BY_LIVE_MODEL = build_query(
    models(20),
    "live AS (FROM models QUALIFY model_id = max(model_id) OVER (PARTITION BY valid_from))",
    f"""SELECT example_id, model_id, {VALIDATED_SCORE} AS score
        FROM dense_examples
        ASOF LEFT JOIN live ON coalesce(observed_at, arrived_at) >= valid_from""",
)

LOSS_BY_HOUR = build_query(
    SCORED_CTE,
    """SELECT date_trunc('hour', observed_at) AS hour_start, count(*) AS row_count,
              avg(r * r / 2) AS mean_loss, avg(r) AS bias
       FROM scored WHERE observed_at IS NOT NULL GROUP BY hour_start""",
)

WEIGHTS_BY_DAY = build_query(
    DENSE_CTE,
    """days AS MATERIALIZED (
        SELECT arrived_at::DATE AS batch_day, count(*) AS batch_rows,
               row_number() OVER (ORDER BY batch_day) AS turn
        FROM dense GROUP BY batch_day)""",
    descent(
        "0.4 / sqrt(t)",
        train="SELECT 0 AS run, turn, x, y FROM dense JOIN days ON arrived_at::DATE = batch_day",
        step_rows="turn = t + 1",
        steps="t",
    ),
    f"""SELECT batch_day, feature_index, weight, batch_rows, earlier AS loss_before
        FROM {unnest_terms("path")} JOIN days ON turn = t""",
)
