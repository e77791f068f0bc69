"""DuckDB reference queries for the batch text jobs."""

from __future__ import annotations

from slopeworks.plans.shared_sql import (
    LOWER_LINE,
    WORDS,
    build_query,
    sparse_descent,
    tokens_cte,
)

_TOKENS_CTE = tokens_cte("text_lines")

_SPLIT_LINES_CTE = f"""pieces AS (
    SELECT *, regexp_split_to_array(trimmed, '[^a-z0-9_]+') AS words
    FROM (SELECT *, regexp_replace({LOWER_LINE}, '[^a-z0-9_]+$', '') AS trimmed FROM text_lines)
    WHERE line = '' OR trimmed != '')"""

_SELECT_WORD_POSITIONS = """
    SELECT file_id, line_no, unnest(range(len(words)))::INT AS position, unnest(words) AS word"""

WORD_COUNTS_WITH_EMPTY = build_query(
    _SPLIT_LINES_CTE,
    "SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM pieces) GROUP BY word",
)

WORD_POSITIONS = (
    f"{_SELECT_WORD_POSITIONS} FROM (SELECT *, {WORDS} AS words FROM text_lines)"
)

WORD_POSITIONS_WITH_EMPTY = build_query(
    _SPLIT_LINES_CTE, f"{_SELECT_WORD_POSITIONS} FROM pieces"
)

WORD_COUNTS_WITH_DAYS = build_query(
    _TOKENS_CTE,
    """SELECT word, count(*) AS count, min(loaded_on) AS first_day, max(loaded_on) AS last_day
       FROM tokens GROUP BY word""",
)

TOP_WORDS_BY_COLLECTION = build_query(
    _TOKENS_CTE,
    """SELECT collection_id,
              row_number() OVER (PARTITION BY collection_id ORDER BY count DESC, word)::INT AS rank,
              word, count, count / sum(count) OVER (PARTITION BY collection_id) AS share
       FROM (SELECT collection_id, word, count(*) AS count FROM tokens GROUP BY ALL)
       QUALIFY rank <= 10""",
)

VOCABULARY_BY_FREQUENCY = build_query(
    _TOKENS_CTE,
    """SELECT word, row_number() OVER commonest - 1 AS word_index, count, line_count,
              sum(count) OVER commonest / sum(count) OVER () AS coverage
       FROM (
           SELECT word, count(*) AS count, count(DISTINCT (file_id, line_no)) AS line_count
           FROM tokens GROUP BY word)
       WINDOW commonest AS (ORDER BY count DESC, word)""",
)

WORD_SHARE_RATIOS = build_query(
    _TOKENS_CTE,
    tokens_cte("stream_lines", "streamed"),
    """counts AS (
        SELECT word, coalesce(a.n, 0) AS batch_count, coalesce(b.n, 0) AS stream_count
        FROM (SELECT word, count(*) AS n FROM tokens GROUP BY word) a
        FULL JOIN (SELECT word, count(*) AS n FROM streamed GROUP BY word) b USING (word))""",
    """SELECT *, ((stream_count + 1) / (sum(stream_count) OVER () + count(*) OVER ()))
                 / ((batch_count + 1) / (sum(batch_count) OVER () + count(*) OVER ()))
                 AS share_ratio
       FROM counts""",
)

_VOCABULARY_CTE = f"""
    examples AS MATERIALIZED (
        SELECT line_id AS id, label AS y, line FROM labeled_lines WHERE isfinite(label)),
    {tokens_cte("examples")},
    vocabulary AS MATERIALIZED (
        SELECT word, (row_number() OVER (ORDER BY word) - 1)::INT AS feature_index,
               (count(*) OVER ())::INT AS size
        FROM tokens GROUP BY word HAVING count(DISTINCT id) >= 5)"""

WORD_COUNT_VECTORS = build_query(
    _VOCABULARY_CTE,
    """SELECT id AS line_id, feature_index, count(*) AS count, size
       FROM tokens JOIN vocabulary USING (word) GROUP BY ALL""",
)

WEIGHT_PER_WORD = build_query(
    _VOCABULARY_CTE,
    "all_features AS (SELECT word AS feature FROM vocabulary)",
    """entries AS MATERIALIZED (
        SELECT DISTINCT id, word AS feature, 1e0 AS value
        FROM tokens JOIN vocabulary USING (word))""",
    sparse_descent("5e-1", "w - h * (g + 0.01 * w)"),
    """SELECT feature AS word, w AS weight FROM weights
       UNION ALL SELECT '(intercept)', b FROM intercept""",
)
