"""Count and rank the words in a ``line`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.text import words, split_words_keep_empty
from slopeworks.operators.ordering import top_n_per_group, with_prefix_sums
from slopeworks.sources.folders import Folder
from slopeworks.sources.keyed_table import KeyedTable

SKETCH_BITS = 14
"""A vocabulary sketch keeps 2^14 hashes: exact below that, with a 0.8% standard error above."""


def tokenize(lines: DataFrame, *keep_cols: str, keep_empty: bool = False) -> DataFrame:
    """Return one row per token with ``keep_cols``, its zero-based ``position`` and the ``word``."""
    tokens = split_words_keep_empty() if keep_empty else words()
    return lines.select(*keep_cols, F.posexplode(tokens).alias("position", "word"))


def count_words(
    lines: DataFrame, *group_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Count each ``word`` in a batch or streaming DataFrame, using map-side partial aggregation."""
    return (
        tokenize(lines, *group_cols, keep_empty=keep_empty)
        .groupBy(*group_cols, "word")
        .count()
    )


def rank_words_by_count(counts: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Return the top words by count in each group, breaking ties by word in ascending order."""
    return top_n_per_group(counts, group_col, [F.desc("count"), "word"], limit)


def top_words(lines: DataFrame, group_col: str, limit: int = 10) -> DataFrame:
    """Return each group's most frequent words, with their ``share`` of its total word count."""
    counts = count_words(lines, group_col)
    totals = counts.groupBy(group_col).agg(F.expr("sum(count) AS total"))
    top_df = rank_words_by_count(counts, group_col, limit).join(totals, group_col)
    return top_df.selectExpr(
        group_col, "rank", "word", "count", "count / total AS share"
    )


def build_frequency_vocabulary(lines: DataFrame) -> DataFrame:
    """Index all words by descending ``count``, with their cumulative ``coverage`` of the text."""
    # In a sorted line, a token is a word's first occurrence iff it differs from the previous token.
    occurrences = lines.select(F.sort_array(words()).alias("word")).selectExpr(
        "inline(arrays_zip(word, array_prepend(word, NULL))) AS (word, previous)"
    )
    counts = (
        occurrences.where("word IS NOT NULL")
        .groupBy("word")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("count_if(NOT word <=> previous) AS line_count"),
        )
    )
    ranked_df, totals = with_prefix_sums(
        counts, [F.desc("count"), "word"], word_index="1", earlier="count"
    )
    coverage = f"(earlier + count) / {totals['earlier']}L AS coverage"
    return ranked_df.selectExpr("word", "word_index", "count", "line_count", coverage)


def compare_word_shares(batch_lines: DataFrame, stream_lines: DataFrame) -> DataFrame:
    """Return each word's count in both inputs and the ratio of its add-one smoothed shares."""
    all_lines = batch_lines.selectExpr("false AS streamed", "line").union(
        stream_lines.selectExpr("true", "line")
    )
    counts = (
        tokenize(all_lines, "streamed")
        .groupBy("word")
        .agg(
            F.expr("count_if(NOT streamed) AS batch_count"),
            F.expr("count_if(streamed) AS stream_count"),
        )
    )
    # The scalar subquery reuses the main query's shuffle, so the text is tokenized only once.
    scale = counts.selectExpr("sum(batch_count + 1) / sum(stream_count + 1)").scalar()
    ratio = F.expr("(stream_count + 1) / (batch_count + 1)") * scale
    return counts.withColumn("share_ratio", ratio)


def vocabulary_growth(lines: DataFrame, day_col: str) -> DataFrame:
    """Return daily exact ``word_total`` and estimated ``distinct_words`` and ``distinct_so_far``.

    A merged theta sketch keeps the smallest hashes, so it depends only on the set of words, not on
    their order or duplicates. Per-task sketches are merged in two stages, so the final window
    processes only one row per calendar day.
    """
    shard_sketches = (
        tokenize(lines, day_col)
        .selectExpr(
            day_col, "spark_partition_id() % 256 AS shard", "xxhash64(word) AS hashed"
        )
        .groupBy(day_col, "shard")
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"theta_sketch_agg(hashed, {SKETCH_BITS}) AS sketch"),
        )
    )
    union_expr = f"theta_union_agg(sketch, {SKETCH_BITS})"
    daily_sketches = shard_sketches.groupBy(day_col).agg(
        F.expr("sum(total) AS total"), F.expr(f"{union_expr} AS sketch")
    )
    return daily_sketches.selectExpr(
        day_col,
        "total AS word_total",
        "theta_sketch_estimate(sketch) AS distinct_words",
        f"theta_sketch_estimate({union_expr} OVER (ORDER BY {day_col})) AS distinct_so_far",
    )


def daily_count_table(folder: Folder) -> KeyedTable:
    """Return a table keyed by word that stores its ``count``, ``first_day`` and ``last_day``."""
    return KeyedTable(
        folder,
        "word string, count bigint, first_day date, last_day date",
        lambda df: df.groupBy("word").agg(
            F.expr("sum(count) AS count"),
            F.expr("min(first_day) AS first_day"),
            F.expr("max(last_day) AS last_day"),
        ),
    )


def merge_daily_counts(table: KeyedTable, lines: DataFrame, day_col: str) -> None:
    """Merge each day's word counts into a :func:`daily_count_table`.

    A day that is already loaded is skipped if its counts match and rejected if they differ.
    """
    changes = count_words(lines, day_col).selectExpr(
        "word",
        "count",
        f"{day_col} AS first_day",
        f"{day_col} AS last_day",
        f"string({day_col}) AS load",
    )
    table.merge_each(changes, "load")
