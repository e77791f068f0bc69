"""Vectorize labeled text (``line_id``, ``label``, ``line``) into sparse examples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.numbers import is_finite
from slopeworks.functions.text import words
from slopeworks.operators.examples import Examples
from slopeworks.operators.joins import lookup_join
from slopeworks.operators.ordering import with_prefix_sums
from slopeworks.sources.folders import Folder


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table from ``word`` to a contiguous, zero-based ``feature_index``, and its size."""

    words: DataFrame
    size: int


def filter_labeled_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a finite label."""
    return lines.where(is_finite("label"))


def build_vocabulary(lines: DataFrame, min_doc_freq: int, folder: Folder) -> Vocabulary:
    """Write a vocabulary of the words in at least ``min_doc_freq`` lines, indexed in byte order."""
    line_words = lines.select(F.explode(F.array_distinct(words())).alias("word"))
    frequent_words = (
        line_words.groupBy("word")
        .count()
        .where(f"count >= {min_doc_freq}")
        .select("word")
    )
    indexed_df, totals = with_prefix_sums(frequent_words, ["word"], position="1")
    vocabulary_df = folder.publish(
        indexed_df.selectExpr("word", "int(position) AS feature_index")
    )
    return Vocabulary(vocabulary_df, totals["position"])


def vocabulary_vectors(
    lines: DataFrame, vocabulary: Vocabulary, binary: bool = False
) -> Examples:
    """Encode each line as a vector of vocabulary word counts, or 0/1 indicators if ``binary``.

    Lines with no vocabulary words are kept and get an empty vector.
    """
    tokens = F.array_distinct(words()) if binary else words()
    occurrences = lines.select(
        "line_id", "label", F.explode_outer(tokens).alias("word")
    )
    indexed_df = lookup_join(occurrences, vocabulary.words, "word", spread_by="line_id")
    grouped_df = indexed_df.groupBy("line_id", "label").agg(
        F.expr("collect_list(feature_index) AS hits")
    )
    return _vectors(grouped_df, F.col("hits"), vocabulary.size, distinct=binary)


def hashed_vectors(lines: DataFrame, width: int) -> Examples:
    """Encode each line as a binary vector by feature hashing, with no vocabulary or shuffle."""
    token_indices = F.transform(
        words(), lambda word: F.pmod(F.hash(word), F.lit(width))
    )
    return _vectors(
        lines,
        F.array_distinct(F.coalesce(token_indices, F.array())),
        width,
        distinct=True,
    )


def _vectors(
    df: DataFrame, token_indices: Column, width: int, distinct: bool
) -> Examples:
    """Build sparse vectors that count the occurrences of each index in ``token_indices``."""
    indices_df = df.select(
        "line_id", "label", F.sort_array(token_indices).alias("hits")
    )
    if distinct:
        indices = "hits"
        values = "array_repeat(1D, size(hits))"
    else:
        end_or_zero = "(hit, i) -> if(hit = get(hits, i + 1), 0, i + 1)"
        run_ends = f"array_remove(transform(hits, {end_or_zero}), 0)"
        indices_df = indices_df.withColumn("ends", F.expr(run_ends))
        indices = "array_distinct(hits)"
        values = (
            "transform(ends, (last, i) -> double(last - coalesce(get(ends, i - 1), 0)))"
        )
    features = (
        f"named_struct('size', {width}, 'indices', {indices}, 'values', {values})"
    )
    return Examples(
        indices_df.selectExpr("line_id", "label", f"{features} AS features"), width
    )
