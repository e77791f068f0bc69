"""Batch text jobs: word counts, vocabularies, and bag-of-words regression on ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopeworks.operators import words
from slopeworks.operators.examples import is_held_out
from slopeworks.operators.scoring import scored
from slopeworks.operators.text_vectors import (
    build_vocabulary,
    hashed_vectors,
    filter_labeled_lines,
    vocabulary_vectors,
)
from slopeworks.operators.weight_table import WeightTable
from slopeworks.plans.inputs import SPARSE_WIDTH
from slopeworks.sources.folders import workspace
from slopeworks.sources.tables import read_table, create_literal_df
from slopeworks.training.descent import fit
from slopeworks.training.settings import Settings
from slopeworks.training.stochastic import fit_in_one_pass

MIN_LINES_PER_WORD = 5


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences, including empty tokens from empty lines and leading separators."""
    return words.count_words(read_table(spark, data_dir, "text_lines"), keep_empty=True)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence, with its position in the line."""
    return words.tokenize(
        read_table(spark, data_dir, "text_lines"), "file_id", "line_no"
    )


def tokenize_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize lines, keeping the empty tokens that ``word_count_job`` counts."""
    lines_df = read_table(spark, data_dir, "text_lines")
    return words.tokenize(lines_df, "file_id", "line_no", keep_empty=True)


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's word counts into a stored table as a separate incremental load."""
    table = words.daily_count_table(workspace(spark, "daily-word-counts"))
    words.merge_daily_counts(
        table, read_table(spark, data_dir, "text_lines"), "loaded_on"
    )
    return table.read()


def top_words_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each collection."""
    return words.top_words(
        read_table(spark, data_dir, "text_lines"), "collection_id", limit=10
    )


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all words by descending frequency, with their cumulative coverage of the text."""
    return words.build_frequency_vocabulary(read_table(spark, data_dir, "text_lines"))


def word_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each word's relative frequency between the streamed text and the batch text."""
    return words.compare_word_shares(
        read_table(spark, data_dir, "text_lines"),
        read_table(spark, data_dir, "stream_lines"),
    )


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct words."""
    return words.vocabulary_growth(
        read_table(spark, data_dir, "text_lines"), "loaded_on"
    )


def word_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a vocabulary and a count vector per labeled line, and return the vector entries."""
    work_dir = workspace(spark, "word-vectors")
    lines_df = filter_labeled_lines(read_table(spark, data_dir, "labeled_lines"))
    vocabulary = build_vocabulary(lines_df, MIN_LINES_PER_WORD, work_dir / "vocabulary")
    vectors_df = (work_dir / "examples").publish(
        vocabulary_vectors(lines_df, vocabulary).rows
    )
    entries_expr = (
        "inline(arrays_zip(features.indices, cast(features.values AS array<bigint>)))"
    )
    return vectors_df.selectExpr(
        "line_id", f"{entries_expr} AS (feature_index, count)", "features.size"
    )


def fit_text_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of ratings on binary word features and return each word's weight."""
    lines_df = filter_labeled_lines(read_table(spark, data_dir, "labeled_lines"))
    vocabulary = build_vocabulary(
        lines_df, MIN_LINES_PER_WORD, workspace(spark, "vocabulary")
    )
    settings = Settings(
        step_size=0.5, schedule="constant", penalty="l2", reg_constant=0.01
    )
    examples = vocabulary_vectors(lines_df, vocabulary, binary=True)
    model = fit(examples, settings, final_loss=False).model
    if not isinstance(model, WeightTable):
        model = WeightTable.of(spark, model)
    intercept_df = create_literal_df(
        spark, [("(intercept)", model.intercept)], "word string, weight double"
    )
    word_weights_df = vocabulary.words.join(model.weights, "feature_index").select(
        "word", "weight"
    )
    return word_weights_df.union(intercept_df)


def fit_hashed_text_model(
    spark: SparkSession, data_dir: str, shards: int | None = None
) -> DataFrame:
    """Predict ratings for held-out texts using fixed-width feature hashing, with no vocabulary.

    Averages the models trained on ``shards`` shards. The default grows with the training set size.
    """
    lines_df = read_table(spark, data_dir, "labeled_lines")
    examples = hashed_vectors(filter_labeled_lines(lines_df), SPARSE_WIDTH)
    is_test = is_held_out("line_id")
    model = fit_in_one_pass(examples.where(~is_test), "line_id", shards)
    return scored(examples.where(is_test), model).select("line_id", "label", "score")
