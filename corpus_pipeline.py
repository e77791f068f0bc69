"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the other
tables. All stages except the last preserve their input columns. Null or empty text passes through
the filters unchanged and is packed as a single end-of-document token. The second stage drops rows
with a null ID and deduplicates repeated rows. Text is never truncated, input columns are preserved
even if their names collide with an operator's output, and an empty table produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopeworks.llm.decontamination import contamination
from slopeworks.llm.frames import semi_join_docs, materialize, anti_join_docs
from slopeworks.llm.jobs import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    train_toxicity_model,
    training_pieces,
)
from slopeworks.llm.near_duplicates import near_duplicate_groups
from slopeworks.llm.personal_data import fit_detector, with_personal_data
from slopeworks.llm.personal_examples import generate_synthetic_examples
from slopeworks.llm.toxicity import with_toxicity
from slopeworks.sources.folders import temp_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold."""
    scored_df = with_toxicity(
        _pack_other_columns(docs), train_toxicity_model(spark, sf_dir)
    )
    return _restore_columns(
        scored_df.where(F.col("toxicity") < TOXICITY_THRESHOLD), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first."""
    groups_df = near_duplicate_groups(docs)
    counts_df = groups_df.groupBy("doc_id", "kept").count()
    unique_df = anti_join_docs(
        docs.where("doc_id IS NOT NULL"), counts_df.where("NOT kept OR count > 1")
    )
    duplicates_df = semi_join_docs(docs, counts_df.where("kept AND count > 1"))
    return unique_df.union(duplicates_df.dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    report_df = contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), slack=0
    )
    return anti_join_docs(docs, report_df.where("contaminated"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by marks such as ``<EMAIL>``, and there count ``n_chars`` again."""
    pii_df = with_personal_data(
        _pack_other_columns(docs), fit_detector(generate_synthetic_examples(docs))
    )
    has_pii = "size(personal_spans) > 0"
    if "n_chars" in docs.columns:
        n_chars = F.expr(f"if({has_pii}, length(redacted), others.n_chars)")
        pii_df = pii_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _restore_columns(
        pii_df.withColumn("text", F.expr(f"if({has_pii}, redacted, text)")), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a 4,096-token sequence."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temp_folder(spark) as folder:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), folder)
        # Packing materializes its own tokens, so its result stays valid after temp folder cleanup.
        return final_stage(spark, docs, sf_dir)


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in an ``others`` struct so they are not overwritten."""
    other_cols = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    return docs.select("text", F.struct(*other_cols).alias("others"))


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original columns of ``docs`` after ``_pack_other_columns``."""
    columns = [
        df["text"] if name == "text" else df["others"][name] for name in docs.columns
    ]
    return df.select(columns).toDF(*docs.columns)
