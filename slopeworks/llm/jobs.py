"""Predefined corpus jobs. Each reads Parquet tables from a folder and returns row-level results."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from slopeworks.llm.decontamination import contamination
from slopeworks.llm.frames import broadcast_if_small
from slopeworks.llm.licenses import with_licenses
from slopeworks.llm.main_text import with_main_text
from slopeworks.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from slopeworks.llm.neighbours import nearest_neighbours
from slopeworks.llm.packing import pack_sequences
from slopeworks.llm.personal_candidates import RULES
from slopeworks.llm.personal_data import fit_detector, with_personal_data
from slopeworks.llm.personal_examples import generate_synthetic_examples
from slopeworks.llm.repeats import remove_repeats
from slopeworks.llm.sharding import Sharding
from slopeworks.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from slopeworks.sources.folders import workspace

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.5
# Hold out 20% of documents from toxicity model training for evaluation.
HOLDOUT_PREDICATE = "crc32(binary(string(doc_id))) % 5 = 0"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap, with a count and hash of matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_sql = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_sql}, 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, their spans and whether any restricts its use."""
    spans_sql = "transform(licenses, m -> concat_ws(':', m.license, m.start, m.end))"
    return with_licenses(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_notices",
        "array_join(sort_array(array_distinct(licenses.license)), ',') AS licenses",
        "array_contains(licenses.terms, 'restricted') AS restricted",
        "array_min(licenses.containment) AS least_containment",
        f"array_join({spans_sql}, ',') AS spans",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of what rules find, and all spans."""
    docs = _read_texts(spark, data_dir)
    rule_spans_sql = "filter(personal_spans, s -> s.by_rule)"

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return with_personal_data(
        docs, fit_detector(generate_synthetic_examples(docs))
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({rule_spans_sql}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in RULES
        ),
        f"sha2({format_spans_sql(rule_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('personal_spans')} AS spans",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 4,096 tokens."""
    return training_pieces(_read_texts(spark, data_dir)).drop("ids")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed document chunks with a checksum of their token ids.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_sequences(docs, tokenizer_path, END_OF_DOCUMENT, checksum=True).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag those held out from training."""
    return with_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {TOXICITY_THRESHOLD}) AS predicted",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    labels = broadcast_if_small(labels.select("doc_id", "toxic").distinct())
    return fit_toxicity(_read_texts(spark, data_dir).join(labels, "doc_id"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), count=20
    ).neighbours


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; report removal counts and a hash of the kept text."""
    return remove_repeats(_read_texts(spark, data_dir), length=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 16 MiB of text and return a per-document manifest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded_docs, shard_metadata = Sharding().write(docs, workspace(spark, "shards"))
    assignments = sharded_docs.selectExpr(
        "doc_id", "shard_id", "coalesce(octet_length(text), 0L) AS n_bytes"
    )
    return assignments.join(shard_metadata, "shard_id").select(
        "doc_id", "n_bytes", *shard_metadata.columns
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


JOBS = (
    benchmark_overlap,
    stated_licenses,
    personal_data_spans,
    near_copies,
    packed_pieces,
    toxicity_scores,
    similar_embeddings,
    repeated_passages,
    shard_manifest,
    page_texts,
)
