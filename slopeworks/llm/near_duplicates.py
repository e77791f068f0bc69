"""Near-duplicate detection with MinHash LSH and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

1. Compute MinHash samples per text. Hash them into bands, and flip one sketch bit per sample.
2. Deduplicate identical texts, keeping one representative.
3. Treat texts that share a band as candidates. Equal samples cancel in the XOR of two sketches, so
   the remaining bits give a good estimate of high similarities. Cluster the candidates that pass.
4. Fetch only the clustered texts, and verify the matches against their full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)
from slopeworks.llm.batches import (
    Batches,
    to_binary_array,
    as_bytes,
    to_list_array,
    chunks,
    map_batches,
)
from slopeworks.llm.components import connected_components
from slopeworks.llm.frames import (
    semi_join_docs,
    broadcast_if_small,
    select_texts_with_id,
    materialize_result,
    materialize,
)
from slopeworks.llm.linking import link_within_groups
from slopeworks.llm.words import NOT_SPACE, Words, shingle_hashes, shingle_sets
from slopeworks.sources.folders import Folder, temp_folder

SAMPLES_PER_BAND = 8
SKETCH_BITS = 1024
# Reject a candidate if its estimate is this many standard deviations below the threshold.
SKETCH_MARGIN = 5
SKETCHES_PER_BLOCK = 1024
TEXT_BYTES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets reach a Jaccard similarity of ``threshold``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle. A pair exactly at the threshold shares no band with
    probability ``miss_rate``; this false negative rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0.6 <= self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"shingles need words, and odd sketches a high threshold: {self}"
            )

    @property
    def bands(self) -> int:
        band_mismatch_prob = max(1 - self.threshold**SAMPLES_PER_BAND, self.miss_rate)
        return math.ceil(math.log(self.miss_rate, band_mismatch_prob))

    @property
    def samples(self) -> int:
        return self.bands * SAMPLES_PER_BAND

    def estimate(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1e-300)
        return 1 + SKETCH_BITS / (4 * self.samples) * np.log(parity_bias)

    @property
    def lowest_estimate(self) -> float:
        """High-probability lower bound on the similarity estimate of a matching pair."""
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        load = 8 * self.samples * (1 - self.threshold) / SKETCH_BITS
        sketch_variance = (
            SKETCH_BITS * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        return (
            self.threshold
            - SKETCH_MARGIN * math.sqrt(sampling_variance + sketch_variance)
            - 2 / self.samples
        )

    def sign(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Compute the band keys and packed odd sketches, as two matrices with one row per text."""
        hashes, counts = shingle_hashes(words, self.shingle_words)
        shingles = hashes.astype(np.uint32) | 1
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        seeds = np.arange(1, self.samples + 1, dtype=np.uint64)
        min_hashes = np.zeros((self.samples, len(counts)), np.uint64)
        for row, multiplier in zip(min_hashes, splitmix64(seeds).astype(np.uint32) | 1):
            row[counts > 0] = np.minimum.reduceat(shingles * multiplier, starts)
        samples = splitmix64(min_hashes.T | seeds << 32)
        band_keys = samples.reshape(len(counts), self.bands, SAMPLES_PER_BAND).sum(
            axis=2
        )
        bit_indices = (samples % SKETCH_BITS).astype(int) + SKETCH_BITS * np.arange(
            len(counts)
        )[:, None]
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=SKETCH_BITS * len(counts)
        )
        return band_keys.view(np.int64), np.packbits(flip_counts & 1).reshape(
            len(counts), -1
        )

    def by_sketch(self, batch: pa.RecordBatch):
        """Build a filter that keeps candidates whose sketches indicate a possible match."""
        sketches = as_bytes(batch["sketch"])[0].view(np.uint64).reshape(len(batch), -1)
        passes_cutoff = (
            self.estimate(np.arange(SKETCH_BITS + 1)) >= self.lowest_estimate
        )
        return lambda row, candidates: candidates[
            passes_cutoff[
                np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
            ]
        ]

    def by_shingles(self, batch: pa.RecordBatch):
        """Build a filter that verifies candidates by exact Jaccard similarity of shingle sets."""
        sketch_filter = self.by_sketch(batch)
        shingles, sizes = shingle_sets(
            Words.of(batch["text"], NOT_SPACE), self.shingle_words
        )
        offsets = lengths_to_offsets(sizes)
        shingle_mask = np.zeros(len(shingles), bool)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )

        def filter_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = sketch_filter(row, candidates)
            row_shingles = shingles[offsets[row] : offsets[row + 1]]
            shingle_mask[row_shingles] = True
            hits = shingle_mask[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            shingle_mask[row_shingles] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return candidates[
                denominator * overlap
                >= numerator * (sizes[row] + sizes[candidates] - overlap)
            ]

        return filter_matches


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles``, near-duplicate ``component_id`` and ``kept`` flag.

    Each connected component is identified by its smallest id, and that document is kept. A text
    that is null or has no words never matches, even against identical texts. Duplicate rows are
    preserved, and rows with a null id are dropped.
    """
    texts = select_texts_with_id(docs)
    with temp_folder(docs.sparkSession) as folder:
        signatures = materialize(_compute_signatures(texts, config), folder)
        signature_aggs = [
            F.first(name).alias(name) for name in ("n_bytes", "bands", "sketch")
        ]
        distinct = signatures.where("n_shingles > 0").groupBy("digest")
        distinct = materialize(
            distinct.agg(F.min("doc_id").alias("doc_id"), *signature_aggs), folder
        )
        clusters = _find_candidate_clusters(distinct, config, folder)
        roots = _verify_clusters(clusters, distinct, texts, config, folder).toDF(
            "doc_id", "root"
        )
        roots_by_digest = distinct.join(roots, "doc_id", "left").selectExpr(
            "digest", "coalesce(root, doc_id) AS root"
        )
        groups = signatures.join(roots_by_digest, "digest", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "coalesce(root, doc_id) = doc_id AS kept",
        )
        return materialize_result("near-duplicates", groups)


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batches: Batches):
        for chunk in chunks(batches):
            for row_slice in slice_by_size(
                np.ones(len(chunk), int), SKETCHES_PER_BLOCK
            ):
                ids, text = chunk[row_slice].columns
                words = Words.of(text, NOT_SPACE)
                band_keys, sketches = config.sign(words)
                yield (
                    ids,
                    [hashlib.sha256(value.as_buffer()).digest()[:16] for value in text],
                    pc.binary_length(text),
                    shingle_sets(words, config.shingle_words)[1],
                    to_list_array(band_keys.ravel(), [config.bands] * len(ids)),
                    to_binary_array(sketches, np.full(len(ids), SKETCH_BITS // 8)),
                )

    schema = (
        "doc_id bigint, digest binary, n_bytes bigint, n_shingles bigint,"
        " bands array<bigint>, sketch binary"
    )
    return map_batches(texts, compute_batch_signatures, schema)


def _find_candidate_clusters(
    distinct: DataFrame, config: SimilarityConfig, folder: Folder
) -> DataFrame:
    """Cluster texts by sketch similarity, returning each member's ``group`` and ``merit`` score.

    An original text appears in more and larger buckets than any of its near duplicates, which
    makes it the best hub for comparisons.
    """
    band_keys = distinct.selectExpr("explode(bands) AS group", "doc_id")
    shared_keys = materialize(
        band_keys.groupBy("group").count().where("count > 1").drop("count"), folder
    )
    buckets = materialize(
        band_keys.join(broadcast_if_small(shared_keys), "group", "left_semi"), folder
    )
    buckets = buckets.selectExpr("*", "1L AS weight", "0 AS merit")
    sketches = distinct.select("doc_id", "sketch")
    edges = link_within_groups(
        buckets, sketches, config.by_sketch, SKETCHES_PER_BLOCK, folder
    )
    roots = connected_components(edges.select("doc_id", "label"), folder)
    attribute_dfs = [
        roots.selectExpr("explode(array(node, root)) AS doc_id", "root AS group"),
        edges.selectExpr("doc_id", "group_size AS merit"),
        distinct.selectExpr("doc_id", "n_bytes AS weight"),
    ]
    doc_attributes = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), attribute_dfs
    )
    members = doc_attributes.groupBy("doc_id").agg(
        F.expr("max(group) AS group"),
        F.expr("sum(merit) AS merit"),
        F.expr("max(weight) AS weight"),
    )
    return materialize(members.where("group IS NOT NULL"), folder)


def _verify_clusters(
    clusters: DataFrame,
    distinct: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    folder: Folder,
) -> DataFrame:
    deduped_texts = (
        semi_join_docs(texts, clusters)
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    texts_with_sketches = materialize(
        deduped_texts.join(distinct.select("doc_id", "sketch"), "doc_id"), folder
    )
    build_filter = config.by_shingles
    edges = link_within_groups(
        clusters, texts_with_sketches, build_filter, TEXT_BYTES_PER_BLOCK, folder
    )
    return connected_components(edges.select("doc_id", "label"), folder)
