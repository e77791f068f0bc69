"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Vectors are hash-partitioned into shards by id, and each shard has its own hash tables. Bucket size
is therefore bounded by shard size, however skewed the data, so buckets need no cap. Each query
block is sent to every shard. Candidates from all tables are ranked by their exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.llm.arrays import (
    change_mask,
    search_sorted_matches,
    segment_ids,
    concat_ranges,
)
from slopeworks.llm.batches import Batches, map_batches
from slopeworks.llm.frames import hash_sample, materialize_result, materialize
from slopeworks.llm.stable_hashing import NUM_TABLES, PStableHashes, tune_hashes
from slopeworks.operators.ordering import top_n_per_group
from slopeworks.sources.folders import temp_folder
from slopeworks.sources.tables import create_literal_df

# Target number of values per shard or block: vector components, plus hash keys for a shard.
NUMBERS_PER_SHARD = 2 << 20
VALUES_PER_BLOCK = 1 << 20
HASH_BATCH_SIZE = 128
GATHER_CHUNK_SIZE = 1 << 15
# Queries per matrix product. Larger batches waste work when queries share few candidates.
SCORE_BATCH_SIZE = 16

_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"


class SearchResult(NamedTuple):
    """The ``neighbours`` found, and the sampled queries' ``recall`` against brute force."""

    neighbours: DataFrame
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    recall: float = 0.97,
    sample_queries: int = 128,
    seed: int = 0,
) -> SearchResult:
    """Find the approximate top ``count`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own id. The result
    has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller
    id. Hash slots and probes are tuned to reach ``recall`` on at most ``sample_queries`` queries,
    whose ground truth is computed by brute force over all vectors.

    Rows are dropped if the id or vector is null, or the vector is zero or has a null or non-finite
    component. Rows are deduplicated by id, and shorter vectors are zero-padded.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if count < 1 or sample_queries < 1 or not 0 < recall <= 1:
        raise ValueError(
            "count and sample_queries must be positive, and recall a share"
        )
    spark = vectors.sparkSession
    with temp_folder(spark) as folder:
        vectors, queries = materialize(
            _filter_valid_vectors(vectors), folder
        ), materialize(_filter_valid_vectors(queries), folder)
        stat_exprs = "count(*)", "coalesce(max(size(embedding)), 0)", "max(length)"
        n_vectors, width, max_norm = vectors.selectExpr(*stat_exprs).first()
        n_queries, query_width, _ = queries.selectExpr(*stat_exprs).first()
        width = max(width, query_width)

        sample = hash_sample(queries, F.xxhash64("vec_id", F.lit(seed)), sample_queries)
        sample_ids, sample = _unpack_vectors(sample.toArrow(), width)
        ground_truth = _rank_pairs(
            _brute_force(vectors, sample_ids, sample, count), count
        )
        ground_truth = vectors.join(F.broadcast(ground_truth), "vec_id").toArrow()
        if not len(ground_truth):
            return SearchResult(
                _rank_pairs(create_literal_df(spark, [], _PAIR_SCHEMA), count), 1.0
            )
        query_ids = ground_truth["query_id"].to_numpy()
        neighbour_vectors = _unpack_vectors(ground_truth, width)[1]
        has_neighbours = np.isin(sample_ids, query_ids)
        neighbours = [
            neighbour_vectors[query_ids == query_id]
            for query_id in sample_ids[has_neighbours]
        ]
        hashes, measured_recall = tune_hashes(
            sample[has_neighbours], neighbours, max_norm, recall, seed
        )

        cores = spark.sparkContext.defaultParallelism
        shards = max(math.ceil(n_vectors * (width + NUM_TABLES) / NUMBERS_PER_SHARD), 2)
        blocks = max(
            math.ceil(n_queries * width / VALUES_PER_BLOCK), math.ceil(cores / shards)
        )
        pairs = _probe_shards(vectors, queries, hashes, count, shards, blocks)
        return SearchResult(
            materialize_result("neighbours", _rank_pairs(pairs, count)), measured_recall
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    ).withColumn(
        "length", F.expr("sqrt(aggregate(embedding, 0D, (sum, x) -> sum + x * x))")
    )
    valid_vectors = df.where(
        "vec_id IS NOT NULL AND length > 0 AND length < double('inf')"
    )
    deduped_vectors = valid_vectors.groupBy("vec_id").agg(
        F.expr("max(struct(length, embedding)) AS vector")
    )
    return deduped_vectors.select("vec_id", "vector.*")


def _unpack_vectors(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(table), width))
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    return table["vec_id"].to_numpy(), matrix


def _top_k_pairs(
    query_id: int, ids: np.ndarray, scores: np.ndarray, count: int
) -> list[np.ndarray]:
    """Return the query id, vector id and score columns for a query's top ``count`` matches."""
    cutoff = (
        np.partition(scores, -count - 1)[-count - 1] if len(ids) > count else -np.inf
    )
    indices = np.flatnonzero((scores >= cutoff) & (ids != query_id))
    indices = indices[np.lexsort((ids[indices], -scores[indices]))[:count]]
    return [np.full(len(indices), query_id), ids[indices], scores[indices]]


def _inner_products(
    matrix: np.ndarray, indices: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Compute inner products. Unlike matmul, this sums each row in the same order, keeping ties."""
    return np.concatenate(
        [
            np.einsum("ij,j->i", chunk, query)
            for chunk in _gather_row_chunks(matrix, indices)
        ]
    )


def _gather_row_chunks(matrix: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the selected matrix rows in chunks that fit in the CPU cache."""
    step = math.ceil(GATHER_CHUNK_SIZE / matrix.shape[1])
    for start in range(0, max(len(indices), 1), step):
        yield matrix.take(indices[start : start + step], axis=0)


def _shortlist_candidates(
    matrix: np.ndarray,
    queries: np.ndarray,
    candidate_masks: Iterator[np.ndarray],
    count: int,
    longest: float,
) -> Iterator[np.ndarray]:
    """For each query, yield the indices of the candidates that could rank in the top ``count``.

    Each small batch of queries is scored in one matrix product. This rounds differently from
    ``_inner_products``, so candidates within rounding error of the cutoff are kept.
    """
    float_info = np.finfo(float)
    for start in range(0, len(queries), SCORE_BATCH_SIZE):
        batch = queries[start : start + SCORE_BATCH_SIZE]
        masks = np.array(list(islice(candidate_masks, len(batch))))
        indices = np.flatnonzero(masks.any(axis=0))
        products = np.hstack(
            [batch @ chunk.T for chunk in _gather_row_chunks(matrix, indices)]
        )
        error_bounds = matrix.shape[1] * (
            float_info.eps * longest * np.abs(batch).sum(axis=1) + float_info.tiny
        )
        for mask, scores, error_bound in zip(
            masks.take(indices, axis=1), products, error_bounds
        ):
            candidates = np.flatnonzero(mask)
            if len(candidates) > count:
                # The cutoff allows one extra row, since the query may match itself.
                scores = scores[candidates]
                candidates = candidates[
                    scores
                    >= np.partition(scores, -count - 1)[-count - 1] - 4 * error_bound
                ]
            yield indices[candidates]


class _BucketIndex:
    """Inverted index from hash key to a shard's rows. Each row has ``NUM_TABLES`` keys."""

    def __init__(self, keys: np.ndarray):
        self._holders = (np.argsort(keys) // NUM_TABLES).astype(np.int32)
        keys = np.sort(keys)
        self._borders = np.flatnonzero(np.append(change_mask(keys), True))
        self._keys = keys[self._borders[:-1]]

    def visit(self, probes: np.ndarray, count: int) -> Iterator[np.ndarray]:
        """For each query, yield a mask of the rows in its probed buckets."""
        # Sort the probes of all queries together so that the lookup takes one pass over the keys.
        order = np.argsort(probes, axis=None)
        hits, positions = search_sorted_matches(self._keys, probes.take(order))
        buckets = np.full(probes.shape, -1)
        buckets.put(order[hits], positions)
        for query_buckets in buckets:
            query_buckets = query_buckets[query_buckets >= 0]
            starts = self._borders[query_buckets]
            ends = self._borders[query_buckets + 1]
            mask = np.zeros(len(self._holders) // NUM_TABLES, bool)
            mask[self._holders.take(concat_ranges(starts, ends - starts))] = True
            # Fall back to a full shard scan if the buckets have too few rows to fill a result.
            yield mask if np.count_nonzero(mask) > count else np.ones_like(mask)


def _rank_pairs(pairs: DataFrame, count: int) -> DataFrame:
    top_pairs = top_n_per_group(pairs, "query_id", [F.desc("score"), "vec_id"], count)
    return top_pairs.select("query_id", "rank", "vec_id", "score")


def _brute_force(
    vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, count: int
) -> DataFrame:
    def score_batches(batches: Batches):
        for batch in batches if len(queries) else ():
            ids, matrix = _unpack_vectors(pa.table(batch), queries.shape[1])
            top_pairs = [
                _top_k_pairs(query_id, ids, scores, count)
                for query_id, scores in zip(query_ids, queries @ matrix.T)
            ]
            yield [np.concatenate(column) for column in zip(*top_pairs)]

    return map_batches(vectors, score_batches, _PAIR_SCHEMA)


def _probe_shards(
    vectors: DataFrame,
    queries: DataFrame,
    hashes: PStableHashes,
    count: int,
    shards: int,
    blocks: int,
) -> DataFrame:
    """Return each query's top ``count`` matches from each shard."""
    width = len(hashes.directions) - 1

    def apply_in_batches(func, matrix):
        for start in range(0, len(matrix), HASH_BATCH_SIZE):
            yield from func(matrix[start : start + HASH_BATCH_SIZE])

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        (ids, matrix), (query_ids, query_matrix) = _unpack_vectors(
            shard, width
        ), _unpack_vectors(block, width)
        bucket_index = _BucketIndex(
            np.array(list(apply_in_batches(hashes.keys, matrix)), np.int64).ravel()
        )
        candidate_masks = apply_in_batches(
            lambda batch: bucket_index.visit(hashes.probe_keys(batch), count),
            query_matrix,
        )
        shortlists = _shortlist_candidates(
            matrix, query_matrix, candidate_masks, count, hashes.longest
        )
        top_pairs = [[ids[:0], ids[:0], np.zeros(0)]]
        for query_id, query, indices in zip(query_ids, query_matrix, shortlists):
            top_pairs.append(
                _top_k_pairs(
                    query_id,
                    ids[indices],
                    _inner_products(matrix, indices, query),
                    count,
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*top_pairs))), ["query_id", "vec_id", "score"]
        )

    def group_by_tile(df: DataFrame, tiles_expr: str):
        df = df.selectExpr(f"explode({tiles_expr}) AS tile", "vec_id", "embedding")
        return df.repartitionById(shards * blocks, "tile").groupBy("tile")

    shard_expr, block_expr = (
        f"int(pmod(xxhash64(vec_id), {n}))" for n in (shards, blocks)
    )
    vector_tiles_expr = (
        f"sequence({shard_expr} * {blocks}, ({shard_expr} + 1) * {blocks} - 1)"
    )
    query_tiles_expr = f"sequence({block_expr}, {shards * blocks - 1}, {blocks})"
    tiles = group_by_tile(vectors, vector_tiles_expr).cogroup(
        group_by_tile(queries, query_tiles_expr)
    )
    return tiles.applyInArrow(search_shard, _PAIR_SCHEMA)
