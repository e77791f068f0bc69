"""Tests for approximate nearest neighbour search against brute-force search."""

import numpy as np
import pytest

from slopeworks.llm import jobs, neighbours
from slopeworks.llm.neighbours import nearest_neighbours
from slopeworks.llm.stable_hashing import NUM_TABLES, tune_hashes
from slopeworks.sources.tables import create_literal_df
from tests.llm.support import read_table_rows
from tests.support import INF, NAN, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(results, matrix, queries, count):
    """Validate scores, ordering and ranks, then return the fraction of true neighbours found."""
    hits = 0
    for query, offset in zip(queries, range(0, len(results), count), strict=True):
        query_ids, ranks, ids, scores = map(
            list, zip(*results[offset : offset + count])
        )
        exact_scores = matrix @ matrix[query]
        assert (query_ids, ranks) == ([query] * count, list(range(1, count + 1)))
        np.testing.assert_allclose(scores, exact_scores[ids], rtol=1e-12)
        assert scores == sorted(scores, reverse=True) and query not in ids
        exact_scores[query] = -np.inf
        hits += len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:count]))
    return hits / len(results)


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_recall_for_out_of_sample_queries(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_SHARD", 100_000)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 24)) * rng.lognormal(0, spread, (6000, 1))
    vectors_df = create_literal_df(spark, enumerate(matrix), EMBEDDING_SCHEMA)
    result = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), 10, sample_queries=64
    )
    assert result.recall >= 0.97
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(result.neighbours), matrix, range(0, 6000, 10), 10
        )
        > 0.93
    )


def test_probes_are_ordered_by_hit_rate_and_selective_on_clustered_data():
    rng = np.random.default_rng(0)
    matrix = np.tile(rng.normal(size=(200, 32)), (20, 1)) + rng.normal(
        0, 0.4, (4000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hashes, _ = tune_hashes(
        matrix[:50], [matrix[n + 200 :: 200] for n in range(50)], 1, 0.97, 0
    )
    keys = hashes.keys(matrix)
    probes = hashes.probe_keys(matrix[50:100])
    assert (
        np.mean([np.isin(keys, query_probes).any(axis=1) for query_probes in probes])
        < 0.05
    )
    hits = sum(
        np.isin(query_probes, keys[n + 250 :: 200])
        for n, query_probes in enumerate(probes)
    )
    first, second, third = (part.mean() for part in np.array_split(hits, 3))
    assert first > second > third


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [(0, [1.0, 0.0]), (5, [2.0]), (5, [2.0]), (4, [2.0, 7.0]), (6, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 9.0],
        [NAN, 9.0],
        [INF, 9.0],
        [9.0, -INF],
    ]
    vectors_df = create_literal_df(
        spark,
        [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        EMBEDDING_SCHEMA,
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10")
    ).neighbours
    assert collect_sorted_rows(result_df) == [
        (0, 1, 4, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 6, -1.0),
    ]


def test_bucket_index_matches_probe_keys_or_falls_back_to_full_scan():
    rng = np.random.default_rng(0)
    keys = rng.integers(-900, 900, (200, NUM_TABLES))
    probes = rng.integers(-999, 999, (50, 3))
    match_mask = np.array(
        [np.isin(keys, query_probes).any(axis=1) for query_probes in probes]
    )
    needs_full_scan = match_mask.sum(axis=1, keepdims=True) <= 8
    assert needs_full_scan.any() and not needs_full_scan.all()
    actual = list(neighbours._BucketIndex(keys.ravel()).visit(probes, 8))
    np.testing.assert_array_equal(actual, match_mask | needs_full_scan)


@pytest.mark.parametrize("scale", [1e-160, 1.0, 1e150])
def test_shortlists_preserve_top_k_despite_rounding_error(scale):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=37) * rng.normal(1, 1e-15, (900, 37)) * scale
    queries = matrix[:40]
    candidate_mask = rng.random((40, 900)) < np.linspace(0, 1, 40)[:, None]
    max_norm = np.linalg.norm(matrix, axis=1).max()

    def get_top_k(n, rows):
        return neighbours._top_k_pairs(
            n, rows, neighbours._inner_products(matrix, rows, queries[n]), 5
        )

    shortlists = neighbours._shortlist_candidates(
        matrix, queries, iter(candidate_mask), 5, max_norm
    )
    for n, rows in zip(range(40), shortlists, strict=True):
        np.testing.assert_array_equal(
            get_top_k(n, rows), get_top_k(n, np.flatnonzero(candidate_mask[n]))
        )


def test_shortlists_keep_only_top_candidates_for_rescoring():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24))
    candidate_mask = rng.random((40, 3000)) < 0.5
    scores = np.where(candidate_mask, matrix[:40] @ matrix.T, -INF)
    shortlists = list(
        neighbours._shortlist_candidates(
            matrix, matrix[:40], iter(candidate_mask), 5, 9.0
        )
    )
    np.testing.assert_array_equal(shortlists, np.sort(np.argsort(-scores)[:, :6]))


def test_many_queries_with_null_short_and_duplicate_vectors(spark):
    queries = [(n, [float(n), 1.0]) for n in range(1, 200)] * 2 + [
        (None, [1.0]),
        (200, None),
    ]
    vectors = [(7, [2.0]), (7, [2.0]), (7, None), (None, [3.0]), (8, [])]
    result = nearest_neighbours(
        *(
            create_literal_df(spark, rows, EMBEDDING_SCHEMA)
            for rows in (vectors, queries)
        )
    )
    assert collect_sorted_rows(result.neighbours) == [
        (n, 1, 7, 2.0 * n) for n in range(1, 200) if n != 7
    ]


def test_handles_heavily_duplicated_vector(spark):
    matrix = np.random.default_rng(0).normal(size=(900, 37))
    matrix[::3] = matrix[0]
    vectors_df = create_literal_df(spark, enumerate(matrix), EMBEDDING_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 3"), count=4
    ).neighbours
    assert [row[2] for row in collect_sorted_rows(result_df)] == [0, 6, 9, 12]


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_when_no_neighbours_exist(spark, n_vectors, n_queries):
    input_dfs = (
        create_literal_df(spark, [(0, [1.0])] * n, EMBEDDING_SCHEMA)
        for n in (n_vectors, n_queries)
    )
    result = nearest_neighbours(
        *(df.selectExpr("*", "1 AS score", "2 AS length") for df in input_dfs)
    )
    assert result.neighbours.columns == ["query_id", "rank", "vec_id", "score"]
    assert result.neighbours.count() == 0


def test_job_recall_on_corpus(spark, data_root):
    rows = sorted(
        read_table_rows(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
    )
    matrix = np.array([vector for _, vector in rows])
    actual = collect_sorted_rows(
        jobs.similar_embeddings(spark, str(data_root / "sf0.1"))
    )
    assert (
        validate_and_compute_recall(actual, matrix, range(0, len(matrix), 20), 20)
        > 0.95
    )
