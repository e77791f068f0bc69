"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slopeworks.llm import jobs, near_duplicates
from slopeworks.llm.components import connected_components
from slopeworks.llm.linking import link_within_groups
from slopeworks.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from slopeworks.llm.words import NOT_SPACE, Words
from slopeworks.sources.tables import create_literal_df
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_text,
    spelled,
    read_table_rows,
    tokenize,
)
from tests.support import collect_sorted_rows


def shingles(text, size):
    words = tokenize(text, r"[^\x20\x09-\x0D]+")
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(docs, shingle_size, threshold_percent):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= threshold_percent * (len(x) + len(y) - overlap)
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), roots[n], roots[n] == n) for n in shingle_sets
    )


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 7), (5, 80, 1024)])
def test_groups_match_brute_force_near_similarity_threshold(
    spark, monkeypatch, size, percent, block
):
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "TEXT_BYTES_PER_BLOCK", 1000 * block)
    original = random_text(200, 0)
    chain = [random_text(150, 1)]
    passage = random_text(70, 2)
    for n in range(25):
        chain.append(replace_random_words(chain[-1], 3, n))
    texts = [
        original,
        *(replace_random_words(original, 2 + n % 6, n) for n in range(60)),
        *chain,
    ]
    texts += [f"{passage} {random_text(5 + n % 6, n)}" for n in range(30)] + [
        chain[3]
    ] * 20
    random.Random(0).shuffle(texts)
    expected = brute_force_near_duplicates(list(enumerate(texts)), size, percent)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 80
    result_df = near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(size, percent / 100)
    )
    assert collect_sorted_rows(result_df) == expected


def test_edge_case_texts_and_pair_exactly_at_threshold(spark):
    words = list(map(spelled, range(22)))
    long_text = random_text(200_000, 0)
    texts = [
        None,
        "",
        " \n",
        "",
        "A b",
        "a  B\n",
        "b a",
        "É",
        "é",
        "x " * 9,
        "x x x",
        "x x",
    ]
    texts += [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        long_text,
        replace_random_words(long_text, 9, 0),
    ]
    docs = list(enumerate(texts))
    expected = brute_force_near_duplicates(docs, 3, 85)
    assert [row[2] for row in expected[12:15]] == [12, 12, 14]
    docs_df = make_documents(spark, [*docs, docs[5], (None, "a b")])
    assert collect_sorted_rows(
        near_duplicate_groups(docs_df, SimilarityConfig(3, 0.85))
    ) == sorted([*expected, expected[5]])


def test_sketches_estimate_high_jaccard_similarities():
    config = SimilarityConfig()
    original = random_text(2000, 0)
    texts = [
        original,
        *(
            replace_random_words(original, num_edits, num_edits)
            for num_edits in range(0, 60, 3)
        ),
    ]
    _, sketches = config.sign(Words.of(pa.array(texts), NOT_SPACE))
    estimates = config.estimate(np.bitwise_count(sketches ^ sketches[0]).sum(axis=1))
    shingle_sets = [shingles(text, 5) for text in texts]
    errors = estimates - [
        len(s & shingle_sets[0]) / len(s | shingle_sets[0]) for s in shingle_sets
    ]
    assert np.abs(errors).max() < 0.06 and abs(errors.mean()) < 0.02
    assert (
        1 - 0.8**near_duplicates.SAMPLES_PER_BAND
    ) ** config.bands <= config.miss_rate


def test_comparison_count_is_linear_for_large_group_of_similar_docs(spark, folder):
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(rows):
        ids = rows["doc_id"].to_numpy()

        def find_similar(row, candidates):
            comparisons.add(len(candidates))
            return candidates[(ids[candidates] > 2) & (ids[row] > 2)]

        return find_similar

    members_df = spark.range(5000).selectExpr(
        "0L AS group", "id AS doc_id", "1L weight", "-id merit"
    )
    edges_df = link_within_groups(
        members_df, members_df.select("doc_id"), make_matcher, 100, folder
    )
    roots_df = connected_components(edges_df.select("doc_id", "label"), folder)
    assert collect_sorted_rows(roots_df) == [(node, 3) for node in range(4, 5000)]
    assert comparisons.value < 8 * 5000


def test_connected_components_of_path_and_star_graphs(spark, folder):
    path = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_literal_df(spark, edges * 2, "a bigint, b bigint"), folder
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_job_matches_brute_force_on_corpus(spark, data_root):
    docs = read_table_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    assert collect_sorted_rows(
        jobs.near_copies(spark, str(data_root / "sf0.01"))
    ) == brute_force_near_duplicates(docs, 3, 85)
