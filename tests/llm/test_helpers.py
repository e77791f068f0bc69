"""Test the array and tokenization helpers against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slopeworks.llm.arrays import merge_spans, lengths_to_offsets, slice_by_size
from slopeworks.llm.batches import rebatch_by_group
from slopeworks.llm.boosting import fit_trees
from slopeworks.llm.calibration import (
    fit_logistic,
    predict_probabilities,
    fit_isotonic,
    find_precision_threshold,
)
from slopeworks.llm.words import NOT_SPACE, Words, shingle_hashes, shingle_sets
from tests.llm.support import tokenize

fast_settings = settings(deadline=None, database=None, max_examples=150)
texts = st.lists(st.none() | st.text("aAb é\n\x00\x1c", max_size=30), max_size=6)


@fast_settings
@given(texts, st.integers(1, 4))
def test_words_and_shingles_match_python(texts, size):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:], NOT_SPACE)
    expected = [tokenize(text, r"[^\x20\x09-\x0D]+") for text in texts]
    assert words.spellings().to_pylist() == [
        word.encode() for tokens in expected for word in tokens
    ]
    assert words.per_text.tolist() == list(map(len, expected))

    shingles = [
        [
            tuple(tokens[i : i + size])
            for i in range(max(len(tokens) - size + 1, bool(tokens)))
        ]
        for tokens in expected
    ]
    flat_shingles = [shingle for text_shingles in shingles for shingle in text_shingles]
    hashes, _ = shingle_hashes(words, size)
    assert (
        len(set(hashes))
        == len(set(flat_shingles))
        == len(set(zip(hashes, flat_shingles, strict=True)))
    )
    shingle_ids, set_sizes = shingle_sets(words, size)
    id_sets = [
        set(ids)
        for ids in np.split(shingle_ids, lengths_to_offsets(set_sizes)[1:])[:-1]
    ]
    assert [len(a & b) for a in id_sets for b in id_sets] == [
        len(set(a) & set(b)) for a in shingles for b in shingles
    ]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 5), st.integers(-2, 2))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths, groups = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(starts, starts + lengths, groups)))
    covered = {
        (group, pos) for start, n, group in spans for pos in range(start, start + n)
    }
    assert sorted((g, pos) for *span, g in merged for pos in range(*span)) == sorted(
        covered
    )
    assert not any((group, end) in covered for _, end, group in merged)


def test_slice_by_size_respects_limit_except_for_oversized_items():
    slices = slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_rebatch_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"k": pa.array(k, pa.int64())})
        for k in ([1, 2], [], [2], [2, 3])
    ]
    actual = [
        (batch["k"].tolist(), sizes.tolist())
        for batch, sizes in rebatch_by_group(batches, "k")
    ]
    assert actual == [([1], [1]), ([2, 2, 2], [3]), ([3], [1])]


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(0).integers(0, 100, (3000, 4))
    labels = (features[:, 0] > 20) ^ (features[:, 2] > 40)
    trees = fit_trees(features[:2000], labels[:2000])
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.99


def test_calibration_recovers_observed_rates():
    features = np.array([[0.0], [0.0], [1.0], [1.0]])
    labels = np.array([0, 1, 0, 1])
    weights = fit_logistic(features, labels, np.array([9e5, 1e5, 2e5, 8e5]))
    np.testing.assert_allclose(
        predict_probabilities(features[::2], weights), [0.1, 0.8], atol=1e-4
    )
    probabilities = np.array([0.2, 0.6, 0.7, 0.9])
    assert find_precision_threshold(probabilities, np.array([1, 0, 1, 1]), 0.9) == 0.7
    assert find_precision_threshold(probabilities, np.zeros(4), 0.9) == np.inf


def test_isotonic_regression_pools_decreasing_rates():
    rates = fit_isotonic(np.array([1, 6, 5, 1, 9]), np.full(5, 10))
    np.testing.assert_allclose(rates, [0.1, 0.4, 0.4, 0.4, 0.9])
