"""Tests for exact substring deduplication against a brute-force sliding window reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from slopeworks.llm import anchors, jobs, repeats
from slopeworks.llm.repeats import find_duplicate_windows, remove_repeats
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def brute_force_remove_repeats(docs, window_size):
    seen = set()
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


@pytest.mark.parametrize(
    ("length", "crowd"), [(1, 3), (9, 2048), (26, 1), (100, 2), (100, 2048)]
)
def test_deduplicates_copies_shared_passages_and_periodic_text(
    spark, monkeypatch, length, crowd
):
    monkeypatch.setattr(repeats, "RUNS_PER_BUCKET", crowd)
    monkeypatch.setattr(repeats, "COUNTED_AT_ONCE", 3000)
    monkeypatch.setattr(anchors, "WINDOWS_AT_ONCE", 700)
    rng = random.Random(length)
    passage = random_text(60, 0)
    texts = [
        f"{random_text(n % 9, n)} {passage[n : 40 + 9 * n]}é{random_text(9, -n)}"
        for n in range(30)
    ]
    texts += [replace_random_words(passage, n % 3, n) for n in range(12)] + [
        "ab" * 300,
        "a" * 250,
        "é" * 120,
    ]
    texts += [
        "".join(rng.choices("xy", k=300)),
        passage[:99],
        passage[:100],
        passage[100:],
    ]
    rng.shuffle(texts)
    docs = [(n - 20, text) for n, text in enumerate(texts)]
    assert collect_sorted_rows(remove_repeats(make_documents(spark, docs), length)) == [
        *brute_force_remove_repeats(docs, length)
    ]


def test_handles_null_empty_long_and_duplicate_rows(spark):
    long_text = random_text(100_000, 0)
    docs = [
        (1, None),
        (2, ""),
        (3, random_text(50, 1)),
        (4, f"{long_text} {long_text[5000:9000]}"),
    ]
    expected = list(brute_force_remove_repeats(docs, 100))
    result_df = remove_repeats(
        make_documents(spark, [*docs, docs[2], (None, docs[2][1])])
    )
    assert collect_sorted_rows(result_df) == sorted([*expected, expected[2]])


def test_suffix_sort_respects_depth_limit_and_group_boundaries():
    data = np.frombuffer(b"abcdeXabcdeYabcdZabcde", np.uint8)
    suffixes, first_occurrences = find_duplicate_windows(
        data, np.array([0, 6, 12, 17]), np.array([0, 0, 0, 1]), 5
    )
    assert (suffixes.tolist(), first_occurrences.tolist()) == ([0, 1], [0, 0])


def test_job_matches_brute_force_on_corpus(spark, data_root):
    docs = read_table_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(docs, 100)
    ]
    assert (
        collect_sorted_rows(jobs.repeated_passages(spark, str(data_root / "sf0.001")))
        == expected
    )
