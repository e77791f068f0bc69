"""Test indexed phrase and proximity search against a brute-force reference."""

import hashlib
import random

import pytest

from slopeworks.llm import decontamination, jobs
from slopeworks.llm.decontamination import build_index, contamination, find_matches
from slopeworks.sources.tables import create_literal_df
from tests.llm.support import make_documents, random_text, read_table_rows, tokenize
from tests.support import collect_sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(docs, items, window, slack):
    phrases_by_first_word = {}
    for item_id, text in items:
        words = tokenize(text, WORD_PATTERN)
        for i in range(max(len(words) - window + 1, bool(words))):
            phrases_by_first_word.setdefault(words[i], []).append(
                (item_id, words[i : i + window])
            )
    for doc_id, text in docs:
        words = tokenize(text, WORD_PATTERN)
        exact_positions = set()
        near_positions = set()
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                if words[start : start + len(phrase)] == phrase:
                    exact_positions.update(range(start, start + len(phrase)))
                    matched_ids.add(item_id)
                for end in range(start + len(phrase), start + len(phrase) + slack + 1):
                    span_words = iter(words[start:end])
                    if words[end - 1 : end] == phrase[-1:] and all(
                        w in span_words for w in phrase
                    ):
                        near_positions.update(range(start, end))
        yield doc_id, len(words), len(exact_positions), len(near_positions), sorted(
            matched_ids
        )


@pytest.mark.parametrize(("window", "slack"), [(1, 0), (4, 0), (5, 2)])
def test_matches_brute_force_on_small_vocabulary(spark, monkeypatch, window, slack):
    monkeypatch.setattr(decontamination, "SEGMENT_BYTES", 500)
    monkeypatch.setattr(decontamination, "CANDIDATES_AT_ONCE", 40)
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", 150)
    rng = random.Random(window)
    docs = [(n, random_text(rng.randrange(40), n, vocabulary=5)) for n in range(80)]
    items = [(n, random_text(2 + n, -n, vocabulary=6)) for n in range(1, 8)]
    actual = collect_sorted_rows(
        contamination(
            make_documents(spark, docs), make_benchmark(spark, items), window, slack
        )
    )
    for row, expected in zip(
        actual, brute_force_contamination(docs, items, window, slack), strict=True
    ):
        doc_id, n_words, n_hit, n_near, item_ids = expected
        assert (*row[:3], row[4]) == (doc_id, n_words, n_hit, item_ids)
        assert n_hit <= row[3] <= n_near and (row[3] > 0) == (n_near > 0)
        assert row[5] == (n_hit > 0 and 20 * n_hit >= n_words)


def test_stored_index_supports_phrase_and_proximity_search(spark, folder):
    texts = [
        "The QUICK, brown fox",
        "x the very quick and brown",
        "brown quick the",
        "the quick",
    ]
    index = build_index(make_documents(spark, [*texts, "brown"], partitions=1), folder)
    items = make_benchmark(spark, [(7, "the quick brown")])
    assert collect_sorted_rows(find_matches(index, items, folder)) == [
        (0, 7, 0, 3, True)
    ]
    assert collect_sorted_rows(find_matches(index, items, folder, slack=1)) == [
        (0, 7, 0, 3, True)
    ]
    assert collect_sorted_rows(find_matches(index, items, folder, slack=2))[1:] == [
        (1, 7, 1, 6, False)
    ]


def test_handles_edge_case_documents_and_items(spark):
    long_text = f"{random_text(300_000, 0)} one two " + "two " * 50_000
    docs = [
        (1, None),
        (2, ""),
        (3, "one two"),
        (3, "one two"),
        (None, "one two"),
        (4, long_text),
    ]
    items = [
        (1, None),
        (2, "..."),
        (3, "one two"),
        (3, "one two"),
        (None, "Élan"),
        (4, "élan"),
    ]
    result_df = contamination(
        make_documents(spark, [*docs, (5, "Élan")]),
        make_benchmark(spark, items),
        slack=0,
    )
    assert collect_sorted_rows(result_df) == [
        (1, 0, 0, 0, [], False),
        (2, 0, 0, 0, [], False),
        *[(3, 2, 2, 2, [3], True)] * 2,
        (4, 350_002, 2, 2, [3], False),
        (5, 1, 1, 1, [], True),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = contamination(make_documents(spark, ["a b"]), make_benchmark(spark, []))
    assert collect_sorted_rows(result_df) == [(0, 2, 0, 0, [], False)]


def test_benchmark_overlap_job_on_corpus(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs = sorted(read_table_rows(data_dir, "documents", "doc_id", "text"))
    expected = []
    for doc_id, n_words, n_hit, _, item_ids in brute_force_contamination(
        docs, read_table_rows(data_dir, "benchmark", "item_id", "text"), 13, -1
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, n_words, n_hit, len(item_ids), digest, 0 < 20 * n_hit >= n_words)
        )
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(jobs.benchmark_overlap(spark, str(data_dir)).drop("n_near"))
        == expected
    )
