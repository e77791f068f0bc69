"""Tests for lossless sequence packing and for packing plans on arbitrary length histograms."""

import os
import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slopeworks.llm import jobs, packing_plan, tokens
from slopeworks.llm.packing import pack_sequences, sequences
from slopeworks.llm.packing_plan import (
    combinations,
    mixed_combinations,
    plan_packing,
    solve_repeats,
)
from slopeworks.llm.tokens import Encoder
from tests.llm.support import make_documents, random_text, read_table_rows

EDGE_CASE_TEXTS = [
    "",
    " \n\t",
    "It's <|endoftext|> <|ENDOFTEXT|>x, isn't it?",
    "ΟΔΟΣ İ é ́x J̌ a\xa0b c\x1cd\x85e \x00 語🙂 12.5",
    "x" * 9000,
    "Ärger, ÉTÉ! Straße. straße.. µs ªb ÿ? a×b",
]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that none has gaps or overlaps."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


def measure_shuffle_bytes(df):
    """Execute a DataFrame and return its total shuffle bytes. Requires a non-adaptive plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total_bytes = 0
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
    return total_bytes


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    encoder = Encoder(get_tokenizer_path(name).read_text(encoding="utf-8"))
    assert encoder.by_word == bool(encoder.shortcut) == by_word
    for texts in (
        [""],
        [random_text(50, 0, 90)],
        EDGE_CASE_TEXTS,
        [random_text(99, 1, 90), *EDGE_CASE_TEXTS],
    ):
        ids, counts = encoder.encode(pa.array(texts))
        assert list(
            map(list, np.split(ids, counts.cumsum())[:-1])
        ) == reference_token_ids(texts, name)


@settings(deadline=None, database=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 60)), st.integers(0, 2))
def test_plan_places_every_token_exactly_once(counts, max_padding):
    histogram = np.array([counts.get(size, 0) for size in range(25)])
    sources, targets = [], []
    for slot in plan_packing(histogram, 3, max_padding):
        for n in range(slot.pieces):
            sequence, position = divmod(n, slot.per_sequence)
            for i in range(slot.length):
                sources.append((slot.size, slot.first_rank + n, slot.skip + i))
                offset = slot.offset + position * slot.length + i
                targets.append((slot.first_sequence + sequence, offset))
    expected_sources = [
        (size, *position)
        for size, n in counts.items()
        for position in np.ndindex(n, size)
    ]
    assert sorted(sources) == sorted(expected_sources)
    lengths = (
        np.bincount([sequence for sequence, _ in targets])
        if targets
        else np.zeros(0, int)
    )
    assert sorted(targets) == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]
    assert (lengths <= 24).all() and (lengths[:-1] >= 24 - max_padding).all()


def test_solver_recovers_counts_of_perfect_packing():
    histogram = np.zeros(13, int)
    histogram[[12, 7, 5, 2, 4]] = 10, 300, 300 + 2 * 50, 50, 3 * 20
    sizes, multiplicities = combinations(histogram > 0, 3)
    repeats = solve_repeats(sizes, multiplicities, histogram)
    actual = {
        tuple(np.repeat(*combo).tolist()): round(n)
        for *combo, n in zip(sizes, multiplicities, repeats)
    }
    assert actual == {(12,): 10, (7, 5): 300, (5, 5, 2): 50, (4, 4, 4): 20}
    assert all(slot.length == slot.size for slot in plan_packing(histogram, 3, 0))


@settings(deadline=None, database=None, max_examples=40)
@given(st.sets(st.integers(1, 30)), st.integers(1, 5))
def test_mixed_combinations_enumerates_run_pairs_that_fill_window(sizes, max_depth):
    sorted_sizes = sorted(sizes)
    runs = [
        sorted_sizes[start:end]
        for end in range(len(sorted_sizes) + 1)
        for start in range(end)
    ]
    pairs = (lower + upper for lower in runs for upper in runs if lower[-1] < upper[0])
    expected = [
        combo for combo in pairs if sum(combo) == 30 and len(combo) <= max_depth
    ]
    combos = zip(*mixed_combinations(np.isin(np.arange(31), sorted_sizes), max_depth))
    assert sorted(sorted(np.repeat(*combo)) for combo in combos) == sorted(expected)


@pytest.mark.parametrize(("pieces", "share"), [(1000, 0.8), (10_000, 0.95)])
def test_solver_places_most_pieces_for_sparse_histogram(monkeypatch, pieces, share):
    leftover_counts = [0]
    original_fill = packing_plan._fill_greedily

    def fill_spy(piece_groups, *limits):
        leftover_counts.append(sum(group.pieces for group in piece_groups))
        return original_fill(piece_groups, *limits)

    monkeypatch.setattr(packing_plan, "_fill_greedily", fill_spy)
    lengths = np.random.default_rng(0).lognormal(6.3, 1, pieces).astype(int) % 4096 + 1
    plan_packing(np.bincount(lengths, minlength=4097), 8, 4)
    assert max(leftover_counts) < (1 - share) * pieces


def test_plan_for_billions_of_pieces_stays_small():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 10**6).astype(int) % 4096 + 1
    histogram = np.bincount(lengths, minlength=4097) * 30_011
    histogram[2049] += 10**10
    slots = plan_packing(histogram, 8, 4)
    assert len(slots) < 200_000
    assert sum(slot.pieces * slot.length for slot in slots) == histogram @ np.arange(
        4097
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        random_text(20_000, 0),
        *[random_text(12, 1)] * 150,
    ]
    texts += [random_text(n % 40, n) for n in range(200)]
    pieces_df = pack_sequences(
        make_documents(spark, [*texts, (None, "no id")]),
        get_tokenizer_path(),
        2,
        window=64,
    )
    rows = sorted(pieces_df.collect())
    lengths = sequence_lengths(rows)
    assert max(lengths) == 64 and min(lengths[:-1]) >= 60

    padded = {
        row.sequence_id: row
        for row in sequences(pieces_df, 70_000, window=64).collect()
    }
    for sequence_id, length in enumerate(lengths):
        assert list(np.frombuffer(padded[sequence_id].ids, "<u4")[length:]) == [
            70_000
        ] * (64 - length)
    for (_, doc_pieces), ids in zip(
        groupby(rows, lambda row: row.doc_id), reference_token_ids(texts), strict=True
    ):
        unpacked_ids = []
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens) == (len(unpacked_ids), len(ids) + 1)
            sequence = np.frombuffer(padded[piece.sequence_id].ids, "<u4")
            unpacked_ids += sequence[
                piece.offset : piece.offset + piece.length
            ].tolist()
        assert unpacked_ids == [*ids, 2]


def test_packing_preserves_duplicate_rows(spark):
    pieces = pack_sequences(
        make_documents(spark, [(1, "a b")] * 3), get_tokenizer_path(), 2
    ).collect()
    assert sequence_lengths(pieces) == [9]


def test_token_ids_are_not_shuffled_unless_selected_or_split(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    pieces_df = jobs.training_pieces(
        make_documents(spark, ["a " * 200_000, *["b " * 2500] * 3])
    )
    assert pieces_df.where("start % 4096 > 0").count() > 0
    assert (
        10 * measure_shuffle_bytes(pieces_df.drop("ids"))
        < measure_shuffle_bytes(pieces_df)
        < 1.05 * 4 * 207_500
    )


def test_checksums_of_whole_and_split_pieces_with_edge_case_rows(spark):
    same_id_texts = ["a b", "c d", "e f", "a b"]
    texts = [
        None,
        "",
        (None, "no id"),
        *["a b c d e " * 500] * 3,
        *((9, text) for text in same_id_texts),
    ]
    pieces_df = jobs.training_pieces(make_documents(spark, texts))
    rows = sorted(pieces_df.collect())
    assert any(row.start for row in rows)
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in rows)
    assert sorted(pieces_df.drop("ids").collect()) == [row[:-1] for row in rows]
    short_docs = [
        (r.doc_id, np.frombuffer(r.ids, "<u4").tolist())
        for r in rows
        if r.doc_tokens < 9
    ]
    assert sorted(short_docs) == sorted(
        [
            (0, [2]),
            (1, [2]),
            *((9, [*ids, 2]) for ids in reference_token_ids(same_id_texts)),
        ]
    )
    assert (
        sorted(jobs.training_pieces(make_documents(spark, texts, 1)).collect()) == rows
    )


def test_job_packs_corpus_losslessly_with_little_padding(spark, data_root):
    doc_ids, texts = zip(
        *read_table_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    )
    tokens_by_doc = {
        n: np.array([*ids, 2], "<u4")
        for n, ids in zip(doc_ids, reference_token_ids(texts))
    }
    pieces = sorted(jobs.packed_pieces(spark, str(data_root / "sf0.01")).collect())
    packed_counts = Counter()
    for doc_id, start, length, checksum, *_ in pieces:
        assert (start, checksum) == (
            packed_counts[doc_id],
            zlib.crc32(tokens_by_doc[doc_id][start : start + length]),
        )
        packed_counts[doc_id] += length
    assert packed_counts == {n: len(ids) for n, ids in tokens_by_doc.items()}
    assert packed_counts.total() > 0.99 * 4096 * len(sequence_lengths(pieces))
