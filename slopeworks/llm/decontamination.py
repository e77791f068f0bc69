"""Detect benchmark contamination in training text using a positional inverted index.

The index is partitioned by document, as in a search engine: each row is a *segment* holding the
postings for a few megabytes of text. This bounds posting list length even for the most frequent
words, and neither building nor searching the index requires a shuffle. A word is a run of ASCII
letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.llm.arrays import (
    search_sorted_matches,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    slice_by_size,
    concat_ranges,
)
from slopeworks.llm.batches import Batches, to_list_array, chunks, map_batches
from slopeworks.llm.frames import select_texts_with_id, materialize_result, materialize
from slopeworks.llm.words import ALPHANUMERIC, Words, shingle_columns
from slopeworks.sources.folders import Folder, temp_folder

SEGMENT_BYTES = 4 << 20
# Approximate text size of each block of items. Blocks are broadcast and searched one at a time.
ITEM_BLOCK_BYTES = 2 << 20
CANDIDATES_AT_ONCE = 1 << 19

# ``postings`` holds word positions grouped by term, delta-encoded as 32-bit integers.
INDEX_SCHEMA = (
    "doc_ids array<bigint>, doc_words array<bigint>,"
    " terms array<binary>, frequencies array<int>, postings binary"
)
MATCH_SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint, exact boolean"


def build_index(docs_df: DataFrame, folder: Folder) -> DataFrame:
    """Build and return a positional inverted index, materialized under ``folder``."""

    def build_segments(batches: Batches):
        for chunk in chunks(batches, limit=SEGMENT_BYTES):
            words = Words.of(chunk["text"], ALPHANUMERIC)
            terms, term_ids = words.encoded()
            sorted_postings = np.sort(
                term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
            )
            list_columns = chunk["doc_id"], words.per_text, terms, np.bincount(term_ids)
            postings = np.diff(sorted_postings, prepend=0).astype("<u4").tobytes()
            yield *(to_list_array(values, [len(values)]) for values in list_columns), [
                postings
            ]

    return materialize(
        map_batches(select_texts_with_id(docs_df), build_segments, INDEX_SCHEMA), folder
    )


def find_matches(
    index_df: DataFrame,
    items_df: DataFrame,
    folder: Folder,
    window: int = 13,
    slack: int = 0,
) -> DataFrame:
    """Return the word spans ``[start, end)`` where documents match benchmark items.

    Each item is split into overlapping phrases of ``window`` words; a shorter item is one phrase.
    A match is either ``exact`` or a proximity match, with the words in order and up to ``slack``
    extra words among them. Overlapping matches of the same type and item are merged. Items with
    no words match nothing, and items with a null ID are reported with a null ``item_id``.
    """
    if window < 1 or slack < 0:
        raise ValueError("the window must be positive, and the slack not negative")
    items_df = materialize(
        items_df.selectExpr("bigint(item_id) AS item_id", "text").distinct(), folder
    )
    (total_bytes,) = items_df.selectExpr("sum(octet_length(text) + 8)").first()
    num_blocks = math.ceil((total_bytes or 1) / ITEM_BLOCK_BYTES)
    block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
    match_dfs = [
        _search_index(index_df, items_df.where(block_id == n), folder, window, slack)
        for n in range(num_blocks)
    ]
    return reduce(DataFrame.union, match_dfs)


def contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    window: int = 13,
    slack: int = 2,
    min_percent: int = 5,
) -> DataFrame:
    """Report each document's overlap with the benchmark items (``item_id``, ``text``).

    Of a document's ``n_words``, ``n_hit`` are covered by exact matches of the items in
    ``item_ids``, and ``n_near`` by exact or proximity matches. A document is ``contaminated`` if
    exact matches cover at least one word and at least ``min_percent`` percent of its words.

    Null or empty text has no words and is clean. Duplicate items count once, duplicate documents
    each get a row, and documents with a null ID are dropped. A text longer than a segment gets
    its own segment. Other columns are ignored. With no items, all documents are clean; with no
    documents, the result is empty.
    """
    with temp_folder(docs_df.sparkSession) as folder:
        index_df = build_index(docs_df, folder)
        span = F.struct("start", "end")
        coverage_df = (
            find_matches(index_df, items_df, folder, window, slack)
            .groupBy("doc_id")
            .agg(
                _count_covered_positions(
                    F.collect_set(F.when(F.col("exact"), span))
                ).alias("n_hit"),
                _count_covered_positions(F.collect_set(span)).alias("n_near"),
                F.expr(
                    "sort_array(collect_set(item_id) FILTER (WHERE exact)) AS item_ids"
                ),
            )
        )
        word_counts_df = index_df.selectExpr(
            "inline(arrays_zip(doc_ids, doc_words)) AS (doc_id, n_words)"
        )
        report_df = word_counts_df.join(coverage_df, "doc_id", "left").fillna(
            0, ["n_hit", "n_near"]
        )
        result_columns = {
            "item_ids": F.expr("coalesce(item_ids, array())"),
            "contaminated": F.expr(
                f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"
            ),
        }
        return materialize_result(
            "contamination", report_df.withColumns(result_columns)
        )


def _count_covered_positions(spans):
    """Count the positions covered by at least one span in an array column."""

    def add_span(acc, span):
        end = F.greatest(acc.end, span.end)
        newly_covered = end - F.greatest(acc.end, span.start)
        return F.struct((acc.total + newly_covered).alias("total"), end.alias("end"))

    return F.aggregate(
        F.sort_array(spans), F.expr("struct(0L AS total, 0L AS end)"), add_span
    ).total


class _Phrases(NamedTuple):
    """Distinct item phrases. ``words`` holds 1-based word IDs, with short phrases zero-padded."""

    vocabulary: pa.Array
    words: np.ndarray
    # Phrase ``used[i]`` belongs to the item ``item_ids[users[i]]``.
    used: np.ndarray
    users: np.ndarray
    item_ids: pa.Array


def _extract_phrases(items: pa.Table, window: int) -> _Phrases:
    words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
    vocabulary, word_ids = words.encoded()
    columns, counts = shingle_columns(word_ids + 1, words.per_text, window)
    unique_phrases, phrase_idx = np.unique(
        np.column_stack(columns), axis=0, return_inverse=True
    )
    phrase_item_pairs = np.unique(phrase_idx.ravel() << 32 | segment_ids(counts))
    item_ids = items["item_id"].combine_chunks()
    return _Phrases(
        vocabulary,
        unique_phrases,
        phrase_item_pairs >> 32,
        phrase_item_pairs & 0xFFFFFFFF,
        item_ids,
    )


def _search_index(
    index_df: DataFrame, items_df: DataFrame, folder: Folder, window: int, slack: int
) -> DataFrame:
    broadcast_phrases = index_df.sparkSession.sparkContext.broadcast(
        tuple(_extract_phrases(items_df.toArrow(), window))
    )

    def search_segments(batches: Batches):
        phrases = _Phrases(*broadcast_phrases.value)
        for batch in batches:
            for row in batch.to_struct_array():
                segment = _IndexSegment(row)
                if matches := list(segment.search(phrases, slack)):
                    start, end, doc_idx, item_idx, exact = merge_spans(
                        *map(np.concatenate, zip(*matches))
                    )
                    yield segment.doc_ids.take(doc_idx), phrases.item_ids.take(
                        item_idx
                    ), start, end, exact

    try:
        return materialize(map_batches(index_df, search_segments, MATCH_SCHEMA), folder)
    finally:
        broadcast_phrases.destroy()


class _IndexSegment:
    """A decoded index row. Postings are sorted integers packed as ``term << 32 | position``."""

    def __init__(self, row: pa.StructScalar):
        self.doc_ids = row["doc_ids"].values
        self.terms = row["terms"].values
        self.doc_starts = lengths_to_offsets(row["doc_words"].values.to_numpy())
        self.frequencies = row["frequencies"].values.to_numpy()
        self.positions = np.frombuffer(row["postings"].as_buffer(), "<u4").cumsum(
            dtype=np.uint32
        )
        postings = segment_ids(self.frequencies) << 32 | self.positions
        self.postings = np.concatenate([[-1 << 62], postings, [1 << 62]])

    def search(self, phrases: _Phrases, slack: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches as columns: start, end, document index, item index and exact-match flag."""
        vocab_to_term = (
            pc.index_in(phrases.vocabulary, self.terms).fill_null(-1).to_numpy()
        )
        frequency = np.r_[
            np.iinfo(np.int32).max, np.append(self.frequencies, 0)[vocab_to_term]
        ]
        candidates = np.flatnonzero((frequency > 0)[phrases.words].all(axis=1))
        words = phrases.words[candidates]
        terms = np.r_[-1, vocab_to_term].astype(np.int64)[words]
        frequency_order = np.argsort(frequency[words], axis=1, kind="stable")
        for batch_slice in slice_by_size(
            frequency[words].min(axis=1), CANDIDATES_AT_ONCE
        ):
            phrase_idx, anchor = self._intersect(
                terms[batch_slice], frequency_order[batch_slice], slack
            )
            phrase_idx += batch_slice.start
            first, last = self._extend(
                terms, phrase_idx, frequency_order[phrase_idx, 0], anchor
            )
            extra_words = last - first + 1 - np.count_nonzero(words, axis=1)[phrase_idx]
            doc_idx = np.searchsorted(self.doc_starts, anchor, "right") - 1
            start = first - self.doc_starts[doc_idx]
            end = last + 1 - self.doc_starts[doc_idx]
            within_doc = (start >= 0) & (last < self.doc_starts[doc_idx + 1])
            hits = np.flatnonzero(within_doc & (extra_words <= slack))
            hit_idx, pair_idx = search_sorted_matches(
                phrases.used, candidates[phrase_idx[hits]]
            )
            rows = hits[hit_idx]
            yield merge_spans(
                start[rows],
                end[rows],
                doc_idx[rows],
                phrases.users[pair_idx],
                extra_words[rows] == 0,
            )

    def _intersect(self, terms: np.ndarray, frequency_order: np.ndarray, slack: int):
        """Intersect posting lists, returning phrase indices and anchor positions.

        An anchor is an occurrence of a phrase's rarest term for which every other term occurs
        within ``slack`` of its expected position.
        """
        rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
        counts = self.frequencies[rarest_terms]
        phrase_idx = segment_ids(counts)
        anchor = self.positions[
            concat_ranges(lengths_to_offsets(self.frequencies)[rarest_terms], counts)
        ]
        for term_offsets in frequency_order.T[1:]:
            term = terms[phrase_idx, term_offsets[phrase_idx]]
            expected = (
                (term << 32)
                + anchor
                + (term_offsets - frequency_order[:, 0])[phrase_idx]
            )
            next_posting = self.postings[
                np.searchsorted(self.postings, expected - slack)
            ]
            is_match = (next_posting <= expected + slack) | (term < 0)
            phrase_idx = phrase_idx[is_match]
            anchor = anchor[is_match]
        return phrase_idx, anchor.astype(np.int64)

    def _extend(
        self,
        terms: np.ndarray,
        phrase_idx: np.ndarray,
        place: np.ndarray,
        anchor: np.ndarray,
    ):
        """Return inclusive bounds of the shortest span around each anchor with the terms in order.

        ``place`` is the offset of each anchor's term within its phrase.
        """
        first, last = anchor.copy(), anchor.copy()
        for offset, column in enumerate(terms.T):
            rows = np.flatnonzero((offset > place) & (column[phrase_idx] >= 0))
            base = column[phrase_idx[rows]] << 32
            next_posting = self.postings[
                np.searchsorted(self.postings, base + last[rows], "right")
            ]
            last[rows] = np.minimum(next_posting - base, len(self.positions))
        for offset, column in reversed(list(enumerate(terms.T))):
            rows = np.flatnonzero(offset < place)
            base = column[phrase_idx[rows]] << 32
            prev_posting = self.postings[
                np.searchsorted(self.postings, base + first[rows]) - 1
            ]
            first[rows] = np.maximum(prev_posting - base, -1)
        return first, last
