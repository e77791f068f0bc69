"""Detect license notices, including reworded ones, using MinHash LSH over sliding windows.

Templates of similar length share a window size, which gives a lower bound on the Jaccard similarity
between a template and a window containing it. That bound determines the number of LSH bands.
Templates that share a band with a window are then verified by exact shingle comparison.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slopeworks.llm.arrays import (
    search_sorted_matches,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    slice_by_size,
    concat_ranges,
)
from slopeworks.llm.batches import add_text_columns, as_bytes
from slopeworks.llm.license_notices import NOTICES, LicenseTemplate
from slopeworks.llm.words import ALPHANUMERIC, Words, shingle_hashes

SHINGLE_WORDS = 3
SAMPLES_PER_BAND = 2
# A notice is guaranteed to fit in one window if inserted words lengthen it by at most this factor.
MAX_SPAN_RATIO = 1.25
HASHES_PER_BATCH = 1 << 21
# Limit the size of the template index, since it is serialized with every task.
MAX_TEMPLATES, MAX_TEMPLATE_CHARS = 5000, 4 << 20

_MATCH_TYPE = (
    "struct<license: string, terms: string, containment: double, start: int, end: int>"
)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NOTICES,
    min_containment: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Add a ``licenses`` column listing the notices detected in ``text``, in order of appearance.

    A passage matches if it contains at least ``min_containment`` of a template's distinct
    three-word shingles, ignoring case and punctuation. The false negative probability is below
    ``miss_rate``. When matches mostly overlap, the one with the highest containment is kept, with
    ties going to the longest template.

    Offsets are in code points. Null text yields no licenses, and an existing ``licenses`` column is
    replaced. Text is never truncated. Duplicate rows are preserved, and empty input yields no rows.
    """
    scanner = LicenseScanner(templates, min_containment, miss_rate)
    return add_text_columns(
        docs,
        "text",
        lambda texts: [scanner.scan(texts)],
        f"licenses array<{_MATCH_TYPE}>",
    )


def compute_num_bands(similarity: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed to meet ``miss_rate`` at this Jaccard similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**SAMPLES_PER_BAND)))


class _BandIndex:
    """LSH index of the templates that fit in ``stride`` shingles. A window is two strides long."""

    def __init__(
        self,
        stride: int,
        shingle_sets: dict[int, np.ndarray],
        min_containment: float,
        miss_rate: float,
    ):
        self.stride = stride
        sizes = np.array([len(shingles) for shingles in shingle_sets.values()])
        self.least_shared = min_containment * sizes.min()
        min_similarity = self.least_shared / (
            2 * stride + sizes.min() - self.least_shared
        )
        self.bands = compute_num_bands(min_similarity, miss_rate)
        self.shingles = np.concatenate(list(shingle_sets.values()))
        keys = self._band_keys(self.shingles, sizes).ravel()
        order = np.argsort(keys)
        self.keys, self.templates = (
            keys[order],
            np.repeat(list(shingle_sets), self.bands)[order],
        )

    def _band_keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        seeds = np.arange(1, self.bands * SAMPLES_PER_BAND + 1, dtype=np.uint64)
        hashes = np.outer(
            shingles.astype(np.uint32) | 1, splitmix64(seeds).astype(np.uint32) | 1
        )
        signatures = splitmix64(
            np.minimum.reduceat(hashes, lengths_to_offsets(sizes)[:-1]) | seeds << 32
        )
        return signatures.reshape(len(sizes), SAMPLES_PER_BAND, self.bands).sum(axis=1)

    def candidates(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (text index, start, size, template index) for window-template band collisions."""
        window_counts = np.where(
            counts > 0, np.maximum(-(-counts // self.stride) - 1, 1), 0
        )
        text_idx = segment_ids(window_counts)
        starts = concat_ranges(0, window_counts) * self.stride
        offsets = lengths_to_offsets(counts)[text_idx] + starts
        sizes = np.minimum(2 * self.stride, counts[text_idx] - starts)
        # Skip MinHash for windows that share too few shingles with the union of all templates.
        cumulative_hits = lengths_to_offsets(
            pc.is_in(shingles, pa.array(self.shingles)).to_numpy(False)
        )
        eligible = np.flatnonzero(
            cumulative_hits[offsets + sizes] - cumulative_hits[offsets]
            >= self.least_shared - 1e-9
        )
        for batch_slice in slice_by_size(
            sizes[eligible] * self.bands * SAMPLES_PER_BAND, HASHES_PER_BATCH
        ):
            windows = eligible[batch_slice]
            keys = self._band_keys(
                shingles[concat_ranges(offsets[windows], sizes[windows])],
                sizes[windows],
            )
            key_idx, entry_idx = search_sorted_matches(self.keys, keys.ravel())
            packed_pairs = np.unique(
                windows[key_idx // self.bands] << 32 | self.templates[entry_idx]
            )
            window_idx = packed_pairs >> 32
            yield from zip(
                text_idx[window_idx],
                starts[window_idx],
                sizes[window_idx],
                packed_pairs & 0xFFFFFFFF,
            )


class LicenseScanner:
    """Match texts against license templates indexed by LSH band."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_containment: float,
        miss_rate: float,
    ):
        if not 0.3 <= min_containment <= 1 or not 0 < miss_rate < 1:
            raise ValueError(
                "min_containment must lie from 0.3 to 1, and miss_rate within 0 and 1"
            )
        texts = [template.text for template in templates]
        if len(texts) > MAX_TEMPLATES or sum(map(len, texts)) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                "too many templates for one scan; scan with a part of them at a time"
            )
        words = Words.of(pa.array(texts, pa.string()), ALPHANUMERIC)
        if (words.per_text < SHINGLE_WORDS).any():
            raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
        self.templates = list(templates)
        self.min_containment = min_containment
        tokens = words.spellings()
        offsets = lengths_to_offsets(words.per_text)
        self.shingles = [
            set(_build_shingles(tokens[start:end]))
            for start, end in zip(offsets, offsets[1:])
        ]
        hashes, counts = shingle_hashes(words, SHINGLE_WORDS)
        sets_by_stride = defaultdict(dict)
        for template_idx, template_hashes in enumerate(
            np.split(hashes, lengths_to_offsets(counts)[1:])[:-1]
        ):
            sets_by_stride[
                1 << math.ceil(math.log2(MAX_SPAN_RATIO * len(template_hashes)))
            ][template_idx] = np.unique(template_hashes)
        self.indexes = [
            _BandIndex(stride, shingle_sets, min_containment, miss_rate)
            for stride, shingle_sets in sets_by_stride.items()
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        words = Words.of(texts, ALPHANUMERIC)
        is_covered = np.zeros(len(words), bool)
        accepted = []
        matches = sorted(set(self._verified(words)), key=self._precedence)
        for containment, first, end, template_idx, text_idx in matches:
            if 2 * np.count_nonzero(is_covered[first:end]) < end - first:
                is_covered[first:end] = True
                accepted.append(
                    (
                        first,
                        end - 1,
                        containment,
                        self.templates[template_idx],
                        text_idx,
                    )
                )

        data, offsets = as_bytes(texts)
        continuation_offsets = np.flatnonzero(data >> 6 == 2) if accepted else None
        matches_by_text = [[] for _ in range(len(texts))]
        for first, last, containment, template, text_idx in sorted(accepted):
            byte_offsets = [
                offsets[text_idx],
                words.starts[first],
                words.starts[last] + words.lengths[last],
            ]
            text_start, start, end = byte_offsets - np.searchsorted(
                continuation_offsets, byte_offsets
            )
            matches_by_text[text_idx].append(
                (*template[:2], containment, start - text_start, end - text_start)
            )
        return matches_by_text

    def _precedence(self, match: tuple) -> tuple:
        containment, first, end, template_idx, _ = match
        return (
            -containment,
            -len(self.shingles[template_idx]),
            end - first,
            template_idx,
            first,
        )

    def _verified(self, words: Words) -> Iterator[tuple]:
        """Yield (containment, start word, exclusive end, template index, text index) per match."""
        hashes, counts = shingle_hashes(words, SHINGLE_WORDS)
        tokens = words.spellings()
        offsets = lengths_to_offsets(words.per_text)
        for index in self.indexes:
            window_start = shingles = None
            for text_idx, start, size, template_idx in index.candidates(hashes, counts):
                if window_start != offsets[text_idx] + start:
                    window_start = offsets[text_idx] + start
                    window_end = min(
                        window_start + size + SHINGLE_WORDS - 1, offsets[text_idx + 1]
                    )
                    shingles = _build_shingles(tokens[window_start:window_end])
                shared_shingles = self.shingles[template_idx].intersection(shingles)
                containment = len(shared_shingles) / len(self.shingles[template_idx])
                if containment >= self.min_containment:
                    for first, last in _find_shortest_covering_spans(
                        shingles, shared_shingles
                    ):
                        yield containment, window_start + first, window_start + last + SHINGLE_WORDS, template_idx, text_idx


def _build_shingles(tokens: pa.Array) -> list[tuple[bytes, ...]]:
    words = tokens.to_numpy(zero_copy_only=False).tolist()
    return list(zip(*(words[offset:] for offset in range(SHINGLE_WORDS))))


def _find_shortest_covering_spans(
    shingles: list[tuple], required: set[tuple]
) -> list[tuple[int, int]]:
    """Return the inclusive bounds of the shortest spans containing all ``required`` shingles."""
    last_seen, spans = {}, []
    for position, shingle in enumerate(shingles):
        if shingle in required:
            # Reinsert at the end so that the first entry is the least recently seen.
            last_seen.pop(shingle, None)
            last_seen[shingle] = position
            if len(last_seen) == len(required):
                spans.append((next(iter(last_seen.values())), position))
    min_width = min(last - first for first, last in spans)
    return [(first, last) for first, last in spans if last - first == min_width]
