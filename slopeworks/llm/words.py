"""Vectorized tokenization and shingling for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from slopeworks.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from slopeworks.llm.batches import to_binary_array, as_bytes

# Lookup tables marking which of the 256 byte values are word characters. All non-ASCII bytes are.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. ``starts`` are byte offsets into the concatenated texts."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @staticmethod
    def of(texts: pa.Array, alphabet: bytes, lower: bool = True) -> Words:
        """Tokenize texts into maximal runs of ``alphabet`` bytes. ``lower`` affects only A to Z."""
        data, offsets = as_bytes(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        is_word_byte = np.frombuffer(raw.translate(alphabet), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte > continues_word[1:]) + 1 - starts
        word_bytes = np.frombuffer(raw, np.uint8)[is_word_byte]
        return Words(
            word_bytes, starts, lengths, np.diff(np.searchsorted(starts, offsets))
        )

    def __len__(self) -> int:
        return len(self.starts)

    def spellings(self) -> pa.Array:
        return to_binary_array(self.letters, self.lengths)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.spellings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its stem, that is deterministic across tasks."""
        lengths = self.lengths.clip(max=stem_bytes)
        limb_counts = -(-lengths // 8)
        word_idx = segment_ids(limb_counts)
        limb_idx = concat_ranges(0, limb_counts)
        values = sliding_uint64(self.letters)[
            lengths_to_offsets(self.lengths)[word_idx] + 8 * limb_idx
        ]
        remaining = (lengths[word_idx] - 8 * limb_idx).astype(np.uint64)
        limbs = values >> (8 * (8 - np.minimum(remaining, 8)))
        return np.add.reduceat(
            splitmix64(limbs + remaining * 0x9E3779B97F4A7C15),
            lengths_to_offsets(limb_counts)[:-1],
        )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the big-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def shingle_columns(
    codes: np.ndarray, word_counts: np.ndarray, size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word codes per shingle position, and the shingle count of each text.

    A text with at least one word but fewer than ``size`` yields one shingle, padded with code 0.
    """
    counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    offsets = lengths_to_offsets(np.maximum(word_counts, size))
    padded = np.zeros(offsets[-1], codes.dtype)
    padded[concat_ranges(offsets[:-1], word_counts)] = codes
    starts = concat_ranges(offsets[:-1], counts)
    return [padded[position:][starts] for position in range(size)], counts


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle, in order, and the shingle count of each text."""
    (hashes, *rest), counts = shingle_columns(words.hashes(), words.per_text, size)
    for column in rest:
        hashes = hashes * 0x9E3779B97F4A7C15 + column
    return splitmix64(hashes), counts


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle ids and their count, with no risk of hash collisions.

    Ids start at 0, and two shingles share an id if and only if their words are equal.
    """
    vocabulary, codes = words.encoded()
    columns, counts = shingle_columns(codes + 1, words.per_text, size)
    shingle_ids = np.zeros(counts.sum(), np.int64)
    for column in columns:
        if shingle_ids.max(initial=0) >= (1 << 62) // (len(vocabulary) + 1):
            shingle_ids = _dictionary_encode(shingle_ids)
        shingle_ids = shingle_ids * (len(vocabulary) + 1) + column
    packed_keys = np.sort(segment_ids(counts) << 32 | _dictionary_encode(shingle_ids))
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    return packed_keys & 0xFFFFFFFF, np.bincount(
        packed_keys >> 32, minlength=len(counts)
    )


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
