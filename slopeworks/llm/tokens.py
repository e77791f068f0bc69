"""Tokenization from a ``tokenizers`` definition, with token ids cached per distinct word."""

from __future__ import annotations

import string
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from slopeworks.llm.arrays import lengths_to_offsets, slice_by_size
from slopeworks.llm.batches import to_list_array
from slopeworks.llm.words import NOT_SPACE, Words

REMEMBERED_BYTES = 48 << 20
BYTES_PER_CALL = 4096

# A plain word is letters plus at most one trailing punctuation mark. This covers nearly all words
# in Western-language text.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"

_PROBE_TEXT = "It's  one,\ttwo (3.5)\r\n\nthree\x0bfour\x0cÉté - 語 "
_ID_LIST_TYPE = pa.list_(pa.uint32())


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. In
    that case words are encoded individually and cached, which is several times faster. The cache
    is bounded, but frequent words tend to appear before it fills up.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._whole(word)
        ]
        self.by_word = per_word_ids == self._whole(_PROBE_TEXT)
        self.shortcut = (
            _FastPathEncoder.around(self._tokenizer) if self.by_word else None
        )
        self._words = [pa.array([], pa.large_string())]
        self._ids = [pa.array([], _ID_LIST_TYPE)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            id_lists = pa.array(map(self._whole, texts.tolist()), _ID_LIST_TYPE)
            return (
                id_lists.flatten().to_numpy(),
                id_lists.value_lengths().to_numpy().astype(np.int64),
            )
        words = Words.of(texts, NOT_SPACE, lower=False)
        vocabulary, codes = words.encoded()
        id_lists = self._ids_of(vocabulary.view(pa.large_string())).take(codes)
        text_offsets = id_lists.offsets.to_numpy()[lengths_to_offsets(words.per_text)]
        return id_lists.flatten().to_numpy(), np.diff(text_offsets).astype(np.int64)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        # Build the hash table from the batch vocabulary, since it is smaller than the cache.
        matches = pc.index_in(pa.chunked_array(self._words), vocabulary)
        positions = [matches.drop_null().to_numpy()]
        id_chunks = pa.chunked_array(self._ids).filter(matches.is_valid()).chunks
        misses = np.flatnonzero(
            np.bincount(positions[0], minlength=len(vocabulary)) == 0
        )
        is_plain = _is_plain_word(vocabulary.take(misses)) & bool(self.shortcut)
        for idx, encode in (
            (misses[is_plain], self.shortcut),
            (misses[~is_plain], self._singly),
        ):
            words = vocabulary.take(idx)
            slices = slice_by_size(pc.binary_length(words).to_numpy(), BYTES_PER_CALL)
            id_chunks.append(
                pa.concat_arrays([self._ids[0], *(encode(words[s]) for s in slices)])
            )
            positions.append(idx)
            if sum(
                arr.nbytes for arr in self._words + self._ids
            ) < REMEMBERED_BYTES and len(idx):
                self._words.append(words)
                self._ids.append(id_chunks[-1])
        return pa.concat_arrays(id_chunks).take(np.argsort(np.concatenate(positions)))

    def _singly(self, words: pa.Array) -> pa.ListArray:
        word_bytes = words.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        strings = [word.decode(errors="replace") for word in word_bytes]
        encoded = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        return to_list_array(pa.array(encoded.ids, pa.uint32()), counts)


def _is_plain_word(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(
        words, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"
    ).to_numpy(False)


class _FastPathEncoder:
    """Encodes plain words directly with the tokenizer's model, about three times faster.

    Normalization and pre-tokenization are precomputed into a per-character translation table.
    Word boundaries are then recovered from the end-of-word tokens.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._images = {}
        for char in _LETTERS + _PUNCTUATION:
            normalized = tokenizer.normalizer.normalize_str(char)
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            self._images[ord(char)] = " " * (char in _PUNCTUATION) + "".join(
                part for part, _ in parts
            )
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True

    @classmethod
    def around(cls, tokenizer: Tokenizer) -> _FastPathEncoder | None:
        """Build a fast-path encoder, or return None if the tokenizer is incompatible.

        The two must agree on every supported letter, punctuation mark and plain-word added token.
        """
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if (
            not suffix
            or tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
        ):
            return None
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [_LETTERS, *map("".join, product(_LETTERS, [*_PUNCTUATION, ""])), *added]
        )
        probe = probe.filter(_is_plain_word(probe))
        expected = [
            tokenizer.encode(word, add_special_tokens=False).ids
            for word in probe.tolist()
        ]
        encoder = cls(tokenizer)
        return encoder if encoder(probe).tolist() == expected else None

    def __call__(self, words: pa.Array) -> pa.ListArray:
        strings = words.to_numpy(zero_copy_only=False)
        text = " ".join(strings).translate(self._images)
        ids = np.array(self._model.encode(text).ids, np.uint32)
        part_offsets = np.r_[0, np.flatnonzero(self._ends_word[ids]) + 1]
        parts_per_word = np.array([1 + (word[-1] in _PUNCTUATION) for word in strings])
        return to_list_array(
            ids, np.diff(part_offsets[lengths_to_offsets(parts_per_word)])
        )
