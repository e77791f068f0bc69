"""Toxicity classification by comparing compressed sizes under two Zstandard dictionaries.

Each window of a text is compressed with a dictionary trained on toxic text and with one trained on
non-toxic text. Its *gain* is the number of bytes saved by using the toxic dictionary instead of the
non-toxic one. Two design choices make a gain of a few bytes a meaningful signal:

- Each word is encoded as two fixed-length hash codes, for its stem and for the full word. Short and
  long words then save the same amount, and sharing a few letters with an insult saves nothing.
- Codes that are common to both classes are filtered out before a dictionary is trained.

Labelled texts are used to calibrate each gain and to learn how to aggregate a text's windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.llm.arrays import lengths_to_offsets, concat_ranges
from slopeworks.llm.batches import (
    Batches,
    add_text_columns,
    as_bytes,
    chunks,
    map_batches,
)
from slopeworks.llm.calibration import fit_logistic, predict_probabilities, fit_isotonic
from slopeworks.llm.frames import hash_sample, materialize
from slopeworks.llm.words import ALPHANUMERIC, Words, sliding_uint64, shingle_hashes
from slopeworks.sources.folders import temp_folder
from slopeworks.sources.tables import create_literal_df

STEM_BYTES = 5
WINDOW_CODES = 32
LOWEST_GAIN, HIGHEST_GAIN = -16, 32
GAIN_LEVELS = HIGHEST_GAIN - LOWEST_GAIN + 1
NUM_FOLDS = 4
# Minimum frequency ratio and G statistic for a code to be discriminative for a class.
MIN_RATIO, MIN_SIGNIFICANCE = 8, 15
# Bounds on the number of codes per dictionary. The most significant codes are selected.
FEWEST_CODES, MOST_CODES = 8, 8192
# Near-duplicates (a family) are detected by their smallest shingle hashes and trained on only once.
FAMILY_MINHASHES = 3

_COMPRESSION = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 20,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 3,
    "min_match": 6,
    "write_content_size": False,
    "write_dict_id": False,
}

# (non-toxic dictionary, toxic dictionary)
Dictionaries = tuple[bytes, bytes]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with per-gain log-likelihood ratios (``evidence``) and logistic ``weights``."""

    dictionaries: Dictionaries
    evidence: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = Words.of(texts, ALPHANUMERIC)
        gains = compute_window_gains(self.dictionaries, encode_words(words))
        probabilities = predict_probabilities(
            _summaries(gains, self.evidence), self.weights
        )
        return np.where(words.per_text > 0, probabilities, 0.0)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that ``text`` as a whole is toxic.

    Null texts and texts without words score 0. An existing ``toxicity`` column is replaced.
    Identical texts get the same score, duplicate rows are kept, and empty input gives empty output.
    """
    return add_text_columns(
        docs, "text", lambda texts: [model.scores(texts)], "toxicity double"
    )


def fit_toxicity(
    labelled_df: DataFrame, sample_rows: int = 4000, sample_bytes: int = 8 << 20
) -> ToxicityModel:
    """Fit a model on ``text`` and the 0/1 label ``toxic``. Rows with other labels are ignored.

    The dictionaries are trained on at most ``sample_rows`` distinct texts and ``sample_bytes`` per
    class. Calibration uses all labelled rows, counting near-duplicates once. Each row is compressed
    out of fold, with dictionaries trained without it or its near-duplicates.
    If either class has no text with words, the model scores every text 0.
    """
    labelled_df = labelled_df.where(
        "double(toxic) IN (0, 1) AND text != ''"
    ).selectExpr(
        "text",
        "int(toxic) AS toxic",
        "xxhash64(text) AS draw",
        "octet_length(text) AS size",
    )
    with temp_folder(labelled_df.sparkSession) as folder:
        labelled_df = materialize(labelled_df, folder)
        samples = [
            _sample_class_texts(labelled_df, label, sample_rows, sample_bytes)
            for label in (0, 1)
        ]
        dictionaries = _train_dictionaries(samples)
        if not all(samples):
            return ToxicityModel(
                dictionaries, np.zeros(GAIN_LEVELS), np.array([0, 0, 0, -np.inf])
            )
        fold_dictionaries = [
            _train_dictionaries(samples, leave_out=fold) for fold in range(NUM_FOLDS)
        ]
        gains_df = materialize(
            _out_of_fold_gains(labelled_df, fold_dictionaries), folder
        )
        log_ratios = _estimate_log_likelihood_ratios(gains_df)
        return ToxicityModel(
            dictionaries, log_ratios, _fit_weights(gains_df, log_ratios)
        )


def encode_words(words: Words) -> list[np.ndarray]:
    """Encode each text as interleaved stem and full-word hash codes."""
    pairs = np.column_stack([~words.hashes(STEM_BYTES), words.hashes()])
    return _split_by_text(pairs.ravel(), 2 * words.per_text)


def compute_window_gains(
    dictionaries: Dictionaries, texts: list[np.ndarray]
) -> list[np.ndarray]:
    """Return the per-window gains of each encoded text, as offsets from ``LOWEST_GAIN``."""
    lengths = np.array([len(codes) for codes in texts], np.int64)
    window_counts = -(-lengths // WINDOW_CODES)
    codes = np.zeros(window_counts.sum() * WINDOW_CODES, "<u8")
    codes[
        concat_ranges(lengths_to_offsets(window_counts)[:-1] * WINDOW_CODES, lengths)
    ] = _concat_codes(texts)
    # Zero padding makes every window compressible. Otherwise small savings would be lost.
    windows = np.pad(codes.reshape(-1, WINDOW_CODES), ((0, 0), (0, 4)))
    windows = windows.view(f"V{windows.shape[1] * 8}").ravel().tolist()
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    sizes = []
    for content in dictionaries:
        # Load as raw content so both use the same entropy tables and differ only in their matches.
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        sizes.append(np.fromiter(map(len, map(compressor.compress, windows)), np.int64))
    gains = np.clip(sizes[0] - sizes[1], LOWEST_GAIN, HIGHEST_GAIN) - LOWEST_GAIN
    return _split_by_text(gains.astype(np.uint8), window_counts)


def _split_by_text(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    return np.split(values, lengths_to_offsets(counts)[1:])[:-1]


def _concat_codes(texts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *texts])


def _family_minhashes(words: Words) -> list[list[int]]:
    hashes, counts = shingle_hashes(words, 5)
    return [
        np.sort(text_hashes)[:FAMILY_MINHASHES].tolist()
        for text_hashes in _split_by_text(hashes >> 1, counts)
    ]


def _sample_class_texts(
    labelled_df: DataFrame, label: int, max_rows: int, byte_budget: int
) -> dict[int, np.ndarray]:
    """Sample texts of one class and return their word codes, keyed by near-duplicate family."""
    class_df = labelled_df.where(f"toxic = {label}")
    sampled_hashes = []
    for text_hash, size in hash_sample(
        class_df.select("draw", "size"), F.col("draw"), max_rows
    ).collect():
        if size <= byte_budget:
            sampled_hashes.append([text_hash])
            byte_budget -= size
    hashes_df = F.broadcast(
        create_literal_df(class_df.sparkSession, sampled_hashes, "draw bigint")
    )
    texts = (
        class_df.join(hashes_df, "draw")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    sample, seen = {}, set()
    for chunk in chunks(texts.to_batches()):
        words = Words.of(chunk["text"], ALPHANUMERIC)
        for minhashes, codes in zip(_family_minhashes(words), encode_words(words)):
            if 2 * len(seen.intersection(minhashes)) < len(set(minhashes)):
                sample[minhashes[0]] = codes
            seen.update(minhashes)
    return sample


def _train_dictionaries(
    samples: list[dict], leave_out: int | None = None
) -> Dictionaries:
    class_texts = [
        [codes for family, codes in sample.items() if family % NUM_FOLDS != leave_out]
        for sample in samples
    ]
    class_codes = [
        _concat_codes([_distinct_word_codes(codes) for codes in texts])
        for texts in class_texts
    ]
    vocabulary, code_ids = np.unique(_concat_codes(class_codes), return_inverse=True)
    counts = [
        np.bincount(ids, minlength=len(vocabulary))
        for ids in np.split(code_ids, [len(class_codes[0])])
    ]
    return (
        _train_dictionary(
            class_texts[0], vocabulary[_discriminative_codes(counts[0], counts[1])]
        ),
        _train_dictionary(
            class_texts[1], vocabulary[_discriminative_codes(counts[1], counts[0])]
        ),
    )


def _distinct_word_codes(codes: np.ndarray) -> np.ndarray:
    """Return the codes of a text's distinct words. A shared stem appears once per distinct word."""
    return codes.reshape(-1, 2)[np.unique(codes[1::2], return_index=True)[1]].ravel()


def _discriminative_codes(
    class_counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return the indices of a class's discriminative codes, given code counts for both classes."""
    prior = (class_counts.sum() + 1) / (class_counts.sum() + other_counts.sum() + 2)
    candidates = np.flatnonzero(
        (class_counts > 1)
        & (class_counts * (1 - prior) >= MIN_RATIO * other_counts * prior)
    )
    class_counts = class_counts[candidates]
    other_counts = other_counts[candidates]
    g_statistic = 2 * (
        class_counts * np.log(class_counts / (class_counts + other_counts) / prior)
        + other_counts
        * np.log(
            np.maximum(other_counts, 1) / (class_counts + other_counts) / (1 - prior)
        )
    )
    num_codes = np.clip(
        np.count_nonzero(g_statistic >= MIN_SIGNIFICANCE), FEWEST_CODES, MOST_CODES
    )
    return candidates[np.argsort(-g_statistic, kind="stable")[:num_codes]]


def _train_dictionary(texts: list[np.ndarray], vocabulary: np.ndarray) -> bytes:
    """Train a Zstandard dictionary on the texts, keeping only the codes in ``vocabulary``."""
    vocabulary = np.sort(np.append(vocabulary, np.uint64(0))).astype("<u8")
    filtered = (
        text[vocabulary[np.searchsorted(vocabulary, text, "right") - 1] == text]
        for text in texts
    )
    samples = [codes.astype("<u8").tobytes() for codes in filtered if len(codes)]
    size = max(1024, 64 * len(vocabulary))
    try:
        trained = zstandard.train_dictionary(
            size, samples, k=32, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails when there are too few samples.
        trained = bytes(8)
    trained_codes = sliding_uint64(np.frombuffer(trained, np.uint8)).view("<u8")
    return (
        trained + vocabulary[~np.isin(vocabulary, trained_codes)].tobytes() + bytes(16)
    )


def _out_of_fold_gains(
    labelled_df: DataFrame, fold_dictionaries: list[Dictionaries]
) -> DataFrame:
    """Compute out-of-fold gains, keeping one text per near-duplicate family and label."""

    def compute_gains(batches: Batches):
        for chunk in chunks(batches):
            words = Words.of(chunk["text"], ALPHANUMERIC)
            texts = encode_words(words)
            families = np.array(
                [
                    minhashes[0] if minhashes else 0
                    for minhashes in _family_minhashes(words)
                ]
            )
            for fold, dictionaries in enumerate(fold_dictionaries):
                rows = np.flatnonzero(
                    (families % NUM_FOLDS == fold) & (words.per_text > 0)
                )
                gains = compute_window_gains(dictionaries, [texts[row] for row in rows])
                yield families[rows], chunk["toxic"].take(rows), [
                    text_gains.tobytes() for text_gains in gains
                ]

    schema = "family bigint, toxic int, gains binary"
    gains_df = map_batches(labelled_df.select("text", "toxic"), compute_gains, schema)
    representative_gains = F.expr("min_by(gains, xxhash64(gains)) AS gains")
    return gains_df.groupBy("family", "toxic").agg(representative_gains)


def _estimate_log_likelihood_ratios(gains_df: DataFrame) -> np.ndarray:
    def count_gain_levels(batches: Batches):
        for batch in batches:
            levels, offsets = as_bytes(batch["gains"])
            bins = (
                np.repeat(batch["toxic"].to_numpy(), np.diff(offsets)) * GAIN_LEVELS
                + levels
            )
            yield np.arange(2 * GAIN_LEVELS), np.bincount(
                bins, minlength=2 * GAIN_LEVELS
            )

    totals = (
        map_batches(gains_df, count_gain_levels, "cell int, n bigint")
        .groupBy("cell")
        .sum("n")
        .collect()
    )
    counts = np.array([n for _, n in sorted(totals)], float).reshape(2, GAIN_LEVELS)
    observed = np.flatnonzero(counts.sum(axis=0))
    prior = counts[1].sum() / counts.sum()
    # Smooth with two pseudocounts per gain, split by the prior, so rare gains carry little evidence.
    toxic_rates = fit_isotonic(
        counts[1, observed] + 2 * prior, counts[:, observed].sum(axis=0) + 2
    )
    log_ratios = np.log(toxic_rates / (1 - toxic_rates) * (1 - prior) / prior)
    return np.interp(np.arange(GAIN_LEVELS), observed, log_ratios)


def _summaries(gains: list[np.ndarray], log_ratios: np.ndarray) -> np.ndarray:
    """Return each text's maximum-subarray evidence, total evidence and window count, arcsinh-scaled."""
    features = np.zeros((len(gains), 3))
    for row, text_gains in zip(features, gains):
        prefix_sums = np.cumulative_sum(log_ratios[text_gains], include_initial=True)
        row[:] = (
            (prefix_sums - np.minimum.accumulate(prefix_sums)).max(),
            prefix_sums[-1],
            len(text_gains),
        )
    return np.arcsinh(features)


def _fit_weights(gains_df: DataFrame, log_ratios: np.ndarray) -> np.ndarray:
    """Fit logistic weights on a histogram of the summaries, which does not scale with row count."""

    def summarize(batches: Batches):
        for batch in batches:
            levels, offsets = as_bytes(batch["gains"])
            summaries = _summaries(_split_by_text(levels, np.diff(offsets)), log_ratios)
            yield *summaries.round(1).T, batch["toxic"]

    summary_df = map_batches(
        gains_df, summarize, "worst double, overall double, size double, toxic int"
    )
    histogram = np.array(
        sorted(summary_df.groupBy(summary_df.columns).count().collect())
    )
    return fit_logistic(histogram[:, :3], histogram[:, 3], histogram[:, 4])
