"""Finding and redacting personal data, with boosted trees over generously proposed spans.

Strict rules find well-formed emails, IP addresses, card numbers and international phone numbers.
Loose generators propose everything else that might be personal, trees judge each proposal by its
format and context, and a calibrated threshold for each kind decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.llm.batches import add_text_columns
from slopeworks.llm.boosting import BoostedTrees, fit_trees
from slopeworks.llm.calibration import (
    fit_logistic,
    predict_probabilities,
    find_precision_threshold,
)
from slopeworks.llm.personal_candidates import (
    NUM_FEATURES,
    PII_TYPES,
    features,
    find_spans,
)

SCORE_BATCH_SIZE = 4096

_DETECTED_SPAN_TYPE = (
    "struct<kind: string, start: int, end: int, by_rule: boolean, probability: double>"
)


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with probability calibration weights and a threshold per PII type."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def find(self, text: str) -> list[dict]:
        """Return the PII spans in a text, sorted by type and then by start offset.

        Rule matches are always kept. Candidates contained in another span are dropped.
        """
        rule_spans, candidates = find_spans(text)
        hits = [(span, True, 1.0) for span in rule_spans]
        for batch_start in range(0, len(candidates), SCORE_BATCH_SIZE):
            spans = candidates[batch_start : batch_start + SCORE_BATCH_SIZE]
            margins = self.trees.margins(
                np.array([features(text, span) for span in spans])
            )
            probs = predict_probabilities(margins[:, None], self.calibration)
            hits += [
                (s, False, p)
                for s, p in zip(spans, probs)
                if p >= self.thresholds[s.kind]
            ]
        hits.sort(key=lambda hit: (hit[0].start, -hit[0].end, not hit[1], -hit[2]))
        detections, max_end = [], 0
        for span, by_rule, probability in hits:
            if by_rule or span.end > max_end:
                detections.append(
                    span._asdict() | {"by_rule": by_rule, "probability": probability}
                )
            max_end = max(max_end, span.end)
        return sorted(detections, key=lambda span: PII_TYPES.index(span["kind"]))


def with_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``personal_spans`` and ``redacted`` columns derived from ``text``.

    Offsets are in code points. Null text yields no spans and an empty redacted string. Existing
    columns with these names are replaced. Text is never truncated, duplicate rows are preserved,
    and empty input gives empty output. If candidates share a span, the most probable one is kept.
    """

    def detect_and_redact(texts: pa.Array):
        strings = texts.tolist()
        spans = [detector.find(text) for text in strings]
        return spans, list(map(redact, strings, spans))

    return add_text_columns(
        docs,
        "text",
        detect_and_redact,
        f"personal_spans array<{_DETECTED_SPAN_TYPE}>, redacted string",
    )


def redact(text: str, spans: list[dict]) -> str:
    """Replace each span with a placeholder such as ``<EMAIL>``, merging overlapping spans."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"<{span['kind'].upper()}>"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def fit_detector(
    labelled: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> PiiDetector:
    """Train a detector on texts labelled with PII ``spans`` (kind, start, end).

    Null ``spans`` are treated as empty. At most ``max_candidates`` candidates are sampled by hash.
    Candidates from two thirds of the texts train the trees. The rest are held out for calibration
    and to pick the lowest threshold that meets ``precision`` for each PII type. A type that never
    reaches that precision is detected by the rules only.
    """
    cases_type = (
        "array<struct<kind: string, start: int, end: int, features: array<int>>>"
    )
    candidates = add_text_columns(
        labelled.select("text", "spans"),
        "text",
        _extract_candidates,
        f"cases {cases_type}",
    )
    matches_candidate = "s -> s.kind = kind AND s.start = start AND s.end = end"
    contains_candidate = "s -> s.start <= start AND s.end >= end"
    table = (
        candidates.selectExpr("xxhash64(text) AS source", "spans", "inline(cases)")
        .withColumn("label", F.expr(f"exists(spans, {matches_candidate}) IS TRUE"))
        # Drop partial matches inside a labelled span: they are neither positives nor negatives.
        .where(f"label OR exists(spans, {contains_candidate}) IS NOT TRUE")
        .orderBy(F.xxhash64("source", "kind", "start", "end"))
        .limit(max_candidates)
        .selectExpr("features", "int(label)", "int(pmod(source, 3) = 0)")
        .toArrow()
    )
    x = table[0].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FEATURES)
    labels, holdout = table[1].to_numpy(), table[2].to_numpy() == 1
    trees = fit_trees(x[~holdout], labels[~holdout])
    margins, kinds, labels = (
        trees.margins(x[holdout])[:, None],
        x[holdout, 0],
        labels[holdout],
    )
    calibration = fit_logistic(margins, labels, np.ones(len(labels)))
    probs = predict_probabilities(margins, calibration)
    thresholds = {
        kind: find_precision_threshold(probs[kinds == i], labels[kinds == i], precision)
        for i, kind in enumerate(PII_TYPES)
    }
    return PiiDetector(trees, calibration, thresholds)


def _extract_candidates(texts: pa.Array) -> list:
    def featurize_candidates(text: str) -> list[tuple]:
        return [
            (*span, list(map(int, features(text, span))))
            for span in find_spans(text)[1]
        ]

    return [list(map(featurize_candidates, texts.tolist()))]
