"""Tests for PII rules against reference regexes and the tree model on unseen values. All PII is synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slopeworks.llm import jobs
from slopeworks.llm.personal_candidates import find_spans
from slopeworks.llm.personal_data import fit_detector, redact, with_personal_data
from slopeworks.llm.personal_examples import (
    LABELLED_SCHEMA,
    generate_synthetic_examples,
)
from slopeworks.sources.tables import create_literal_df
from tests.llm.support import make_documents, random_text, read_table_rows
from tests.support import collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        generate_synthetic_examples(
            make_documents(spark, [random_text(99, n) for n in range(20)])
        )
    )


TEXT_FRAGMENTS = [
    *"a_@.. -+()\né٣0",
    "1.2.",
    "0255",
    "256",
    "a@b.c",
    "4111",
    "111111111111",
    "+49 30 ",
]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_rules_match_reference_regexes(text):
    assert sorted(find_spans(text)[0]) == sorted(reference_pii_spans(text))


@pytest.mark.parametrize(
    "unit", ["1", "a", "1.", "1 ", "a@", "+1(", "a-", "a.", "1:", " at "]
)
def test_detection_time_is_bounded_on_pathological_input(detector, unit):
    start_time = time.process_time()
    detector.find("@1 " + unit * 100_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Écris à jo@example.org.", "Écris à <EMAIL>."),
        ("write to jo [at] example [dot] org now", "write to <EMAIL> now"),
        ("ring (212) 555-0142 today", "ring <PHONE> today"),
        ("Tel: 2125550142 or so", "Tel: <PHONE> or so"),
        ("order 2125550142 has shipped", None),
        ("4111111111111111 5555555555554444", "<CARD> <CARD>"),
        ("card number 4111111111111112 it is", "card number <CARD> it is"),
        ("about 4111111111111112 grains", None),
        ("+1 (212) 555-0142 192.100.200.123", "<PHONE> <IP>"),
        ("from 2001:db8:85a3:12:8a2e:37:7334:ab12 on", "from <IP> on"),
        ("SSN 219-45-6781.", "SSN <NATIONAL_ID>."),
        ("pay DE89 3704 0044 0532 0130 00 soon", "pay <ACCOUNT> soon"),
        ('token = "0f3a9c71be5d48026a7c1e9b3d5f70248ace6b13"', 'token = "<SECRET>"'),
        ("commit 0f3a9c71be5d48026a7c1e9b3d5f70248ace6b13", None),
        (
            "on 2024-03-15 at 10:45:30, in 1998-2004, version 2.0, 3 500 000 people",
            None,
        ),
    ],
)
def test_redacts_based_on_format_and_context(detector, text, expected):
    assert redact(text, detector.find(text)) == (expected or text)


def test_accuracy_on_unseen_synthetic_examples(spark, detector):
    examples = generate_synthetic_examples(
        make_documents(spark, [random_text(500, -1)]), count=2000, seed=1
    ).collect()
    is_correct = [
        redact(text, detector.find(text))
        == redact(text, [span.asDict() for span in spans])
        for text, spans in examples
        if set(find_spans(text)[0]) <= set(map(tuple, spans))
    ]
    assert len(is_correct) > 1900 and sum(is_correct) > 0.97 * len(is_correct)


def test_handles_null_empty_long_and_duplicate_rows(spark, detector):
    long_text = random_text(300_000, 0)
    docs = [(1, None), (2, ""), (3, f"{long_text} a@b.c"), *[(None, "10.0.0.1")] * 2]
    result_df = with_personal_data(make_documents(spark, docs), detector)
    assert collect_sorted_rows(
        result_df.selectExpr("doc_id", "size(personal_spans)", "redacted")
    ) == [
        *[(None, 1, "<IP>")] * 2,
        (1, 0, ""),
        (2, 0, ""),
        (3, 1, f"{long_text} <EMAIL>"),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("call 212-555-0142", None)]])
def test_falls_back_to_rules_without_training_examples(spark, rows):
    detector = fit_detector(create_literal_df(spark, rows, LABELLED_SCHEMA))
    assert [span["kind"] for span in detector.find("212-555-0142 a@b.c")] == ["email"]


def test_job_matches_reference_spans_on_corpus(spark, data_root):
    docs = sorted(read_table_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    actual = collect_sorted_rows(
        jobs.personal_data_spans(spark, str(data_root / "sf0.01"))
    )
    for (doc_id, text), (*row, spans) in zip(docs, actual, strict=True):
        rule_spans = [":".join(map(str, span)) for span in reference_pii_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in rule_spans) for kind in PATTERNS
        ]
        assert row == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(rule_spans).encode()).hexdigest(),
        ]
        assert set(rule_spans) <= set(spans.split(","))
        assert bool(spans) == bool(rule_spans) or re.search("[0-9]{4}|(?i:token)", text)
