"""Test the license scanner against brute-force matching of every template at every position."""

import random

import pyarrow as pa
import pytest

from slopeworks.llm import jobs
from slopeworks.llm.license_notices import NOTICES, LicenseTemplate
from slopeworks.llm.licenses import (
    SAMPLES_PER_BAND,
    LicenseScanner,
    compute_num_bands,
    with_licenses,
)
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(NOTICES, 0.8, 1e-6)


def max_containment(text, template):
    words, target = text.split(), template.split()
    target = set(zip(target, target[1:], target[2:]))
    shingles = list(zip(words, words[1:], words[2:]))
    windows = (shingles[i : i + len(target)] for i in range(len(shingles)))
    return max(len(target.intersection(window)) for window in windows) / len(target)


def test_distinguishes_similar_notices(scanner):
    texts = [
        f"{random_text(n, n)} {t.text.upper()} {random_text(9, n)}"
        for n, t in enumerate(NOTICES)
    ]
    actual = [
        [match[:3] for match in matches] for matches in scanner.scan(pa.array(texts))
    ]
    assert actual == [[(notice.license, notice.terms, 1.0)] for notice in NOTICES]


def test_detects_reworded_templates_at_any_offset():
    # These license templates are synthetic.
    templates = [
        LicenseTemplate(str(n), "", random_text(n, n, 10**5))
        for n in (14, 27, 53, 104, 400)
    ]
    rng, texts = random.Random(0), []
    for n in range(150):
        template_text = templates[n % 5].text
        num_replacements = rng.randrange(len(template_text.split()) // 10 + 2)
        texts.append(
            f"{random_text(rng.randrange(300), n)} {replace_random_words(template_text, num_replacements, n)} {random_text(n, n)}"
        )
    expected_scores = [
        max_containment(text, templates[n % 5].text) for n, text in enumerate(texts)
    ]
    assert 30 < sum(score >= 0.8 for score in expected_scores) < 130
    actual = LicenseScanner(templates, 0.8, 1e-6).scan(pa.array(texts))
    assert [[match[2] for match in matches] for matches in actual] == [
        [score] * (score >= 0.8) for score in expected_scores
    ]


def test_adjacent_notices_have_separate_spans(scanner):
    mit = "Licensed under the MIT License"
    apache = "Licensed under the Apache License, Version 2.0"
    text = f"Été 語. {mit}. {apache}. {mit}"
    _, matches = scanner.scan(pa.array(["é", text]))
    assert [text[start:end] for *_, start, end in matches] == [mit, apache, mit]


def test_num_bands_meets_target_false_negative_rate():
    for similarity in (0.05, 0.2, 0.9):
        assert (1 - similarity**SAMPLES_PER_BAND) ** compute_num_bands(
            similarity, 1e-6
        ) <= 1e-6


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text(300_000, 0)} All rights reserved."
    docs = [(1, None), (2, ""), (3, "All rights"), (4, "reserved"), (5, long_text)]
    result_df = with_licenses(
        make_documents(spark, docs + [(None, "all rights reserved")] * 2, 1)
    )
    counts = collect_sorted_rows(result_df.selectExpr("doc_id", "size(licenses)"))
    assert counts == [(None, 1), (None, 1), (1, 0), (2, 0), (3, 0), (4, 0), (5, 1)]


def test_accepts_empty_template_list_and_rejects_short_templates():
    assert LicenseScanner([], 0.8, 1e-6).scan(pa.array(["all rights reserved"])) == [[]]
    with pytest.raises(ValueError, match="3 words"):
        LicenseScanner([LicenseTemplate("MIT", "permissive", "MIT License")], 0.8, 1e-6)


def test_stated_licenses_job_on_corpus(spark, data_root):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    docs = sorted(read_table_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    expected = [
        (doc_id, ",".join(name for name in notices if notices[name] in text))
        for doc_id, text in docs
    ]
    result_df = jobs.stated_licenses(spark, str(data_root / "sf0.01"))
    assert collect_sorted_rows(result_df.select("doc_id", "licenses")) == expected
