"""Labelled texts for the detector of personal data, where nobody has labelled any by hand.

Made-up personal values and harmless look-alikes are planted in passages of the corpus. All values
are drawn at random from the shapes below, and belong to no one.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.llm.frames import hash_sample
from slopeworks.llm.personal_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_remainder,
    luhn_remainder,
)
from slopeworks.sources.tables import create_literal_df

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
MAX_BACKGROUND_BYTES = 4000

# Each template placeholder expands to a random character from its alphabet, and ~ to a random word.
ALPHABETS = {
    "#": string.digits,
    "%": "2345678",
    "^": "0123456789abcdef",
    "!": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

# Templates that are PII in any context. Cards and accounts get valid check digits.
UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~## @ ~.com",
        "~é@~.fr",
    ],
    "ip": [
        "2001:db8:^^^^:^^^:^^^^:^^:^^^^:^^^^",
        "fe80::^^^^:^^^^:^^^",
        "1##[.]%#[.]#[.]1##",
    ],
    "card": [
        "4" + "#" * 15,
        "5" + "#" * 15,
        "4###.####.####.####",
        "5### #### #### ####",
    ],
    "phone": [
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "1-%##-###-####",
        "+1 (###) ###-####",
        "+%# ### #######",
        "0% ## ## ## ##",
        "(0%#) #### ####",
    ],
    "national_id": ["%##-%#-###%"],
    "account": [
        "DE00 #### #### #### #### ##",
        "GB00!!!!" + "#" * 14,
        "ES00" + "#" * 20,
    ],
    "secret": ["AKIA#" + "!" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
}
# Templates that are PII only when preceded by a context keyword for their type.
AMBIGUOUS_TEMPLATES = {
    "card": ["#" * 16, "#" * 15, "#" * 13, "#" * 18, "#### #### #### ####"],
    "phone": ["%#########", "0%## #######", "%##-####", "%## ### ###", "0%#/#######"],
    "national_id": ["%##%####%", "%## %# ###%"],
    "secret": [
        "#" + "^" * 39,
        "^" * 31 + "#",
        "^" * 63 + "#",
        "*#" + "*" * 22,
        "!#" + "!" * 38,
    ],
}
NON_PII_TEMPLATES = [
    "20##-0%-1#",
    "1#.0%.20##",
    "1#/0%/19##",
    "19##-20##",
    "20##-0%-1# 1#:%#:%#",
    "1#:%#:%#",
    "% ### ###",
    "%#.###.###",
    "%##.#####",
    "0.##############",
    "%## %## %## %## %##",
    "%# %# %# %# %# %#",
    "19## 19## 20## 20##",
    "978-#-###-#####-#",
    "#####-####",
    "%##-%##",
    "1#.#.9##.%#",
    "^^^^^^^#-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
    "~-~-~-~-20##",
    "~_~_~_~_v#",
    "~ at ~.com in 20##",
    "~@#.#.#-~ é",
    "AB##!!!!!!!!!!!!",
]
KEYWORD_SEPARATORS = [" ", ": ", " = ", ' = "', " is ", " no. ", " number ", "="]
VALUE_SUFFIXES = [" ", " ", " ", ". ", ", ", '" ', "\n", "! "]


def generate_synthetic_examples(
    docs: DataFrame, count: int = 8000, max_background_docs: int = 500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts labelled with their PII ``spans``.

    Surrounding words come from a sample of at most ``max_background_docs`` short documents.
    If the sample is empty, the values are generated without background text.
    """
    short_docs = docs.select("text").where(
        f"octet_length(text) <= {MAX_BACKGROUND_BYTES}"
    )
    texts = hash_sample(
        short_docs, F.xxhash64("text", F.lit(seed)), max_background_docs
    ).collect()
    words = [
        word
        for (text,) in texts
        for word in text.split()
        if not re.search("[0-9@=]", word)
    ]
    rng = random.Random(seed)
    rows = [_generate_example(rng, words) for _ in range(count)]
    return create_literal_df(docs.sparkSession, rows, LABELLED_SCHEMA)


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[dict]]:
    position = rng.randrange(len(words) + 1)
    text = " ".join([*words[max(position - rng.randrange(8), 0) : position], ""])
    spans = []
    for _ in range(rng.choice([1, 1, 1, 2])):
        kind, keywords, value = _generate_value(rng)
        if keywords:
            keyword = rng.choice(keywords.split())
            text += rng.choice(
                [keyword, keyword.title(), keyword.upper()]
            ) + rng.choice(KEYWORD_SEPARATORS)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + rng.choice(VALUE_SUFFIXES)
    return text + " ".join(words[position : position + rng.randrange(4)]), spans


def _generate_value(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a PII type (None for non-PII), context keywords (possibly empty) and a value."""
    draw = rng.random()
    if draw < 0.3:
        kind = rng.choice(list(UNAMBIGUOUS_TEMPLATES))
        value = _with_check_digits(
            kind, _fill_template(rng, rng.choice(UNAMBIGUOUS_TEMPLATES[kind]))
        )
        return kind, rng.choice([CONTEXT_KEYWORDS[kind], "", ""]), value
    non_pii_keywords = rng.choice([NON_PII_KEYWORDS, ""])
    if draw < 0.6:
        return (
            None,
            non_pii_keywords,
            _fill_template(rng, rng.choice(NON_PII_TEMPLATES)),
        )
    kind = rng.choice(list(AMBIGUOUS_TEMPLATES))
    value = _fill_template(rng, rng.choice(AMBIGUOUS_TEMPLATES[kind]))
    return (
        (kind, CONTEXT_KEYWORDS[kind], value)
        if draw < 0.78
        else (None, non_pii_keywords, value)
    )


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder(re.sub("[^0-9]", "", value[:-1]) + "0") % 10
        )
    if kind == "account":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return value
