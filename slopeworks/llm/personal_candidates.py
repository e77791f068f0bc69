"""Spans that are or might be personal data, and the features by which to judge them.

Every pattern takes time in proportion to the text, and none crosses the end of a line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone", "national_id", "account", "secret")


class Span(NamedTuple):
    """A PII type and its half-open range of code points, ``[start, end)``."""

    kind: str
    start: int
    end: int


# Well-formed matches of these rules are always treated as PII. The email pattern also matches a
# bare local part, so that a long run without an @ is scanned only once.
RULES = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
# High-recall patterns with many false positives. Their matches may overlap.
CANDIDATE_PATTERNS = [
    (kind, re.compile(rf"(?<!\w)(?:{pattern})(?!\w)"))
    for kind, pattern in [
        (
            "email",
            rf"\w[\w.%+-]{{0,63}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}",
        ),
        ("ip", r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"),
        ("ip", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        ("card", r"[0-9]{13,19}"),
        ("card", r"[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"),
        (
            "phone",
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        ),
        ("phone", r"(?:\+?[0-9]{1,5}|\([0-9]{2,5}\))(?:[ ./-][0-9]{2,8}){1,4}"),
        ("phone", r"\+?[0-9]{7,12}"),
        ("national_id", r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
        ("account", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
        ("secret", r"(?=[A-Za-z_-]{0,199}+[0-9])[A-Za-z0-9][A-Za-z0-9_-]{19,199}+"),
    ]
]
MIN_CANDIDATE_LENGTH = 7

# Keywords that typically precede each PII type, and keywords that precede non-PII values.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write courriel correo",
    "ip": "ip host client server address login",
    "card": "card visa mastercard amex credit karte carte tarjeta",
    "phone": "phone tel call mobile fax cell telefon téléphone teléfono",
    "national_id": "ssn social security taxpayer",
    "account": "iban account konto compte cuenta",
    "secret": "token key secret password bearer apikey",
}
NON_PII_KEYWORDS = (
    "order invoice isbn serial tracking ref sku part ticket version build commit checksum sha md5"
    " total price date timestamp"
)
CONTEXT_CHARS = 40
NUM_FEATURES = 23

_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())
_PREFILTER_PATTERN = re.compile(r"[0-9@\[(]")
_DIGITS = re.compile("[0-9]+")
_WORDS = re.compile(r"[^\W_]+")


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the spans matched by the strict rules, and the remaining candidate spans."""
    rule_spans, candidates = [], set()
    for bounds in _iter_candidate_lines(text):
        for kind, rule in RULES.items():
            if kind != "email" or text.find("@", *bounds) >= 0:
                matches = rule.finditer(text, *bounds)
                rule_spans += [
                    Span(kind, *m.span()) for m in matches if is_well_formed(kind, m[0])
                ]
        for kind, pattern in CANDIDATE_PATTERNS:
            matches = pattern.finditer(text, *bounds)
            candidates.update(
                Span(kind, *m.span())
                for m in matches
                if len(m[0]) >= MIN_CANDIDATE_LENGTH
            )
    return rule_spans, sorted(candidates.difference(rule_spans))


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    if _passes_prefilter(text):
        start = 0
        for line in text.split("\n"):
            if _passes_prefilter(line):
                yield start, start + len(line)
            start += len(line) + 1


def _passes_prefilter(text: str) -> bool:
    return " dot " in text or _PREFILTER_PATTERN.search(text) is not None


def is_well_formed(kind: str, value: str) -> bool:
    """Return whether a value passes the format, range or checksum validation for its PII type."""
    if kind == "email":
        return "@" in value
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    if kind == "ip":
        return len(groups) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in groups
        )
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "national_id":
        return (
            "000" < digits[:3] < "900" and digits[3:5] != "00" and digits[5:] != "0000"
        )
    if kind == "account":
        return iban_remainder(value.replace(" ", "")) == 1
    return value.startswith(("AKIA", "ghp_", "sk-", "sk_", "xox"))


def luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def features(text: str, span: Span) -> list[int]:
    """Return small integer features describing a candidate's format and context."""
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    groups = _DIGITS.findall(value) or [""]
    words = _WORDS.findall(before.lower())[::-1]
    return [
        PII_TYPES.index(span.kind),
        is_well_formed(span.kind, value),
        len(value),
        len(set(value)),
        sum(map(str.isalpha, value)),
        sum(map(len, groups)),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        int(groups[0][:1] or 10),
        *map(value.count, " -.:/"),
        sum(map(value.count, "([+")),
        _classify_adjacent_char(before[-1:]),
        _classify_adjacent_char(after[:1]),
        before[-2:-1].isdigit(),
        after[1:].isdigit(),
        value.count(" dot "),
        _keyword_proximity(words, _CONTEXT_KEYWORD_SETS[span.kind]),
        _keyword_proximity(words, _NON_PII_KEYWORD_SET),
    ]


def _classify_adjacent_char(char: str) -> int:
    """Return a 1-based code for a separator that could continue a number, or 0 otherwise."""
    return ".,-/:".find(char) + 1 if char else 0


def _keyword_proximity(words: list[str], keywords: frozenset[str]) -> int:
    return next(
        (4 - distance for distance, word in enumerate(words[:4]) if word in keywords), 0
    )
