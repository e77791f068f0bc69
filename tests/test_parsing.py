"""Compare tokenization and CSV parsing with pure Python on exhaustive and random input."""

import math
import random
import sys

import pytest

from slopeworks.functions.text import words, split_words_keep_empty
from slopeworks.operators.ad_csv import FIELDS, get_invalid_lines, parse_lines
from slopeworks.sources.tables import SCHEMAS, create_literal_df
from slopeworks.sources.text import literal_lines
from tests.support import collect_sorted_rows, tokenize


def test_tokenization_with_and_without_empty_tokens(spark):
    expected = [
        (None, None, None),
        ("", [], [""]),
        ("--", [], []),
        ("--A b,", ["a", "b"], ["", "a", "b"]),
        (
            "Café don't a_b 42",
            ["caf", "don", "t", "a_b", "42"],
            ["caf", "don", "t", "a_b", "42"],
        ),
        ("Éa\n", ["a"], ["", "a"]),
        ("İS", ["i", "s"], ["i", "s"]),
        ("\N{KELVIN SIGN}G", ["kg"], ["kg"]),
    ]
    lines_df = literal_lines(spark, [row[0] for row in expected])
    assert (
        collect_sorted_rows(lines_df.select("line", words(), split_words_keep_empty()))
        == expected
    )


@pytest.mark.parametrize("icu", ["true", "false"])
def test_tokenization_matches_reference_for_all_unicode_characters(
    spark, configure, icu
):
    configure("spark.sql.icu.caseMappings.enabled", icu)
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    lines = [
        "a".join(["", *characters[i : i + 5000], ""])
        for i in range(0, len(characters), 5000)
    ]
    actual = literal_lines(spark, lines).select(words()).toArrow()[0].to_pylist()
    assert actual == [tokenize(line) for line in lines]


def parse_number_or_none(convert, text, allowed_chars):
    try:
        return convert(text) if set(text) <= set(allowed_chars) else None
    except ValueError:
        return None


def reference_parse_line(line):
    """Return the five parsed values of a CSV line, or its first error code if it is invalid."""
    id_field, *numeric_fields = line.split(",")
    market_id = parse_number_or_none(int, id_field.replace('"', ""), "+-0123456789")
    numbers = [
        parse_number_or_none(float, text, "+-.eE0123456789") for text in numeric_fields
    ]
    if len(numbers) != 4:
        return "wrong_field_count"
    if market_id is None or not -(2**31) <= market_id < 2**31:
        return "bad_id"
    if not all(number is not None and math.isfinite(number) for number in numbers):
        return "bad_number"
    return (market_id, *numbers)


def test_csv_parsing_matches_reference_on_fuzzed_lines(spark):
    # Both the lines and their mutations are synthetic test data.
    mutations = [*'0789.,"+-eEdf_ \t\r\n', "", "NaN"]
    rng, lines = random.Random(0), {}
    for line_no in range(2, 20_000):
        chars = list(rng.choice(['"17",120.5,31,8.2,14.6', "214748364,-1,.5,2e30,0"]))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = [rng.choice(mutations)]
        lines[line_no] = "".join(chars)
    lines_df = create_literal_df(
        spark, [(1, *line) for line in lines.items()], SCHEMAS["ad_csv_lines"]
    )
    expected = [
        (line_no, reference_parse_line(line)) for line_no, line in lines.items()
    ]

    valid_df = parse_lines(lines_df).where("fault IS NULL").select("line_no", *FIELDS)
    assert collect_sorted_rows(valid_df) == [
        (n, *values) for n, values in expected if isinstance(values, tuple)
    ]
    invalid_df = get_invalid_lines(lines_df).select("line_no", "fault")
    assert collect_sorted_rows(invalid_df) == [
        (n, error) for n, error in expected if isinstance(error, str)
    ]
