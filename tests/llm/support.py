"""Shared helpers for the corpus operator tests. All texts here are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from slopeworks.sources.tables import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators add or use internally.
CONFLICTING_COLUMNS = """bands bytes component_id count digest draw end group ids kept label length licenses
n_words offset others personal_spans redacted root size spans start toxicity weight""".split()

TOXIC_WORDS = ["grub", "snarfle", "blorg", "wibbler", "zog"]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark, texts, partitions=3):
    """Create a DataFrame from ``(id, text)`` pairs or plain texts, which use their index as ID."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def random_text(num_words, seed, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(spelled(rng.randrange(vocabulary)) for _ in range(num_words))


def spelled(number):
    return "w" + "".join("abcdefghij"[int(digit)] for digit in str(number))


def replace_random_words(text, num_replacements, seed):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = spelled(rng.randrange(10**6, 10**7))
    return " ".join(words)


def random_toxic_text(num_words, seed):
    rng = random.Random(seed)
    words = random_text(num_words, seed, 500).split()
    for index in rng.sample(range(num_words), max(3, num_words // 40)):
        words[index] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def tokenize(text, pattern):
    return re.findall(pattern, (text or "").translate(_LOWER))


def read_table_rows(folder, name, *columns):
    table = pq.read_table(folder / f"{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
