"""Column expressions for word tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# On the JVM, \w is a-z, A-Z, 0-9 and the underscore, and \W is everything else.
WORD_PATTERN = r"\w+"
SEPARATOR_PATTERN = r"\W+"


def words(line: str = "line") -> Column:
    """Lowercase the line and extract ``[a-z0-9_]+`` tokens. Non-ASCII letters act as separators."""
    return F.expr(f"regexp_extract_all(lower({line}), r'{WORD_PATTERN}', 0)")


def split_words_keep_empty(line: str = "line") -> Column:
    """Tokenize like :func:`words`, but preserve a leading empty token.

    The empty token appears if the line is empty or a separator precedes its first word. This is
    equivalent to splitting on separators and dropping trailing empty tokens.
    """
    leading_empty = F.expr(
        f"if({line} = '' OR lower({line}) RLIKE r'\\A{SEPARATOR_PATTERN}+\\w', array(''), array())"
    )
    return F.concat(leading_empty, words(line))
