"""Text patterns and array expressions for splitting reviews (all JVM-side).

Sentences are the longest runs of characters other than '.', '!', '?' and
line feed, with any trailing run of '.', '!' and '?'; they are trimmed of
spaces, tabs and carriage returns and blank ones are dropped.  Abbreviations
and decimals split like any full stop.

Tokens are runs of letters or digits (Unicode L and N) that may be joined by
an apostrophe (ASCII or U+2019) or a hyphen -- so O'Dara, it's and well-read
stay whole -- or else any single character that is not a letter, digit,
space, tab, carriage return or line feed (punctuation, an emoji).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTENCE_PATTERN = r"[^.!?\n]+[.!?]*"
TOKEN_PATTERN = "[\\p{L}\\p{N}]+(?:['’-][\\p{L}\\p{N}]+)*|[^\\p{L}\\p{N} \\t\\r\\n]"
SENTENCE_EDGE_BLANKS = r"^[ \t\r]+|[ \t\r]+\z"

# Sentiment features: words that start or toggle a negation, and the tokens that end it.
NEGATION_WORDS = ("not", "no", "never")
NEGATION_STOPS = (".", ",", ";", ":", "!", "?")
NEGATION_PREFIX = "not_"

# Only letters (Unicode L): the tokens that spelling correction checks.
LETTERS_ONLY = r"^\p{L}+\z"
NON_LETTERS = r"[^\p{L}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentence_array(text: str | Column, pattern: str = SENTENCE_PATTERN) -> Column:
    """Sentences of a text, trimmed, blank ones dropped (null text gives an empty array)."""
    raw = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(pattern), 0)
    trimmed = F.transform(raw, lambda s: F.regexp_replace(s, SENTENCE_EDGE_BLANKS, ""))
    return F.filter(trimmed, lambda s: s != F.lit(""))


def token_array(sentence: str | Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Word and punctuation tokens of a sentence, in order."""
    return F.regexp_extract_all(F.coalesce(_col(sentence), F.lit("")), F.lit(pattern), 0)


def last_chars(token: str | Column, n: int = 3) -> Column:
    """The last n characters (code points), or the whole token when shorter."""
    return F.substring(_col(token), -int(n), int(n))
