"""Column expressions shared by the analyses (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Anything else -- NaN, empty text,
# '12a', '1,5' -- is not a usable coordinate.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Text used as an integer: digits only.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove surrounding U+0020 spaces only (tabs and other blanks stay)."""
    return F.trim(_col(c))


def is_plain_decimal(c: str | Column) -> Column:
    """True when the text, without surrounding spaces, is a plain decimal number."""
    return F.coalesce(strip_spaces(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def plain_decimal_to_double(c: str | Column) -> Column:
    """The double value of a plain decimal text, null when it is not one."""
    stripped = strip_spaces(c)
    return F.when(stripped.rlike(PLAIN_DECIMAL_PATTERN), stripped.try_cast("double"))


def digits_to_int(c: str | Column) -> Column:
    """An int when the text (without surrounding spaces) is only digits and fits, else null."""
    stripped = strip_spaces(c)
    return F.when(stripped.rlike(DIGITS_PATTERN), stripped.try_cast("int"))


def is_exact_flag(c: str | Column, value: str = "yes") -> Column:
    """Exact, case- and space-sensitive flag test; null counts as false."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


def is_liked_review(score: str = "score", text: str = "text", title: str = "title", min_score: float = 4.0) -> Column:
    """Liked review, as a filter: score >= min_score, real text, a title neither null nor empty.

    Titles are not trimmed (a one-space title passes); text is tested for any
    non-space character and never changed.  Null scores fail (a null test is
    false in a filter), and so does NaN, which Spark orders above all numbers.  Written without null wrappers so that the score and
    title tests are pushed down to the Parquet scan.
    """
    return (
        (F.col(score) >= F.lit(float(min_score)))
        & ~F.isnan(score)
        & F.col(text).rlike("[^ ]")
        & F.col(title).isNotNull()
        & (F.col(title) != F.lit(""))
    )


def code_point_length(c: str | Column) -> Column:
    """Length in Unicode code points (Spark strings count code points)."""
    return F.length(_col(c))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    seconds_per_day = 86_400
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(seconds_per_day)).cast("int"))
