"""Text column builders.

All of them are JVM-side Spark expressions, so they stay inside whole-stage
code generation.  Substring tests use ``contains`` (pushed to Parquet as
``StringContains``) rather than a regular expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "

# A day-first date: one- or two-digit day, one- or two-digit month, four-digit
# year.  ``\z`` anchors at the very end (``$`` would also accept a final
# line break).
DMY_REGEX = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
DIGITS_REGEX = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_regex(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def split_literal(c: str | Column, sep: str = LIST_SEPARATOR) -> Column:
    """Split on a literal separator: no trimming, empty pieces and order kept.

    ``'A,'`` gives ``['A,']``, ``', A'`` gives ``['', 'A']``, ``''`` gives
    ``['']`` and null gives null.
    """
    return F.split(_col(c), literal_regex(sep), -1)


def pieces(c: str | Column, sep: str = LIST_SEPARATOR, keep_empty: bool = True) -> Column:
    """The list pieces of a credit field, optionally without the piece ``''``."""
    parts = split_literal(c, sep)
    return parts if keep_empty else F.array_remove(parts, "")


def year_token(c: str | Column) -> Column:
    """Text after the last ``/``; the whole value when it has none; null stays null."""
    return F.substring_index(_col(c), "/", -1)


def digits_to_int(c: str | Column) -> Column:
    """Integer value of a text that is only decimal digits after trimming blanks."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS_REGEX), t.try_cast("int"))


def strip_one_cr(c: str | Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def genre_stem(genre: str) -> str:
    """The first four characters of a genre name, which is how genres are matched."""
    return genre[:4]


def contains_all(c: str | Column, terms: Sequence[str]) -> Column:
    """True when the text contains every term (case-sensitive, any order)."""
    col = _col(c)
    cond = None
    for term in terms:
        part = col.contains(term)
        cond = part if cond is None else cond & part
    return cond


def lacks(c: str | Column, term: str) -> Column:
    """True when the text does not contain ``term``; a null text lacks everything."""
    return ~F.coalesce(_col(c).contains(term), F.lit(False))


def word_list(c: str | Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(r"\p{L}+"), 0), lambda w: F.lower(w))


def dmy_date(c: str | Column) -> Column:
    """A valid calendar date from a whole ``d/m/yyyy`` text, else null."""
    col = _col(c)
    return F.when(col.rlike(DMY_REGEX), F.try_to_date(col, "d/M/yyyy"))
