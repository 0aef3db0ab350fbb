"""Row filters on title tables.

Text tests are case-sensitive substring tests without word boundaries
(``'gynecology'`` contains ``'ecology'``).  A null field never matches a
positive test, and :func:`where_lacks` keeps rows whose field is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import contains_all, genre_stem, lacks


def where_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Exact equality: case-sensitive, untrimmed; null never equals."""
    return df.where(F.col(column) == F.lit(value))


def where_contains(df: DataFrame, column: str, term: str) -> DataFrame:
    """Rows whose text contains ``term`` anywhere."""
    return df.where(F.col(column).contains(term))


def where_contains_all(df: DataFrame, column: str, terms: Sequence[str]) -> DataFrame:
    """Rows whose text contains every term, in any order, at any distance."""
    return df.where(contains_all(column, terms))


def where_lacks(df: DataFrame, column: str, term: str) -> DataFrame:
    """Rows whose text does not contain ``term``, including rows without the field."""
    return df.where(lacks(column, term))


def where_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows where the field is null; empty text is a value, not missing."""
    return df.where(F.col(column).isNull())


def where_genre_stem(df: DataFrame, genre: str, column: str = "listed_in") -> DataFrame:
    """Rows whose genre text contains the first four characters of ``genre``."""
    return df.where(F.col(column).contains(genre_stem(genre)))


def where_at_least(df: DataFrame, column: str, minimum) -> DataFrame:
    """Rows whose value is at least ``minimum`` (a HAVING on counts, a lower year bound)."""
    return df.where(F.col(column) >= F.lit(minimum))
