"""Unicode normalisation that Spark SQL has no built-in for.

Spark has no NFC/NFKD normalisation or full case folding, so these two
vectorised (Arrow-batched) pandas UDFs do it with Python's ``unicodedata``.
They are small per-value helpers; the search and matching work around them
stays in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_for_search_text(s: str | None) -> str | None:
    """NFKD decomposition, combining marks removed, full case folding."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.casefold()


def normalize_title_text(s: str | None) -> str | None:
    """NFC form, full case folding, outer white space removed, inner runs collapsed."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


@F.pandas_udf(T.StringType())
def fold_for_search(s: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_for_search_text`."""
    return s.map(fold_for_search_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def normalize_title(s: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_title_text`."""
    return s.map(normalize_title_text, na_action="ignore")


def plain_text(text: Column) -> Column:
    """Text without accents, case and repeated blanks; only text beyond ASCII goes through Python."""
    ascii_only = F.length(text) == F.octet_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(fold_for_search(F.when(~ascii_only, text)))
    return F.trim(F.regexp_replace(folded, r"[\s\p{Z}]+", " "))
