"""Counting aggregates.

All of them are hash aggregates with a partial (map-side) step, so a hot key
such as the blank director or the largest country is reduced to one row per
task before the shuffle and needs no salting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import LIST_SEPARATOR, pieces

BY = ("platform",)


def present_groups(df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The distinct grouping values present in ``df`` (e.g. the platforms)."""
    return df.select(*by).distinct()


def fill_groups(result: DataFrame, df: DataFrame, by: Sequence[str] = BY,
                zero_columns: Sequence[str] = ("n",)) -> DataFrame:
    """Give every group of ``df`` a row in ``result``, zero where it had none."""
    joined = present_groups(df, by).join(result, list(by), "left")
    return joined.select(*by, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                if c in zero_columns else F.col(c)
                                for c in result.columns if c not in by])


def count_rows(df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Rows per group, every stored row counted."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def count_matching(df: DataFrame, predicate: Column, by: Sequence[str] = BY,
                   name: str = "n") -> DataFrame:
    """Rows matching a predicate per group; a group without matches gets 0."""
    return df.groupBy(*by).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def count_many(df: DataFrame, predicates: dict[str, Column], by: Sequence[str] = BY) -> DataFrame:
    """Several predicate counts in one pass over the data (one scan, one aggregate)."""
    return df.groupBy(*by).agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(name)
                                 for name, p in predicates.items()])


def count_by(df: DataFrame, keys: Sequence[str], by: Sequence[str] = BY) -> DataFrame:
    """Rows per group and key; a null key is a group of its own."""
    return df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("n"))


def unnest_pieces(df: DataFrame, column: str, sep: str = LIST_SEPARATOR,
                  keep_empty: bool = True, alias: str | None = None,
                  keep: Sequence[str] = BY, with_pos: bool = False) -> DataFrame:
    """One row per list piece of a credit field; a null field gives no row."""
    arr = pieces(column, sep, keep_empty)
    name = alias or column
    if with_pos:
        return df.select(*keep, F.posexplode(arr).alias("pos", name))
    return df.select(*keep, F.explode(arr).alias(name))


def count_pieces(df: DataFrame, column: str, by: Sequence[str] = BY,
                 sep: str = LIST_SEPARATOR, keep_empty: bool = True) -> DataFrame:
    """Occurrences of each list piece per group: the titles-per-country kernel.

    A co-production counts once for each of its countries and a repeated
    piece counts twice.  Split, explode and the partial count run in one
    code-generated stage before the shuffle.
    """
    return (unnest_pieces(df, column, sep, keep_empty, keep=by)
            .groupBy(*by, column).agg(F.count(F.lit(1)).alias("n")))


def count_distinct_values(df: DataFrame, column: str, by: Sequence[str] = BY,
                          name: str = "n_distinct") -> DataFrame:
    """Distinct whole values per group, null counting as one value.

    ``count(DISTINCT x)`` ignores null, so the distinct rows are counted.
    """
    return df.select(*by, column).distinct().groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def count_groups_at_least(freq: DataFrame, k: int, by: Sequence[str] = BY,
                          name: str = "n_groups") -> DataFrame:
    """Number of groups whose count ``n`` is at least ``k``."""
    return freq.groupBy(*by).agg(F.count_if(F.col("n") >= k).alias(name))


def group_totals(freq: DataFrame, by: Sequence[str] = BY, name: str = "total") -> DataFrame:
    return freq.groupBy(*by).agg(F.sum("n").alias(name))


def share_of_total(freq: DataFrame, by: Sequence[str] = BY, name: str = "pct") -> DataFrame:
    """Each count as a percentage of its group's total.

    The totals are one row per group, joined back (Spark broadcasts them once
    its size estimate is under the threshold) instead of a window that would
    put a whole platform into one task.
    """
    totals = group_totals(freq, by, "_total")
    return (freq.join(totals, list(by))
            .withColumn(name, F.try_divide(F.col("n") * F.lit(100.0), F.col("_total")))
            .drop("_total"))


def sum_by(df: DataFrame, key: Column, value: Column, key_name: str = "key",
           value_name: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """User-defined map and reduce: emit (key, value) per row and sum per key.

    The map step is any ``Column`` expression for the key and the value, the
    reduce step is a sum, which Spark runs partially before the shuffle.
    """
    return df.groupBy(*by, key.alias(key_name)).agg(F.sum(value).alias(value_name))


def measure_summary(df: DataFrame, value: str, keys: Sequence[str], sample_id: str) -> DataFrame:
    """Mean and sample standard deviation per key, each sample counted once.

    Samples logged more than once (same id) are collapsed first; one that was logged both
    without and with a measurement has it.  Null measurements are left out.  The deviation
    is null for fewer than two samples.
    """
    distinct = df.groupBy(*keys, sample_id).agg(F.max(value).alias(value))
    return distinct.groupBy(*keys).agg(
        F.count(value).alias("n_samples"),
        F.avg(value).alias("mean_seconds"),
        F.stddev_samp(value).alias("stddev_seconds"))
