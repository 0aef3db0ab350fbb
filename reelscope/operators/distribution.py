"""Statistics of a frequency table ``(group..., key, n)``.

A frequency table has one row per key, so its size is bounded by the key
vocabulary rather than by the data.  Exact median keeps one entry per
distinct count, and group sizes over N credits have at most about
sqrt(2N) distinct values, so it stays small at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BY = ("platform",)


def frequency_stats(freq: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Singletons, exact median and mean of ``n`` per group."""
    return freq.groupBy(*by).agg(
        F.count_if(F.col("n") == 1).alias("singletons"),
        F.median("n").cast("double").alias("median_n"),
        F.avg("n").alias("mean_n"))


def count_singletons(freq: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return freq.groupBy(*by).agg(F.count_if(F.col("n") == 1).alias("singletons"))


def frequency_median(freq: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Exact median; the mean of the two middle values for an even count (1, 2, 3, 10 -> 2.5)."""
    return freq.groupBy(*by).agg(F.median("n").cast("double").alias("median_n"))


def frequency_mean(freq: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return freq.groupBy(*by).agg(F.avg("n").alias("mean_n"))


def histogram(freq: DataFrame, bins: int, by: Sequence[str] = BY) -> DataFrame:
    """Equal-width histogram of ``n`` from its minimum to its maximum, empty bins kept.

    Bin of a value: ``(n - lo) * B div (hi - lo)``, capped at ``B - 1`` so the
    maximum falls in the last bin; when ``hi = lo`` every value falls in bin
    ``B div 2``.  Integer arithmetic avoids floating-point edge effects.
    Exactly ``B`` rows per group: the bins are generated from the per-group
    range (one small row per group) and the counts are joined onto them.
    """
    by = list(by)
    ranges = freq.groupBy(*by).agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    width = F.col("hi") - F.col("lo")
    bin_of = F.when(width == 0, F.lit(bins // 2).cast("long")).otherwise(
        F.least(F.expr(f"((n - lo) * {bins}) div (hi - lo)"), F.lit(bins - 1).cast("long")))
    counts = (freq.join(F.broadcast(ranges), by)  # one row per group
              .select(*by, bin_of.alias("bin"))
              .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n_groups")))
    all_bins = ranges.select(*by, "lo", "hi",
                             F.explode(F.sequence(F.lit(0).cast("long"),
                                                  F.lit(bins - 1).cast("long"))).alias("bin"))
    return (all_bins.join(counts, by + ["bin"], "left")
            .select(*by, "bin",
                    (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
                    .cast("double").alias("bin_start"),
                    F.coalesce(F.col("n_groups"), F.lit(0)).cast("long").alias("n_groups")))
