"""Sorting, positions and top-k.

Every ordering carries an explicit tie-break on the key so results repeat
from run to run.  Top-k per group uses ``row_number`` over a window with a
``<= k`` filter, which Spark plans with a ``WindowGroupLimit`` that trims
each group to k rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import reliable_checkpoint

BY = ("platform",)


def by_count_desc(key: str, count: str = "n") -> list[Column]:
    """Descending count, ties by key ascending (binary order, null first)."""
    return [F.col(count).desc(), F.col(key).asc_nulls_first()]


def positions(df: DataFrame, order: Sequence[Column], by: Sequence[str] = BY,
              name: str = "pos") -> DataFrame:
    """1-based position of every row within its group, without gaps or repeats.

    Rows are range-partitioned on the whole order, so a large group is sorted by many
    tasks; a row's position is its place in its partition plus the group's rows in
    earlier partitions.  The partitioned rows are checkpointed because range bounds are
    sampled anew each time a plan runs.
    """
    ranged = reliable_checkpoint(df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in by], *order)
                                 .withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(*by, "_part").orderBy(*order))
    return (ranged.withColumn(name, place).join(offsets, [*by, "_part"])
            .select(*df.columns, (F.col(name) + F.col("_offset")).cast("long").alias(name)))


def top_k(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = BY,
          offset: int = 0, name: str = "rank") -> DataFrame:
    """Rows at positions ``offset + 1`` to ``offset + k`` of each group."""
    w = Window.partitionBy(*by).orderBy(*order)
    rn = F.row_number().over(w)
    return (df.withColumn(name, rn.cast("long"))
            .where((F.col(name) > offset) & (F.col(name) <= offset + k)))


def preview(df: DataFrame, order: Sequence[Column], n: int = 4, name: str = "pos") -> DataFrame:
    """The first ``n`` rows in a fixed order with their position.

    ``orderBy().limit()`` is planned as a top-n per task plus a merge of n
    rows per task, never a full sort.
    """
    first = df.orderBy(*order).limit(n)
    return first.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
