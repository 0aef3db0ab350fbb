"""Shards of nearly equal size by sampled splitters, equal texts together.

All copies of a text are one group, which is placed once with the size of all of them.  Only
a text whose copies exceed a shard is divided, into groups of about a hundredth of a shard.

Groups are ordered by a hash of their text.  Keys sampled in proportion to size give
splitters at the quantiles of that order; the ranges between them are numbered independently
of each other, and a range that turns out overfull is subdivided.  Exact range totals then
tell where in the order each shard begins, so shard sizes do not depend on the luck of the
sample.

Groups above a hundredth of a shard would spoil the balance wherever they fall in the
order.  There are about a hundred of them per shard at most; they are dealt out first,
largest first, and the ordered groups fill what room is left.
"""

from __future__ import annotations

import heapq
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import reliable_checkpoint

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 50
LARGE_PER_SHARD = 100


def _range_of(splitters: np.ndarray):
    @F.pandas_udf("int")
    def find(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), "right"))
    return find("key")


def _ranges(groups: DataFrame, total: int, ranges: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Splitters and the exact (bytes, rows) of each range between them."""
    share = F.pmod(F.xxhash64("key", "piece"), F.lit(1 << 30)) / (1 << 30)
    sample = groups.where(share * total < F.col("bytes") * F.lit(ranges * SAMPLES_PER_RANGE)).select("key")
    keys = np.sort(sample.toArrow()["key"].to_numpy())
    splitters = np.unique(keys[np.linspace(0, len(keys), ranges, endpoint=False).astype(int)[1:]]) if len(keys) else keys
    while True:
        found = (groups.groupBy(_range_of(splitters).alias("range"))
                 .agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"),
                      F.min("key").alias("low"), F.max("key").alias("high")).toPandas().sort_values("range"))
        overfull = found[(found.bytes > 4 * total / ranges) & (found.groups > 1000) & (found.low < found.high)]
        if overfull.empty:
            return splitters, found
        inner = [int(r.low) + (int(r.high) - int(r.low)) * i // 8 + 1 for r in overfull.itertuples() for i in range(8)]
        splitters = np.unique(np.append(splitters, np.array(inner, np.int64)))


def _groups_of_copies(rows: DataFrame, total: int, shards: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a piece number, and the (key, piece, bytes, n) of their groups."""
    exceeding = (rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * F.lit(shards) > total)
                 .select("key", F.ceil(F.col("bytes") * F.lit(shards * LARGE_PER_SHARD) / F.lit(total)).alias("pieces")))
    # Fewer texts than shards can exceed one.
    rows = (rows.join(F.broadcast(exceeding), "key", "left")
            .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("number"), F.col("pieces")), F.lit(0))).drop("pieces"))
    return rows, rows.groupBy("key", "piece").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Place every document in a shard so that the shards' sizes are nearly equal and equal texts share one.

    A document's size is its UTF-8 length (null: none) plus 8.  Returns (doc_id, size,
    text_crc32, shard, slot) per input row; slots count from 0 within a shard.  A null
    text counts as empty.  A text whose copies exceed a shard is spread over several.
    Repeated rows are placed each.  Other input columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = reliable_checkpoint(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.monotonically_increasing_id().alias("number")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    rows, groups = _groups_of_copies(rows, total, shards)
    groups = reliable_checkpoint(groups)

    is_large = F.col("bytes") * F.lit(shards * LARGE_PER_SHARD) > total
    large = groups.where(is_large).orderBy(F.desc("bytes"), "key", "piece").collect()
    load, held, placed = [(0, s) for s in range(shards)], [0] * shards, []
    for group in large:
        filled, shard = heapq.heappop(load)
        placed.append((group.key, group.piece, shard, held[shard]))
        held[shard] += group.n
        heapq.heappush(load, (filled + group.bytes, shard))
    spark = docs.sparkSession

    small = groups.where(~is_large)
    splitters, ranges = _ranges(small, total, shards * RANGES_PER_SHARD)
    room = np.maximum(0.0, total / shards - np.array([filled for filled, _ in sorted(load, key=lambda x: x[1])]))
    bounds = np.cumsum(room / max(room.sum(), 1) * float(ranges.bytes.sum()))[:-1]
    before = pd.DataFrame({"range": ranges.range, "bytes_before": ranges.bytes.cumsum() - ranges.bytes,
                           "rows_before": ranges.n.cumsum() - ranges.n}).astype("int64")
    before = spark.createDataFrame(list(before.itertuples(index=False, name=None)),
                                   "range int, bytes_before long, rows_before long")
    order = Window.partitionBy("range").orderBy("key", "piece").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("bytes").over(order) - F.col("bytes") / 2
    ordered = reliable_checkpoint(
        small.withColumn("range", _range_of(splitters)).join(F.broadcast(before), "range")
        .select("key", "piece", middle.alias("middle"), (F.col("rows_before") + F.sum("n").over(order) - F.col("n")).alias("position"))
        .withColumn("shard", reduce(add, [(F.col("middle") >= float(b)).cast("int") for b in bounds], F.lit(0))))
    firsts = ordered.groupBy("shard").agg(F.min("position").alias("first"))
    firsts = firsts.join(F.broadcast(spark.createDataFrame(list(enumerate(held)), "shard int, held long")), "shard")
    starts = (ordered.join(F.broadcast(firsts), "shard")
              .select("key", "piece", "shard", (F.col("position") - F.col("first") + F.col("held")).alias("start"))
              .unionByName(spark.createDataFrame(placed, "key long, piece long, shard int, start long")))
    copy = F.row_number().over(Window.partitionBy("key", "piece").orderBy("number"))
    return (rows.join(starts, ["key", "piece"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + copy - 1).alias("slot")))
