"""A JSON import that can be stopped and restarted at any point.

Documents are processed in batches of ``received_at`` time (four weeks by
default, which suits a feed of thousands of documents a month; an hour or a
day for busier feeds).  Each batch writes its titles and quarantined documents,
then the ids of all its documents, to new attempt folders; a
progress record naming the attempt is appended last.  On restart, every document whose id is not under a
recorded attempt is loaded, whatever its time, so documents that arrive late
in an interval that was loaded before are not missed.  Readers see only recorded attempts, so every document
is loaded exactly once however often the job is stopped, and nothing is
deleted or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.sources import commits, json_feed

# Batch intervals; pick one that gives batches of a useful size for the feed rate.
UNIT_MICROS = {"hour": 3_600_000_000, "day": 86_400_000_000, "week": 7 * 86_400_000_000,
               "4weeks": 28 * 86_400_000_000}


def _batch_index(ts: str, unit_micros: int) -> F.Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(unit_micros)).cast("long")


_PROGRESS = "batch long, unit string, attempt string"


def _progress(spark: SparkSession, target: str) -> list:
    return commits.records(spark, f"{target}/_progress", _PROGRESS)


def committed_batches(spark: SparkSession, target: str) -> list[int]:
    """Batch numbers whose output is complete (bounded by the number of time intervals)."""
    return sorted({int(r["batch"]) for r in _progress(spark, target)})


def _recorded(spark: SparkSession, target: str, rows: DataFrame) -> DataFrame:
    """Rows of the attempts that have a progress record."""
    log = spark.read.schema(_PROGRESS).json(f"{target}/_progress")
    return rows.join(log.select("attempt"), "attempt", "left_semi")


BATCH_SCHEMA = T.StructType(
    json_feed.COMBINED_SCHEMA.fields
    + [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])


def run_import(docs: DataFrame, target: str, unit: str = "4weeks",
               max_batches: int | None = None) -> int:
    """Import the documents not yet loaded; return how many batches this call wrote.

    ``max_batches`` stops the run early (as an operator stopping the job
    would); calling again resumes where it stopped.
    """
    spark = docs.sparkSession
    unit_micros = UNIT_MICROS[unit]
    progress = _progress(spark, target)
    units = {r["unit"] for r in progress}
    if units - {unit}:
        raise ValueError(f"{target} was written with batch unit {sorted(units)}, not {unit!r}")
    if progress:
        docs = docs.join(_recorded(spark, target, spark.read.parquet(f"{target}/loaded")), "doc_id", "left_anti")
    keys = sorted(int(r[0]) for r in
                  docs.select(_batch_index("received_at", unit_micros).alias("b")).distinct().collect())
    written = 0
    for key in keys:
        if max_batches is not None and written >= max_batches:
            break
        lo = F.timestamp_micros(F.lit(key * unit_micros))
        hi = F.timestamp_micros(F.lit((key + 1) * unit_micros))
        part = docs.where((F.col("received_at") >= lo) & (F.col("received_at") < hi))
        attempt = commits.new_attempt()
        (json_feed.titles_and_bad(part).write.mode("errorifexists").partitionBy("kind", "platform")
         .parquet(f"{target}/batches/batch={key}/attempt={attempt}"))
        part.select("doc_id").write.parquet(f"{target}/loaded/attempt={attempt}")
        commits.record(spark, f"{target}/_progress", (key, unit, attempt), _PROGRESS)
        written += 1
    return written


def _read_committed(spark: SparkSession, target: str, kind: str, columns: list[str],
                    schema: T.StructType) -> DataFrame:
    if not _progress(spark, target):
        return spark.createDataFrame([], schema).select(*columns)
    df = spark.read.schema(BATCH_SCHEMA).parquet(f"{target}/batches")
    return _recorded(spark, target, df).where(F.col("kind") == kind).select(*columns)


def read_titles(spark: SparkSession, target: str) -> DataFrame:
    """The committed titles of a resumable import."""
    return _read_committed(spark, target, "title", json_feed.IMPORTED_COLUMNS,
                           json_feed.IMPORTED_SCHEMA)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The committed quarantine of a resumable import."""
    return _read_committed(spark, target, "bad", json_feed.QUARANTINE_COLUMNS,
                           json_feed.QUARANTINE_SCHEMA)
