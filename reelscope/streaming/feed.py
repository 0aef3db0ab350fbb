"""Continuous ingestion of JSON feed documents with Structured Streaming.

The feed is a folder of Parquet files of documents (doc_id, platform,
file_name, received_at, body) that grows as documents arrive.  Four
streaming jobs read it:

* :func:`start_ingest` appends typed title rows and quarantines bad bodies;
* :func:`titles_per_country_stream` keeps running counts per platform and
  country token;
* :func:`daily_arrivals_stream` counts documents, title objects and bad
  documents per platform and arrival day in one-day event-time windows;
* :func:`issue_titles_stream` reports titles on social issues when they first appear.

Every job keeps its progress (and its aggregation state) in a checkpoint, so
a restart resumes exactly where the last completed micro-batch ended.  The
ingest uses Spark's file sink, whose log of committed files makes a replayed
micro-batch a no-op; the aggregates use ``foreachBatch`` into a new attempt
folder per micro-batch followed by a commit record, and readers take the
latest recorded row of each key.  Nothing is overwritten.  No
watermark is set by default, so no document is dropped for arriving late;
the aggregation state is one row per key (platform and country, or platform
and day), which stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from reelscope.functions.text import pieces
from reelscope.operators.topics import Topic, with_topic_ids
from reelscope.operators.versions import utc_day
from reelscope.schema import JSON_DOC_SCHEMA
from reelscope.sources import commits, json_feed


def read_feed(spark: SparkSession, folder: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the feed documents in ``folder`` (optionally one file name pattern)."""
    reader = spark.readStream.format("parquet").schema(JSON_DOC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


_DONE = "epoch long, attempt string"


def start_ingest(docs: DataFrame, target: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start appending the feed's title rows and quarantined documents to ``<target>/feed``.

    Spark's file sink keeps a log of committed files next to the data, so a
    micro-batch replayed after a failure is not written twice and readers
    see committed files only.  Titles and bad documents share one table
    (partitioned by kind and platform), so each body is parsed once.
    """
    writer = (json_feed.titles_and_bad(docs).writeStream.format("parquet")
              .partitionBy("kind", "platform")
              .option("path", f"{target}/feed")
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def _read_feed_table(spark: SparkSession, target: str, kind: str, schema: T.StructType,
                     columns: list[str]) -> DataFrame:
    try:
        df = spark.read.schema(json_feed.COMBINED_SCHEMA).parquet(f"{target}/feed")
    except AnalysisException:
        return spark.createDataFrame([], schema).select(*columns)
    return df.where(F.col("kind") == kind).select(*columns)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The title rows ingested so far."""
    return _read_feed_table(spark, target, "title", json_feed.IMPORTED_SCHEMA,
                            json_feed.IMPORTED_COLUMNS)


def read_ingest_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The documents quarantined so far."""
    return _read_feed_table(spark, target, "bad", json_feed.QUARANTINE_SCHEMA,
                            json_feed.QUARANTINE_COLUMNS)


def titles_per_country_stream(docs: DataFrame) -> DataFrame:
    """Running title count per platform and country token of a document stream."""
    titles = json_feed.titles_from_docs(docs)
    return (titles.select("platform", F.explode(pieces("country")).alias("country"))
            .groupBy("platform", "country").agg(F.count(F.lit(1)).alias("n")))


def daily_arrivals_stream(docs: DataFrame, watermark: str | None = None) -> DataFrame:
    """Documents, title objects and bad documents per platform and UTC arrival day.

    Grouped by one-day event-time windows of ``received_at``; a document
    arriving after others of its day updates that day's row.  Pass a
    ``watermark`` delay only if very late documents may be dropped.
    """
    if watermark:
        docs = docs.withWatermark("received_at", watermark)
    items = json_feed.parse_items("body")
    counted = docs.select("platform", "received_at",
                          json_feed.count_items(items).alias("titles"),
                          F.when(items.isNull(), 1).otherwise(0).alias("bad"))
    return (counted.groupBy("platform", F.window("received_at", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("docs"), F.sum("titles").cast("long").alias("titles"),
                 F.sum("bad").cast("long").alias("bad_docs"))
            .select("platform", utc_day("w.start").alias("arrival_day"), "docs", "titles",
                    "bad_docs"))


def issue_titles_stream(docs: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Each title once per topic its description matches, with the time it first did."""
    items = docs.select("platform", "received_at", F.explode(json_feed.parse_items("body")).alias("item"))
    titles = items.select("platform", "received_at", "item.show_id", "item.description").where("show_id is not null")
    matched = with_topic_ids(titles, topics, keep=["platform", "show_id", "received_at"])
    return (matched.select("platform", "show_id", F.explode("topic_ids").alias("topic_id"), "received_at")
            .groupBy("platform", "show_id", "topic_id").agg(F.min("received_at").alias("first_received_at")))


def start_aggregate(result: DataFrame, target: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the current result of a streaming aggregate under ``target``.

    The state lives in the checkpoint; each micro-batch writes the rows that it changed
    to a new attempt folder of its epoch and records it, so a replayed micro-batch
    simply records the same rows again.
    """
    def write(df: DataFrame, epoch: int) -> None:
        attempt = commits.new_attempt()
        df.write.mode("errorifexists").parquet(f"{target}/epoch={epoch}/attempt={attempt}")
        commits.record(df.sparkSession, f"{target}/_done", (int(epoch), attempt), _DONE)

    writer = (result.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_aggregate(spark: SparkSession, target: str, result: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The latest recorded row of each key of a streaming aggregate; empty (same columns)
    before the first micro-batch."""
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in result.schema.fields])
    try:
        done = spark.read.schema(_DONE).json(f"{target}/_done").select("attempt")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    stored = T.StructType(schema.fields + [T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())])
    values = [c for c in result.columns if c not in keys]
    rows = spark.read.schema(stored).parquet(target).join(done, "attempt", "left_semi")
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("latest"))
            .select(*keys, "latest.*").select(*result.columns))
