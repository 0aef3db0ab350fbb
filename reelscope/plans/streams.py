"""Streaming jobs run over the stored feed table until it is fully consumed.

Each job streams the ``catalog_json_docs`` table of ``data_dir``, runs an
available-now trigger to the end of the input, and returns
its sink as read back from storage.  A later run with the same ``target``
resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators.topics import load_topics
from reelscope.plans.loading import IMPORT_JSON_CATALOGUE_SQL
from reelscope.session import fresh_dir
from reelscope.sources import catalog
from reelscope.streaming import feed

FEED_TABLE = "catalog_json_docs"


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed table of ``data_dir``.

    A table stored as a folder of Parquet files is streamed as that folder;
    a table stored as a single local Parquet file is streamed from its parent
    folder with a file-name filter (a file stream source needs a folder).
    """
    path = catalog.table_path(data_dir, FEED_TABLE)
    local = path.startswith("file:") or "://" not in path
    if local and os.path.isfile(path.removeprefix("file:")):
        return feed.read_feed(spark, data_dir, os.path.basename(path))
    return feed.read_feed(spark, path)


def streaming_json_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_ingest")
    docs = feed_stream(spark, data_dir)
    feed.start_ingest(docs, target, f"{target}/_checkpoint").awaitTermination()
    return feed.read_ingested(spark, target)


def _run_to_end(spark: SparkSession, result: DataFrame, target: str, keys: list[str]) -> DataFrame:
    feed.start_aggregate(result, f"{target}/result", f"{target}/_checkpoint").awaitTermination()
    return feed.read_aggregate(spark, f"{target}/result", result, keys)


def streaming_titles_per_country(spark: SparkSession, data_dir: str,
                                 target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_country_counts")
    result = feed.titles_per_country_stream(feed_stream(spark, data_dir))
    return _run_to_end(spark, result, target, ["platform", "country"])


STREAMING_TITLES_PER_COUNTRY_SQL = f"""
WITH imported AS ({IMPORT_JSON_CATALOGUE_SQL})
SELECT platform, country, count(*) AS n
FROM (SELECT platform, unnest(string_split(country, ', ')) AS country FROM imported)
GROUP BY platform, country
"""


def streaming_daily_arrivals(spark: SparkSession, data_dir: str,
                             target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream_daily_arrivals")
    result = feed.daily_arrivals_stream(feed_stream(spark, data_dir))
    return _run_to_end(spark, result, target, ["platform", "arrival_day"])


STREAMING_DAILY_ARRIVALS_SQL = """
SELECT platform, CAST(received_at AS DATE) AS arrival_day, count(*) AS docs,
       CAST(sum(CASE WHEN NOT json_valid(body) THEN 0
                     WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 1 END) AS BIGINT) AS titles,
       CAST(sum(CASE WHEN json_valid(body) THEN 0 ELSE 1 END) AS BIGINT) AS bad_docs
FROM catalog_json_docs GROUP BY ALL
"""


def streaming_issue_titles(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Titles on social issues in the feed, each reported once per topic, when it first appears."""
    target = target or fresh_dir(spark, "stream_issue_titles")
    terms = catalog.topic_terms(spark, data_dir)
    result = feed.issue_titles_stream(feed_stream(spark, data_dir), load_topics(terms))
    found = _run_to_end(spark, result, target, ["platform", "show_id", "topic_id"])
    return (found.join(terms.select("topic_id", "topic"), "topic_id")
            .select("platform", "show_id", "topic_id", "topic", "first_received_at"))


STREAMING_ISSUE_TITLES_SQL = f"""
WITH imported AS ({IMPORT_JSON_CATALOGUE_SQL})
SELECT i.platform, show_id, topic_id, topic, min(received_at) AS first_received_at
FROM imported i JOIN catalog_json_docs d USING (doc_id)
JOIN topic_terms k ON contains(description, term_a) AND (term_b IS NULL OR contains(description, term_b))
WHERE show_id IS NOT NULL GROUP BY ALL
"""
