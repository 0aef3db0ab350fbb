"""Matching descriptions against a topic dictionary.

A topic has a required phrase ``term_a`` and an optional second phrase
``term_b``; a description matches when it contains both (case-sensitive
substrings, any order or distance).  :func:`with_topic_ids` adds to every
row the sorted list of topic ids it matches, which the coverage, country,
year and co-occurrence jobs then explode and count.

The dictionary becomes one constant array of topics that each row filters, so any
number of topics takes the same path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Topic = tuple[int, str, str, str | None]


def load_topics(topics: DataFrame) -> list[Topic]:
    """The topic dictionary as (topic_id, topic, term_a, term_b), sorted by id."""
    rows = topics.select("topic_id", "topic", "term_a", "term_b").collect()
    return sorted((int(r[0]), r[1], r[2], r[3]) for r in rows)


def with_topic_ids(titles: DataFrame, topics: Sequence[Topic], keep: Sequence[str],
                   column: str = "description", name: str = "topic_ids") -> DataFrame:
    """``keep`` columns plus the sorted list of topic ids each row's text matches."""
    text, none = F.col(column), F.array().cast("array<int>")
    if not topics:
        return titles.select(*keep, none.alias(name))
    entries = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(a).alias("a"), F.lit("" if b is None else b).alias("b"))
                        for i, _, a, b in topics])
    found = F.filter(entries, lambda t: text.contains(t["a"]) & text.contains(t["b"]))
    return titles.select(*keep, F.when(text.isNull(), none).otherwise(F.transform(found, lambda t: t["id"])).alias(name))


def topic_grid(groups: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Every group (e.g. platform) paired with every topic, generated row-locally."""
    entries = F.array(*[F.struct(F.lit(tid).alias("topic_id"), F.lit(label).alias("topic"))
                        for tid, label, _, _ in topics])
    return groups.select("*", F.explode(entries).alias("_t")).select("*", "_t.*").drop("_t")


def coverage(titles: DataFrame, topics: Sequence[Topic], **kw) -> DataFrame:
    """Matching rows per (platform, topic), every platform and topic kept (zero counts)."""
    ids = with_topic_ids(titles, topics, keep=["platform"], **kw)
    counts = (ids.select("platform", F.explode("topic_ids").alias("topic_id"))
              .groupBy("platform", "topic_id").agg(F.count(F.lit(1)).alias("n")))
    grid = topic_grid(titles.select("platform").distinct(), topics)
    return (grid.join(counts, ["platform", "topic_id"], "left")
            .select("platform", "topic_id", "topic",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def pairs_in_row(ids: Column) -> Column:
    """All pairs (a, b) with a < b of a row's sorted id list, generated inside the row."""
    return F.flatten(F.transform(
        ids, lambda x, i: F.transform(F.slice(ids, i + 2, F.greatest(F.size(ids), F.lit(1))),
                                      lambda y: F.struct(x.alias("topic_a"), y.alias("topic_b")))))
