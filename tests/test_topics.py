"""Topic matching against plain substring search."""

from __future__ import annotations

import pytest

from reelscope.operators import topics as tp
from reelscope.sources import catalog


@pytest.mark.parametrize("copies", [1, 40])
def test_any_number_of_topics_matches_plain_search(spark, data_root, copies):
    d = f"{data_root}/odd"
    titles = catalog.titles(spark, d).select("record_id", "description")
    given = tp.load_topics(catalog.topic_terms(spark, d))
    topics = [(i * 100 + t, label, a, b) for i in range(copies) for t, label, a, b in given] + [(9999, "all", "", None)]
    want = {(r.record_id, r.description): [t for t, _, a, b in topics if a in r.description and (b or "") in r.description]
            if r.description is not None else [] for r in titles.collect()}
    rows = tp.with_topic_ids(titles, topics, keep=["record_id", "description"]).collect()
    assert {(r.record_id, r.description): list(r.topic_ids) for r in rows} == want


def test_overlapping_and_two_term_topics(spark):
    # Made-up topics whose phrases overlap each other.
    topics = [(1, "ab", "ab", None), (2, "bc", "bc", None), (3, "ab+cd", "ab", "cd"),
              (4, "abc", "abc", None)]
    df = spark.createDataFrame([(1, "xabcx"), (2, "cd ab"), (3, None), (4, "ABC")],
                               "record_id long, description string")
    got = {r.record_id: list(r.topic_ids) for r in tp.with_topic_ids(df, topics, ["record_id"]).collect()}
    assert got == {1: [1, 2, 4], 2: [1, 3], 3: [], 4: []}


def test_pairs_in_row(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([([1, 2, 3],), ([5],), ([],)], "ids array<int>")
    got = [[(p.topic_a, p.topic_b) for p in r[0]] for r in df.select(tp.pairs_in_row(F.col("ids"))).collect()]
    assert got == [[(1, 2), (1, 3), (2, 3)], [], []]
