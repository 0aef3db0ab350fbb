"""Near-duplicate groups and repeated windows against plain Python versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelscope.llm import near_duplicates as near_duplicates_module
from reelscope.llm.near_duplicates import near_duplicates
from reelscope.llm.repeated_windows import remove_repeated_windows
from pyspark.sql import functions as F
from tests.llm import brute


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: edited copies, a shared passage, a periodic text and odd rows."""
    rng = random.Random(5)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "Tu", "é", "ß") for b in ("n", "r", "s", "t", "na", "ro", "x.")]
    prose = lambda n: [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(n)]
    passage, base, docs = prose(60), prose(200), []
    for i in range(60):
        words = list(base)
        for _ in range(rng.randrange(14)):
            words[rng.randrange(200)] = "edit" + str(rng.randrange(1000))
        docs.append(" ".join(words))
    docs += [" ".join(prose(80) + passage + prose(30)) for _ in range(20)]
    docs += ["one two three " * 30, "one two\tthree", "One TWO three", "one two", None, "", " \n\t ", "   x",
             " ".join(prose(30_000)), docs[3], docs[3], docs[3].upper(), " ".join(passage[:20]), " ".join(passage[:19])]
    rng.shuffle(docs)
    return list(enumerate(docs))


def test_near_duplicates_match_all_pairs(spark, copies):
    frame = spark.createDataFrame(copies, "doc_id long, text string").repartition(5)
    rows = near_duplicates(frame.withColumn("node", F.lit("clash"))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute.near_duplicate_groups(copies)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(copies)


def test_different_texts_of_one_id_keep_their_own_links(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10_000)}" for _ in range(80)) for _ in range(8)]
    rows = [(1, t) for t in texts] + [(10 + i, t + " end") for i, t in enumerate(texts)]
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in groups} == {(1, 1), *((10 + i, 1) for i in range(8))}


def test_large_families_are_compared_in_blocks(spark, copies, monkeypatch):
    monkeypatch.setattr("reelscope.llm.near_duplicates.BLOCK_SHINGLES", 3000)
    rows = near_duplicates(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute.near_duplicate_groups(copies)


@pytest.mark.parametrize("filter_bits", [6, 27])
def test_repeated_windows_match_a_scan_in_order(spark, copies, filter_bits):
    frame = spark.createDataFrame(copies, "doc_id long, text string").repartition(5)
    rows = remove_repeated_windows(frame.withColumn("place", F.lit(1)), filter_bits=filter_bits)
    rows = rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == brute.cut_windows(copies) and len(rows) == len(copies)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    frame = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None), (2, "other " + text)],
                                  "doc_id long, text string")
    cut = sorted((r.doc_id or 99, r.n_removed) for r in remove_repeated_windows(frame).collect())
    assert cut == [(1, 0), (1, 0), (2, 30), (99, 0), (99, 30)]
    groups = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(frame).collect()}
    assert groups == {(1, 1, True), (None, 1, False), (None, None, True), (2, 1, False)}
    assert remove_repeated_windows(frame.limit(0)).count() == near_duplicates(frame.limit(0)).count() == 0


def test_thousands_of_rows_without_an_id_keep_their_own_cuts(spark):
    rng = random.Random(15)
    texts = [" ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(30)) for _ in range(4000)]
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(None, t) for t in texts] + [(1, passage)] + [(None, f"{t} {passage}") for t in texts[:0:-400]]
    cut = remove_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    assert sorted(r.n_removed for r in cut)[:-20] == [0] * (len(rows) - 20)
    assert sum(r.text == "" for r in cut) + sum(r.n_removed == 25 for r in cut) >= 10


def test_near_copies_are_linked_like_all_pairs():
    rng = np.random.default_rng(3)
    for size, n, edits in ((300, 80, 0.2), (40, 80, 0.3), (5, 60, 0.5)):
        base = rng.integers(-2 ** 62, 2 ** 62, size)
        sets = [np.unique(np.where(rng.random(size) < rng.random() * edits, rng.integers(-2 ** 62, 2 ** 62, size), base)) for _ in range(n)]
        want = np.arange(n)
        for i in range(n):
            for j in range(i):
                both = len(np.intersect1d(sets[i], sets[j]))
                if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                    low, high = sorted((want[i], want[j]))
                    want[want == high] = low
        assert (near_duplicates_module._linked(sets) == want).all()
