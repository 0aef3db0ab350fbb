"""Boilerplate lines: which lines have a common template, and what a plain version cuts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from reelscope.llm.template_lines import drop_template_lines

DOCS = "doc_id long, text string"


def _word(rng):
    return "".join(rng.choice("abcdefghijklmnop") for _ in range(8))


def _prose(rng, n):
    return " ".join(_word(rng) for _ in range(n))


def _plain_templates(line):
    """All templates of a line, as tuples of words with a gap for the variable field."""
    words = ["#" if re.search("[0-9]", w) else w.lower() for w in line.split()]
    n = len(words)
    leading = 2 if n >= 8 else n
    field = -(-(n - leading) // 4)
    starts = {leading + (n - leading - field) * i // 6 for i in range(7)}
    return {(n, s, *words[:s], None, *words[s + field:]) for s in starts} if n else set()


def _plain_cut(texts, documents, long_documents):
    """The texts without boilerplate, if no two of them are near copies."""
    holders = {}
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            for t in _plain_templates(line):
                holders.setdefault(t, set()).add(i)
    least = lambda t: long_documents if t[0] >= 5 else documents
    return ["\n".join(x for x in text.split("\n") if not any(len(holders[t]) >= least(t) for t in _plain_templates(x)))
            for text in texts]


def test_cuts_match_a_plain_version(spark):
    rng = random.Random(21)
    patterns = [_prose(rng, rng.randrange(1, 30)).split() for _ in range(25)]

    def line():
        words = list(rng.choice(patterns))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice((_word(rng), str(rng.randrange(99)), "Xy"))
        return rng.choice(("", "  ", "\t")) + " ".join(words)
    texts = ["\n".join([_prose(rng, 60), *(line() for _ in range(rng.randrange(6))), "", _prose(rng, 60)]) for _ in range(80)]
    frame = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3)
    rows = drop_template_lines(frame, documents=8, long_documents=4).collect()
    want = _plain_cut(texts, 8, 4)
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(want)) and want != texts
    assert all(r.n_lines == texts[r.doc_id].count("\n") + 1 and r.n_dropped == r.n_lines - want[r.doc_id].count("\n") - 1 for r in rows)


def test_unique_lines_with_common_ends_stay(spark):
    rng = random.Random(22)
    texts = [f"One two three four five {_prose(rng, 33)} six seven\n{_prose(rng, 20)}" for _ in range(12)]
    rows = drop_template_lines(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))


def test_lines_that_differ_in_names_and_dates_go(spark):
    rng = random.Random(23)
    bodies = [_prose(rng, 40) for _ in range(12)]
    texts = [f"{b}\nWritten by {_word(rng)} {_word(rng)} on {i} May 2020 for all readers" for i, b in enumerate(bodies)]
    rows = drop_template_lines(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(bodies))


def test_very_long_lines_repeated_rows_and_odd_texts(spark):
    rng = random.Random(24)
    long = _prose(rng, 60_000)
    rows = [(1, long), (1, long), (None, None), (None, "\n\n"), (2, "")] + [(i, f"{_prose(rng, 9)}\n{long}") for i in range(3, 5)]
    frame = spark.createDataFrame(rows, DOCS).withColumn("lines", F.lit("clash"))
    left = drop_template_lines(frame).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in left))) == sorted(map(str, rows))
    assert {(r.doc_id, r.n_lines) for r in left if r.text in (None, "", "\n\n")} == {(None, 0), (None, 3), (2, 1)}
    assert drop_template_lines(frame.limit(0)).count() == 0
