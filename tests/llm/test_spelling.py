"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm import spelling
from reelscope.llm.spelling import group_spellings, near_words


def _edit_apart(a, b):
    """One inserted, deleted or replaced letter between two different words."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain_groups(texts, letters, occurrences):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in n.items() if len(w) >= letters and c >= occurrences}
    near = {w: [x for x in n if _edit_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def texts():
    """Made-up words of few letters, so that many are near each other, and odd rows."""
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcéÉBzÿ×") for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    rows = [" ".join(rng.choices(stems, weights=[1 / (i + 1) for i in range(300)], k=rng.randrange(1, 200))) for _ in range(40)]
    return rows + [None, "", "1234 -", "a" * 40_000, ("a" * 39_999 + " ") * 3, ("a" * 40_000 + " ") * 2, rows[0], rows[0], "日本abcabc語"]


@pytest.mark.parametrize("cell_words", [6, 8192])
def test_groups_match_all_pairs(spark, texts, cell_words):
    frame = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int").repartition(4)
    assert set(map(tuple, group_spellings(frame, letters=3, cell_words=cell_words).collect())) == _plain_groups(texts, 3, 3)


def test_long_chains_of_forms_end_at_their_root(spark):
    chain = ["a" * i + "b" * (40 - i) for i in range(12)]
    text = " ".join(w for i, w in enumerate(chain) for _ in range(3 * 2 ** i))
    rows = group_spellings(spark.createDataFrame([(text,)], "text string")).collect()
    assert {r.root for r in rows} == {chain[-1]} and {r.word: r.form for r in rows} == dict(zip(chain, [*chain[1:], None]))


def test_no_words(spark):
    frame = spark.createDataFrame([(None,), ("ab cd",)], "text string")
    assert group_spellings(frame).count() == group_spellings(frame.limit(0)).count() == 0
    words = spark.createDataFrame([("single", 3)], "word string, n long")
    assert near_words(words).count() == 0


def test_letter_counts_differ_by_at_most_two_bits():
    rng = np.random.default_rng(1)
    words = rng.integers(97, 123, (500, 9), dtype=np.uint8)
    other = words.copy()
    other[np.arange(500), rng.integers(0, 9, 500)] = rng.integers(97, 256, 500)
    counts = spelling._letter_counts(words)
    assert np.bitwise_count(counts ^ spelling._letter_counts(other)).max() == 2
    assert np.bitwise_count(counts ^ spelling._letter_counts(words[:, :-1])).max() == 1
