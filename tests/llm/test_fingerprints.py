"""Fingerprints of made-up texts: laws, odd rows and edits."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm import fingerprints
from reelscope.llm.fingerprints import fingerprint, likeness


def _prose(rng, n):
    return " ".join("".join(rng.choice("aeioulmnrstéß") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def _prints(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(3)
    return [r[0] for r in frame.withColumn("found", fingerprint(F.col("text"))).orderBy("n").select("found").collect()]


def _likeness(spark, pairs):
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "n int, a string, b string")
    return [r[0] for r in frame.orderBy("n").select(likeness(F.col("a"), F.col("b"))).collect()]


def test_equal_texts_have_equal_fingerprints_wherever_they_lie(spark, monkeypatch):
    rng = random.Random(4)
    texts = [_prose(rng, rng.randrange(1, 600)) for _ in range(60)] + ["x" * 500, "ab\n" * 900, _prose(rng, 40_000)]
    one = _prints(spark, texts)
    assert _prints(spark, ["before ", *texts[::-1]])[:0:-1] == one and len(set(one)) == len(set(texts))
    monkeypatch.setattr(fingerprints, "_PIECE", 1000)
    assert [fingerprints._fingerprints(part)[0] for text in texts
            for _, part in fingerprints.slices_by_bytes(fingerprints.pa.array([text]))] == one


def test_edited_texts_stay_alike_and_others_do_not(spark):
    rng = random.Random(9)
    texts = [_prose(rng, n) for n in (4, 9, 15, 30, 90, 400, 5000) for _ in range(12)]
    edited = [t[:len(t) - len(t) // 3] + _prose(rng, len(t))[:len(t) // 3] for t in texts]
    moved = ["A new first line.\n" + t for t in texts]
    prints, after, shifted = (_prints(spark, x) for x in (texts, edited, moved))
    near = _likeness(spark, zip(prints, after))
    far = _likeness(spark, zip(prints[:-12], [p for p in prints[12:]]))
    assert min(near) > 0.35 > max(far[12:]) and np.mean(near) > 0.55 and np.mean(far) < 0.15
    assert min(_likeness(spark, zip(prints[48:], shifted[48:]))) > 0.7


def test_null_and_empty_texts(spark):
    none, empty, short, long = _prints(spark, [None, "", "ab", "ab " * 5000])
    assert none == empty == "1::"
    assert _likeness(spark, [(none, empty), (short, short), (short, none), (short, long), (None, short)]) == [1, 1, 0, 0, None]


@pytest.mark.parametrize("unit", ["x", "ab\n", "a longer line that recurs\n"])
def test_repetitive_texts_have_short_signatures(spark, unit):
    assert len(_prints(spark, [unit * (2_000_000 // len(unit))])[0]) < 2000
