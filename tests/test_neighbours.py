"""Most similar texts against a comparison of all pairs, on made-up word lists."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from reelscope.operators.neighbours import most_similar


def _cosines(texts):
    spread = Counter(w for words in texts.values() for w in set(words))
    vectors = {}
    for key, words in texts.items():
        v = {w: n * math.log(len(texts) / spread[w]) for w, n in Counter(words).items()}
        size = math.sqrt(sum(x * x for x in v.values()))
        if size:
            vectors[key] = {w: x / size for w, x in v.items()}
    return {a: {b: sum(x * vectors[b].get(w, 0) for w, x in vectors[a].items()) for b in vectors if b != a}
            for a in vectors}


@pytest.mark.parametrize("block, least", [(4096, 1 - 1e-9), (60, 0.9)])
def test_most_similar_against_all_pairs(spark, block, least):
    rng = random.Random(2)
    texts = {f"t{i}": ["the", *rng.choices([f"w{rng.randrange(8)}_{j}" for j in range(12)], k=9)] for i in range(300)}
    texts |= {f"copy{i}": texts["t0"] for i in range(80)} | {"common": ["the"]}
    frame = spark.createDataFrame([(k, v) for k, v in texts.items()], "id string, words array<string>")
    found = defaultdict(list)
    for row in most_similar(frame, ["id"], block=block).collect():
        found[row.id].append((row["rank"], row.similar_id, row.similarity))
    truth = _cosines(texts)
    assert found.keys() == truth.keys() and "common" not in found
    for key, rows in found.items():
        assert [r for r, _, _ in sorted(rows)] == [1, 2, 3, 4, 5] and len({o for _, o, _ in rows}) == 5
        assert all(abs(truth[key][other] - similarity) < 1e-9 for _, other, similarity in rows)
    best = sum(sum(sorted(others.values())[-5:]) for others in truth.values())
    assert sum(s for rows in found.values() for _, _, s in rows) >= least * best


def test_few_or_no_texts(spark):
    schema = "id string, words array<string>"
    assert most_similar(spark.createDataFrame([], schema), ["id"]).count() == 0
    assert most_similar(spark.createDataFrame([("a", ["x"]), ("b", None)], schema), ["id"]).count() == 0
    rows = most_similar(spark.createDataFrame([("a", ["x"]), ("b", ["x", "y"]), ("c", ["z"])], schema), ["id"]).collect()
    assert len(rows) == 6 and all(r.id != r.similar_id for r in rows)


def test_matches_are_shuffled_once(spark, capsys):
    frame = spark.createDataFrame([(f"t{i}", [f"w{i % 7}", f"v{i % 5}"]) for i in range(50)], "id string, words array<string>")
    most_similar(frame, ["id"], block=10).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
