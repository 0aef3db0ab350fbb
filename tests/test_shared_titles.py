"""Links between the platforms' titles against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelscope.functions.unicode import fold_for_search_text
from reelscope.operators.versions import current_titles
from reelscope.plans.current import clean_titles
from reelscope.plans.shared_titles import _marks, link_shared_titles, similar_texts
from reelscope.schema import VERSION_FIELDS
from reelscope.sources import catalog
from tests.helpers import write_titles


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(text: str) -> str:
    return " ".join(fold_for_search_text(text).split())


def _all_links(titles: list) -> set:
    sides = [[(t, _plain(t.title), {_plain(d) for d in t.directors}) for t in titles
              if t.platform == p and t.title and _plain(t.title) and t.release_year is not None] for p in ("aurora", "borealis")]
    found = {}
    for t, a, da in sides[0]:
        for u, b, db in sides[1]:
            longer, apart = max(len(a), len(b)), abs(t.release_year - u.release_year)
            if (apart > 1 or abs(len(a) - len(b)) * 100 > 15 * longer or (t.type and u.type and t.type != u.type)
                    or (da and db and not da & db)):
                continue
            edits = _edits(a, b)
            if edits * 100 <= 15 * longer:
                found[t.show_id, u.show_id] = (1 - edits / longer, -apart)
    best = {}
    for side in (0, 1):
        for pair, score in found.items():
            best.setdefault((side, pair[side]), []).append((score, pair))
    only = {k: [p for s, p in v if s == max(v)[0]] for k, v in best.items()}
    return {(*p, found[p][0]) for p in found if only[0, p[0]] == [p] == only[1, p[1]]}


def _links(rows) -> set:
    return {(r.show_id_aurora, r.show_id_borealis, r.similarity) for r in rows}


def test_all_similar_texts_are_found(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é", k=rng.randrange(1, 45))) for _ in range(60)]
    for text in texts[:]:
        for _ in range(3):
            changed = list(text)
            for _ in range(rng.randrange(1, 8)):
                at = rng.randrange(len(changed) + 1)
                changed[at:at + rng.randrange(2)] = rng.choice(["", "a", "b"])
            texts.append("".join(changed) or "a")
    left, right = texts[::2], texts[1::2]
    table = lambda side: spark.createDataFrame([(t, 2000) for t in side], "text string, year int")
    found = {(r.text_a, r.text_b): r.edits for r in similar_texts(table(left), table(right)).collect()}
    pairs = {(a, b): _edits(a, b) for a in set(left) for b in set(right)}
    assert found == {p: n for p, n in pairs.items() if n * 100 <= 15 * max(map(len, p))}


def test_odd_titles_link_only_when_clear(spark, tmp_dir):
    long = "the very long road home " * 12
    specs = [("Café del Mar", 2000, "Ann Li"), ("CAFE  DEL MAR", 2001, "ann li"),  # case, accents and blanks don't count
             ("Twice listed", 2010, None), ("Twice listed", 2010, None),  # nothing tells which of two is meant
             ("Night Harbour", 1990, "Bo"), ("Night Harbor", 1990, "Cy"),  # different directors
             (long, 1980, None), (long[:-9], 1980, None), (None, 1980, None), (" ", 1980, None), ("No year", None, None), ("No year", None, None)]
    rows = [{"title": t, "release_year": y, "director": d, "platform": ("aurora", "borealis")[i % 2]} for i, (t, y, d) in enumerate(specs)]
    rows.append({"title": "Twice listed", "release_year": 2010, "platform": "borealis"})
    found = link_shared_titles(spark, write_titles(spark, tmp_dir, rows)).collect()
    assert {(r.show_id_aurora, r.show_id_borealis) for r in found} == {("s1", "s2"), ("s7", "s8")}


def test_links_equal_a_comparison_of_all_pairs(spark, sf001):
    titles = clean_titles(current_titles(catalog.titles(spark, sf001), *VERSION_FIELDS)).collect()
    found = link_shared_titles(spark, sf001).collect()
    assert _links(found) == _all_links(titles) and len(found) == len(_links(found)) > 0


def test_a_frequent_title_links_by_director(spark, tmp_dir):
    rows = [{"title": "Home", "release_year": 2000, "director": f"{p[0]}{i}, Both {i}" if i < 5 else f"{p[0]}{i}", "platform": p}
            for i in range(40) for p in ("aurora", "borealis")]
    found = link_shared_titles(spark, write_titles(spark, tmp_dir, rows)).collect()
    assert {(r.show_id_aurora, r.show_id_borealis) for r in found} == {(f"s{2 * i + 1}", f"s{2 * i + 2}") for i in range(5)}


def test_marks_allow_four_bits_an_edit(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(200):
        text = "".join(rng.choices("abcdé ", k=rng.randrange(1, 30)))
        at = rng.randrange(len(text))
        rows.append((text, text[:at] + rng.choice(["", "x", "xy"]) + text[at + 1:]))
    frame = spark.createDataFrame(rows, "a string, b string")
    bits = F.bit_count(_marks("a").bitwiseXOR(_marks("b")))
    assert frame.where(bits > 4 * F.levenshtein("a", "b")).count() == 0
