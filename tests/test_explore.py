"""Sketch bounds, sampling, search and cross-platform matching, checked by brute force."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelscope.functions.unicode import fold_for_search_text, normalize_title_text
from reelscope.plans import explore


def _titles(data_dir):
    return pq.read_table(f"{data_dir}/catalog_titles.parquet").to_pylist()


def _cast_counts(rows):
    counts = {}
    for r in rows:
        if r["cast_members"] is None:
            continue
        for piece in r["cast_members"].split(", "):
            if piece != "":
                counts.setdefault(r["platform"], Counter())[piece] += 1
    return counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    exact = {p: len(c) for p, c in _cast_counts(_titles(d)).items()}
    got = {r.platform: r.est_distinct for r in explore.approx_distinct_cast_members(spark, d).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    counts = {}
    for r in _titles(d):
        if r["country"] is not None:
            for piece in r["country"].split(", "):
                counts.setdefault(r["platform"], Counter())[piece] += 1
    got = explore.approx_titles_per_country_quantiles(spark, d).collect()
    assert len(got) == 3 * len(counts)
    for row in got:
        values = sorted(counts[row.platform].values())
        g = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert positions, row
        assert min(abs(r - row.q * g) for r in positions) <= 0.01 * g + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_cast_members_bounds(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    exact = _cast_counts(_titles(d))
    got = explore.approx_top_cast_members(spark, d).collect()
    for platform, counts in exact.items():
        rows = [r for r in got if r.platform == platform]
        c20 = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
        names = {r.cast_member for r in rows}
        assert len(rows) == min(20, len(counts)) and len(names) == len(rows)
        for name, c in counts.items():
            if c > 1.1 * c20:
                assert name in names
        for r in rows:
            assert counts[r.cast_member] >= 0.9 * c20
            assert abs(r.est_n - counts[r.cast_member]) <= 0.02 * counts[r.cast_member]
        assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))


def test_sample_is_reproducible_and_sized(spark, data_root):
    d = f"{data_root}/sf0.1"
    a = explore.sample_titles_by_platform(spark, d, 0.01, seed=5)
    b = explore.sample_titles_by_platform(spark, d, 0.01, seed=5)
    ra = sorted(r.record_id for r in a.collect())
    assert ra == sorted(r.record_id for r in b.repartition(7).collect())
    assert len(set(ra)) == len(ra)
    sizes = Counter(r.platform for r in a.collect())
    totals = Counter(r["platform"] for r in _titles(d))
    for p, n in totals.items():
        assert abs(sizes[p] - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_fold_for_search_laws():
    decomposed = unicodedata.normalize("NFD", "Café")
    for text in ["Café", "CAFE", decomposed, "le cafè noir"]:
        assert "cafe" in fold_for_search_text(text)
    assert normalize_title_text("  Le  CAFÉ\tnoir ") == "le café noir"
    assert normalize_title_text(unicodedata.normalize("NFD", "Café")) == "café"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_title_search_matches_brute_force(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    needle = fold_for_search_text("cafe")
    expected = sorted(
        r["record_id"] for r in _titles(d)
        if (r["title"] is not None and needle in fold_for_search_text(r["title"]))
        or (r["description"] is not None and needle in fold_for_search_text(r["description"])))
    got = sorted(r.record_id for r in explore.title_search(spark, d).collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cross_platform_matches_brute_force(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    ids = {}
    for r in _titles(d):
        if r["title"] is None or r["release_year"] is None:
            continue
        key = (normalize_title_text(r["title"]), r["release_year"])
        if key[0] == "":
            continue
        ids.setdefault(key, {}).setdefault(r["platform"], set()).add(r["show_id"])
    expected = sorted((k[0], k[1], len(v["aurora"]), len(v["borealis"]))
                      for k, v in ids.items() if "aurora" in v and "borealis" in v)
    got = sorted(tuple(r) for r in explore.cross_platform_title_matches(spark, d).collect())
    assert got == expected


def test_search_folds_case_accents_and_compatibility_forms(spark):
    from tests.helpers import TITLE_SCHEMA, title_rows
    # Made-up titles: plain, upper-case, accented, decomposed, full-width, a near miss.
    titles = ["the cafe", "CAFE NOIR", "Café", unicodedata.normalize("NFD", "Café"),
              "\\uff23\\uff21\\uff26\\uff25".encode().decode("unicode_escape"), "caf e"]
    df = spark.createDataFrame(title_rows([{"title": t} for t in titles]), TITLE_SCHEMA)
    got = sorted(r.record_id for r in explore.search_titles(df, "cafe").collect())
    assert got == [1, 2, 3, 4, 5]


def test_title_normalisation_on_both_paths(spark):
    from tests.helpers import TITLE_SCHEMA, title_rows
    # Made-up titles: ASCII ones normalise to "le cafe" (tabs, information
    # separators and padding included), the others to "le café" (upper case,
    # decomposed accent, an em space).
    ascii_titles = ["  Le\tCAFE ", "le cafe", "LE\x1c\x1dCAFE"]
    accented = ["Le  CAFÉ", unicodedata.normalize("NFD", "le café"), "le\u2003café"]
    specs = [{"platform": "aurora", "title": t, "release_year": 2001} for t in ascii_titles]
    specs += [{"platform": "borealis", "title": t, "release_year": 2001}
              for t in ["le cafe"] + accented]
    specs += [{"platform": "aurora", "title": "LE CAFÉ", "release_year": 2001}]
    df = spark.createDataFrame(title_rows(specs), TITLE_SCHEMA)
    got = sorted(tuple(r) for r in explore.cross_platform_matches(df).collect())
    assert got == [("le cafe", 2001, 3, 1), ("le café", 2001, 1, 3)]
    assert {normalize_title_text(t) for t in ascii_titles} == {"le cafe"}
    assert {normalize_title_text(t) for t in accented} == {"le café"}
