"""Level shifts, trait weights, the people directory and title histories on made-up tables, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from reelscope.operators import history
from reelscope.operators.versions import current_titles
from reelscope.plans import people, trends
from reelscope.plans.current import clean_titles, is_issue_title
from reelscope.schema import VERSION_FIELDS
from reelscope.sources import catalog
from tests.helpers import BASE_TIME, TITLE_SCHEMA, title_rows, write_titles


def _cost(n, k, years):
    part = lambda x: x * math.log(x / n) if x else 0.0
    return 2 * math.log(years) - 2 * (part(k) + part(n - k))


def test_periods_are_the_best_of_all_cuts():
    rng = random.Random(1)
    for _ in range(150):
        years = rng.randrange(1, 10)
        titles = [rng.randrange(1, 40) for _ in range(years)]
        subject = [min(n, round(n * rng.choice((0, 0.1, 0.9, 1)))) for n in titles]
        options = []
        for size in range(years):
            for cuts in itertools.combinations(range(1, years), size):
                edges = [0, *cuts, years]
                cost = sum(_cost(sum(titles[a:b]), sum(subject[a:b]), years) for a, b in zip(edges, edges[1:]))
                options.append((round(cost, 6), size, edges))
        edges = min(options)[2]
        assert trends.level_periods(np.array(titles), np.array(subject)) == [(a, b - 1) for a, b in zip(edges, edges[1:])]


def test_level_shifts_cover_all_years(spark, tmp_dir):
    titles = [{"release_year": 2000 + i % 20, "listed_in": "Dramas" if i % 20 >= 12 or i % 97 == 0 else "Comedies",
               "description": "racism" if i % 3 == 0 else None} for i in range(600)]
    titles.append({"release_year": None, "listed_in": "Westerns"})
    rows = trends.genre_level_shifts(spark, write_titles(spark, tmp_dir, titles)).collect()
    of = lambda value: sorted((r.from_year, r.to_year, r.titles) for r in rows if r.value == value)
    assert of("Dramas") == [(2000, 2011, 360), (2012, 2019, 240)] == of("Comedies") and of("issue") == [(2000, 2019, 600)]
    assert {r.value for r in rows} == {"Dramas", "Comedies", "issue"}


def test_trait_weights_match_newton_steps(spark, sf001):
    found = {(r.attribute, r.value): r for r in trends.issue_factor_model(spark, sf001).collect()}
    titles = clean_titles(current_titles(catalog.titles(spark, sf001), *VERSION_FIELDS)).withColumn("issue", is_issue_title()).collect()
    traits = [{("platform", t.platform), ("type", t.type), ("documentary", "yes" if any("Docu" in g for g in t.genres) else None),
               ("decade", t.release_year and str(t.release_year // 10 * 10)), *(("country", c) for c in t.countries)} for t in titles]
    names = sorted({x for row in traits for x in row if x[1]})
    assert set(found) == {*names, ("base", "all")}
    x = np.array([[n in row for n in names] + [True] for row in traits], float)
    y, w = np.array([t.issue for t in titles], float), np.zeros(len(names) + 1)
    penalty = np.append(np.ones(len(names)), 0)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    for i, name in enumerate([*names, ("base", "all")]):
        assert found[name].odds_ratio == pytest.approx(math.exp(w[i]), rel=1e-5)
        assert (found[name].titles, found[name].issue_titles) == (x[:, i].sum(), x[:, i] @ y)


def test_factor_model_without_issue_titles(spark, tmp_dir):
    rows = trends.issue_factor_model(spark, write_titles(spark, tmp_dir, [{"country": "Peru"}, {"type": None}])).collect()
    assert {(r.attribute, r.value, r.titles, r.odds_ratio) for r in rows} == {
        ("platform", "aurora", 2, None), ("type", "Movie", 1, None), ("decade", "2020", 2, None), ("country", "Peru", 1, None),
        ("base", "all", 2, None)}


def test_people_directory_merges_spellings(spark, tmp_dir):
    folder = write_titles(spark, tmp_dir, [
        {"director": "José  Díaz, Ann Lee", "cast_members": "JOSE DIAZ", "release_year": 2001, "description": "on racism"},
        {"director": "Jose Diaz, jose diaz", "release_year": None},
        {"cast_members": "Jose Diaz, ´", "release_year": 1999, "platform": "borealis"},
        {"director": " , ", "cast_members": None}])
    rows = {r.person: tuple(r)[1:] for r in people.people_directory(spark, folder).collect()}
    assert rows["jose diaz"] == ("Jose Diaz", 4, 2, 2, 1, 1, 2, 1999, 2001)
    assert rows["ann lee"] == ("Ann Lee", 1, 1, 0, 0, 1, 1, 2001, 2001)


@pytest.mark.parametrize("parts", [1, 4])
def test_history_does_not_depend_on_the_order_of_loads(spark, tmp_dir, parts):
    rng = random.Random(parts)
    specs = [{"show_id": f"s{rng.randrange(12)}", "title": rng.choice("AB"), "country": rng.choice(["Peru", None]),
              "loaded_at": BASE_TIME + dt.timedelta(days=rng.randrange(9))} for _ in range(150)]
    rows = title_rows(specs)
    rng.shuffle(rows)
    for i in range(parts):
        history.update_history(spark.createDataFrame(rows[i::parts], TITLE_SCHEMA), f"{tmp_dir}/history")
    want = []
    latest = {}
    for spec, record in zip(specs, range(1, 151)):
        latest[spec["show_id"], spec["loaded_at"]] = (record, spec["title"], spec["country"])
    for show in sorted({s["show_id"] for s in specs}):
        versions = []
        for (_, at), (_, title, country) in sorted((k, v) for k, v in latest.items() if k[0] == show):
            if not versions or versions[-1][1:3] != (title, country):
                before = versions[-1][1:3] if versions else (title, country)
                versions.append((at, title, country, [f for f, a, b in zip(("title", "country"), before, (title, country)) if a != b]))
        ends = [v[0] for v in versions[1:]] + [None]
        want += [(show, i + 1, v[0], end, v[3], v[1], v[2]) for i, (v, end) in enumerate(zip(versions, ends))]
    found = history.read_history(spark, f"{tmp_dir}/history").orderBy("show_id", "version").collect()
    assert [(r.show_id, r.version, r.valid_from, r.valid_to, r.changed_fields, r.title, r.country) for r in found] == want
