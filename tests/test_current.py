"""Current-title analyses on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelscope.operators import ranking as rk
from reelscope.plans import current, explore, genres
from tests.helpers import write_table, write_titles


def test_positions_continue_across_partitions(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4900, "aurora").otherwise("borealis").alias("platform"),
                                    (F.col("id") * 7919 % 5003).alias("key"), (F.col("id") % 3).alias("n"))
    expected = {}
    for p in ("aurora", "borealis"):
        keys = sorted((-r.n, r.key) for r in rows.where(F.col("platform") == p).collect())
        expected |= {(p, key): i for i, (_, key) in enumerate(keys, 1)}
    got = rk.positions(rows, rk.by_count_desc("key")).collect()
    assert {(r.platform, r.key): r.pos for r in got} == expected and len(got) == 5000


def test_genre_report_counts_prolific_directors_of_any_genre(spark, tmp_dir):
    line = "s{};Movie;T;{};;;1/2/2020;2019;PG;90 min;{};text"
    credits = [("Ada", "Comedies"), ("Ada", "Comedies"), ("Bo", "Comedies"), ("Ada", "Documentaries")]
    rows = [(i, "aurora", "f.csv", i, line.format(i, *c)) for i, c in enumerate(credits)]
    write_table(spark, tmp_dir, "catalog_lines", rows, "line_id long, platform string, file_name string, line_no long, line string")
    report = genres.genre_trend_report(spark, tmp_dir, prolific_genre="Comedies").collect()
    assert [(r.platform, r.key, r.n) for r in report if r.section == "prolific_directors"] == [("aurora", "Ada", 2)]
    assert {r.genre: r.n for r in report if r.section == "genre_titles" and r.platform == "aurora"} == {
        "Documentaries": 1, "Independent movies": 0}


def test_clean_catalogue_reads_values_or_keeps_them_aside(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [
        {"type": "movie", "director": " B ,A,,B", "date_added": " March 5, 2026", "duration": None, "rating": "95 min",
         "listed_in": "Drama, Arts, Entertainment, and Culture"},
        {"type": "Special", "date_added": "31/4/2020", "duration": "2 Seasons", "title": " \t"},
        {"type": None, "date_added": "", "duration": "long"}])
    target = f"{tmp_dir}/out"
    a, b, c = current.clean_catalogue(spark, d, target).orderBy("show_id").collect()
    assert (a.type, a.directors, a.countries, a.date_added, a.minutes, a.rating, a.genres) == (
        "Movie", ["B", "A"], [], dt.date(2026, 3, 5), 95, None, ["Drama", "Arts, Entertainment, and Culture"])
    assert (b.type, b.date_added, b.seasons, b.minutes, b.title) == (None, None, 2, None, None)
    assert (c.type, c.date_added, c.minutes, c.rating) == (None, None, None, "PG")
    assert sorted(map(tuple, spark.read.parquet(f"{target}/unreadable").collect())) == [
        ("aurora", "s2", "date_added", "31/4/2020"), ("aurora", "s2", "type", "Special"), ("aurora", "s3", "duration", "long")]


def test_missing_countries_take_their_directors_votes(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [
        {"director": "A, B", "country": "Peru"}, {"director": "A", "country": "Chile, Peru"}, {"director": "B", "country": "Chile"},
        {"director": "A, B", "country": None}, {"director": "C", "country": ""}, {"director": None, "country": None}])
    got = {r.show_id: (r.country, r.votes, r.share) for r in current.fill_missing_countries(spark, d).collect()}
    # A: Peru 2, Chile 1; B: Peru 1, Chile 1
    assert got == {"s4": ("Peru", 3, 0.6), "s5": (None, 0, None), "s6": (None, 0, None)}


def test_issue_profile_uses_the_latest_version(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [
        {"show_id": "s1", "description": "racism"}, {"show_id": "s1", "description": "love", "release_year": 1999},
        {"show_id": "s2", "description": "about racism", "country": "Peru, Peru"}])
    got = {(r.attribute, r.value): (r.titles, r.issue_titles, r.lift) for r in current.issue_title_profile(spark, d).collect()}
    assert got == {("all", "all"): (2, 1, 1.0), ("type", "Movie"): (2, 1, 1.0), ("rating", "PG"): (2, 1, 1.0),
                   ("country", "Peru"): (1, 1, 2.0), ("decade", "1990"): (1, 0, 0.0), ("decade", "2020"): (1, 1, 2.0)}


def test_export_lines_split_back_into_the_fields(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [{"title": "a;b\nc", "description": None}])
    target = f"{tmp_dir}/out"
    line = "s1;Movie;a,b c;;;;;2020;PG;90 min;;"
    assert current.export_delimited_catalogue(spark, d, target).collect() == [(1, "aurora", line)]
    assert spark.read.text(f"{target}/platform=aurora").collect() == [(line,)]


def test_pattern_search_finds_whole_words_only(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [{"description": t} for t in ["gynecology", "An ecology.", None, "Ecology"]])
    assert [r.record_id for r in explore.title_pattern_search(spark, d).collect()] == [2]
