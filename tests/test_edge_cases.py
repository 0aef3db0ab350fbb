"""Edge cases of the catalogue semantics, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelscope.functions.text import digits_to_int, dmy_date, split_literal, year_token
from reelscope.operators import distribution as dist
from reelscope.plans import basics, genres, issues, loading, quality
from reelscope.session import named_dir
from reelscope.sources import tables
from tests.helpers import write_table, write_titles


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_split_keeps_empty_pieces_and_repeats(spark):
    df = _one_col(spark, [None, "", "A,", ", A", "A, A", "A,B"])
    got = [r[0] for r in df.select(split_literal("v")).collect()]
    assert got == [None, [""], ["A,"], ["", "A"], ["A", "A"], ["A,B"]]


def test_unnest_and_titles_per_country(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [{"country": c} for c in [None, "", "A,", ", A", "A, A"]])
    pieces = sorted((r.record_id, r.pos, r.country) for r in basics.unnest_list(spark, d).collect())
    assert pieces == [(2, 0, ""), (3, 0, "A,"), (4, 0, ""), (4, 1, "A"), (5, 0, "A"), (5, 1, "A")]
    counts = {r.country: r.n for r in issues.titles_per_country_job(spark, d).collect()}
    assert counts == {"": 2, "A,": 1, "A": 3}


def test_year_token_and_digit_years(spark):
    df = _one_col(spark, ["25/09/2021", "September 25, 2021", "1/2/", None])
    assert [r[0] for r in df.select(year_token("v")).collect()] == [
        "2021", "September 25, 2021", "", None]
    years = _one_col(spark, [" 2020 ", "", "2020.0", "PG", "2019"])
    assert [r[0] for r in years.select(digits_to_int("v")).collect()] == [2020, None, None, None, 2019]


def test_day_first_dates_agree_with_calendar(spark):
    texts = ["29/2/2020", "29/2/2021", "31/4/2020", "1/12/2019", "01/02/2020", "5/13/2020",
             "1/2/20201", "1/2/2020\n", "12/2020"]
    got = [r[0] for r in _one_col(spark, texts).select(dmy_date("v")).collect()]
    expected = []
    for t in texts:
        parts = t.split("/")
        try:
            ok = (len(parts) == 3 and all(p.isdigit() for p in parts) and 1 <= len(parts[0]) <= 2
                  and 1 <= len(parts[1]) <= 2 and len(parts[2]) == 4)
            expected.append(dt.date(int(parts[2]), int(parts[1]), int(parts[0])) if ok else None)
        except ValueError:
            expected.append(None)
    assert got == expected


def test_negated_search_keeps_missing_genres(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [{"listed_in": v} for v in
                                      [None, "Docuseries", "Docuseries, Reality TV", "Reality-TV"]])
    kept = sorted(r.record_id for r in basics.filter_not_regex(spark, d).collect())
    assert kept == [1, 2, 4]


def test_genre_stem_is_case_sensitive(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [{"listed_in": v} for v in
                                      ["Documentary", "Docuseries", "documentary", None]])
    assert sorted(r.record_id for r in basics.filter_genre_stem(spark, d).collect()) == [1, 2]


def test_keyword_matching_rules(spark, tmp_dir):
    # Made-up descriptions with near misses of the preset phrases.
    texts = ["a gynecology ward", "on Global Warming", "racism breeds racism",
             "the rights of women", "women rights now"]
    d = write_titles(spark, tmp_dir, [{"description": t} for t in texts])
    got = {r.topic: r.n for r in issues.keyword_coverage_job(spark, d).collect()}
    assert got["ecology"] == 1
    assert got["global warming"] == 0
    assert got["racism"] == 1
    assert got["women rights"] == 1
    assert got["women and rights"] == 2
    assert len(got) == 9


def test_whole_and_split_director_credits(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [{"director": v} for v in ["A", "A, B", None]])
    assert [tuple(r) for r in basics.count_distinct_values(spark, d).collect()] == [("aurora", 3)]
    assert {r.director: r.n for r in issues.titles_per_director_job(spark, d).collect()} == {
        "A": 2, "B": 1}


def _docu_rows(counts):
    specs = []
    for director, n in counts:
        specs += [{"director": director, "listed_in": "Documentaries"}] * n
    return specs


def test_offset_skips_the_first_group_whatever_it_is(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, _docu_rows([(None, 5), ("B", 3), ("A", 3)]))
    assert [r.director for r in basics.top_k_offset(spark, d).orderBy("rank").collect()] == ["A", "B"]
    assert [r.director for r in genres.top_genre_directors(spark, d).orderBy("rank").collect()] == [
        "A", "B"]


def test_offset_without_blank_leader(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, _docu_rows([("A", 5), ("B", 3)]))
    assert [r.director for r in basics.top_k_offset(spark, d).collect()] == ["B"]
    assert [r.director for r in genres.top_genre_directors(spark, d).orderBy("rank").collect()] == [
        "A", "B"]


def test_overlapping_categories_make_other_negative(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [{"listed_in": "Documentaries, Independent Movies"}])
    got = {r.label: (r.n, r.pct) for r in issues.genre_mix_aurora(spark, d).collect()}
    assert got == {"Documentaries": (1, 100.0), "Docuseries": (0, 0.0),
                   "Independent Movies": (1, 100.0), "Other": (-1, -100.0)}


def test_special_interest_is_labelled_as_itself(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [{"platform": "borealis", "listed_in": "Special Interest"}])
    got = {r.label: r.n for r in issues.genre_mix_borealis(spark, d).collect()}
    assert got == {"Documentary": 0, "Culture": 0, "Special Interest": 1, "Other": 0}


def test_type_mix_share_is_null_without_films_or_series(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [{"type": t} for t in ["movie", "Special", None, "TV Show "]])
    got = {r.type: (r.n, r.pct) for r in issues.type_mix_job(spark, d).collect()}
    assert got == {"Movie": (0, None), "TV Show": (0, None)}


@pytest.mark.parametrize("sizes,bins", [([1, 10], {0: 1, 19: 1}), ([3, 3], {10: 2})])
def test_histogram_bins(spark, sizes, bins):
    freq = spark.createDataFrame([("p", f"k{i}", n) for i, n in enumerate(sizes)],
                                 "platform string, key string, n long")
    rows = dist.histogram(freq, 20).collect()
    assert len(rows) == 20
    assert {r.bin: r.n_groups for r in rows if r.n_groups} == bins


def test_median_and_single_sample_deviation(spark, tmp_dir):
    freq = spark.createDataFrame([("p", str(n), n) for n in [1, 2, 3, 10]],
                                 "platform string, key string, n long")
    assert dist.frequency_median(freq).first().median_n == 2.5
    d = write_table(spark, tmp_dir, "timing_samples",
                    [(1, "q", "aurora", 0, dt.datetime(2026, 1, 1), 0.5),
                     (1, "q", "aurora", 0, dt.datetime(2026, 1, 1), 0.5),
                     (2, "r", "aurora", 0, dt.datetime(2026, 1, 1), None)],
                    "sample_id long, run_label string, platform string, iteration int, "
                    "started_at timestamp, seconds double")
    got = {r.run_label: tuple(r)[2:] for r in basics.measure_summary(spark, d).collect()}
    assert got == {"q": (1, 0.5, None), "r": (0, None, None)}


def test_empty_input_counts_zero_and_median_null(spark):
    empty = spark.createDataFrame([], "platform string, key string, n long")
    assert empty.agg(F.count_if(F.col("n") > 0)).first()[0] == 0
    assert empty.agg(F.median("n")).first()[0] is None


def test_delimited_lines(spark, tmp_dir):
    # Made-up export lines: a header, a quoted description holding ';', a
    # short line, a blank line, a carriage return and padded years.
    good = "s1;Movie;T;D;C;X;1/2/2020; 2019 ;PG;90 min;Dramas;plain"
    lines = [
        "show_id;type;title;director;cast;country;date_added;release_year;rating;duration;listed_in;description",
        good,
        "s2;Movie;T;;;;;2019.0;PG;90 min;Dramas;\"a;b\"",
        "s3;Movie;T;D",
        "",
        good.replace("s1", "s4") + "\r",
        good.replace("s1", "s5") + ";",
    ]
    rows = [(i + 1, "aurora", "f.csv", i + 1, line) for i, line in enumerate(lines)]
    d = write_table(spark, tmp_dir, "catalog_lines", rows,
                    "line_id long, platform string, file_name string, line_no long, line string")
    scanned = {r.line_id: r for r in basics.delimited_scan(spark, d).collect()}
    assert sorted(scanned) == [1, 2, 3, 4, 6, 7]
    assert scanned[4].show_id == "s3" and scanned[4].title == "T" and scanned[4].country is None
    assert scanned[6].description == "plain"
    imported = {r.line_id: r for r in loading.import_delimited_catalogue(spark, d).collect()}
    assert sorted(imported) == [2, 3, 6, 7]
    assert imported[2].release_year == 2019 and imported[3].release_year is None
    assert imported[3].description == '"a' and imported[3].director is None
    years = {r.line_id: (r.year_text, r.release_year) for r in basics.cast_year(spark, d).collect()}
    assert years[2] == (" 2019 ", 2019) and years[4] == (None, None) and years[1][1] is None


def test_json_bodies(spark, tmp_dir):
    # Made-up feed bodies: an array, an object, an empty array, a truncated
    # body, keys absent, null, empty and padded, and an unknown key.
    bodies = [
        '[{"show_id": "a", "release_year": 2019}, {"show_id": "b", "release_year": 2019.0}]',
        '{"show_id": "c", "cast": "X, Y", "country": "", "release_year": " 2018", "notes": "n"}',
        "[]",
        '{"show_id": "d", "ty',
        '{"show_id": "e", "country": null, "release_year": "abc"}',
    ]
    rows = [(i + 1, "aurora", "f.json", dt.datetime(2026, 1, 1, 0, i), b) for i, b in enumerate(bodies)]
    d = write_table(spark, tmp_dir, "catalog_json_docs", rows,
                    "doc_id long, platform string, file_name string, received_at timestamp, body string")
    got = {(r.doc_id, r.item_no): r for r in loading.import_json_catalogue(spark, d).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (2, 0), (5, 0)]
    assert got[(1, 0)].release_year == 2019 and got[(1, 1)].release_year is None
    assert got[(2, 0)].cast_members == "X, Y" and got[(2, 0)].country == ""
    assert got[(2, 0)].release_year == 2018
    assert got[(5, 0)].country is None and got[(5, 0)].release_year is None


def test_import_refuses_to_load_twice_unless_appending(spark, tmp_dir, data_root):
    d = f"{data_root}/sf0.001"
    target = f"{tmp_dir}/catalogue"
    first = loading.import_delimited_catalogue(spark, d, target=target).count()
    with pytest.raises(AnalysisException):
        loading.import_delimited_catalogue(spark, d, target=target)
    assert loading.import_delimited_catalogue(spark, d, target=target, append=True).count() == 2 * first


def test_materialised_result_is_replaced(spark, data_root):
    d = f"{data_root}/sf0.001"
    once = sorted(map(repr, loading.director_credit_materialize(spark, d, "edge_case").collect()))
    twice = sorted(map(repr, loading.director_credit_materialize(spark, d, "edge_case").collect()))
    assert once == twice == sorted(map(repr, spark.table("edge_case").collect())) and len(once) > 0
    stored = tables.read_materialized(spark, named_dir(spark, "results", "edge_case"), spark.table("edge_case").schema)
    assert sorted(map(repr, stored.collect())) == once


def test_invalid_value_checks_let_nulls_pass(spark, tmp_dir):
    d = write_titles(spark, tmp_dir, [
        {"type": None, "date_added": None, "rating": None, "country": None, "release_year": None},
        {"type": "movie", "date_added": "3/4/2019", "release_year": 2020, "rating": "95 min",
         "country": "A,B"},
        {"date_added": "May 3, 2019", "country": ", A"},
        {"country": "A,"},
    ])
    got = {r.check_name: r.n for r in quality.invalid_value_report(spark, d).collect()}
    assert got == {"type_unknown": 1, "date_not_dmy": 1, "year_after_added": 1,
                   "rating_is_duration": 1, "country_stray_comma": 3}


def test_issue_report_agrees_with_its_parts(spark, data_root):
    d = f"{data_root}/sf0.01"
    report = issues.platform_issue_report(spark, d)
    rows = {(r.platform, r.section, r.label): (r.n, r.value) for r in report.collect()}
    for r in issues.type_mix_job(spark, d).collect():
        n, v = rows[(r.platform, "type_mix", r.type)]
        assert n == r.n and abs(v - r.pct) < 1e-9
    for r in issues.keyword_coverage_job(spark, d).collect():
        assert rows[(r.platform, "keywords", r.topic)][0] == r.n
    for r in issues.genre_mix_aurora(spark, d).collect():
        n, v = rows[("aurora", "genre_mix", r.label)]
        assert n == r.n and abs(v - r.pct) < 1e-9
    for r in issues.genre_mix_borealis(spark, d).collect():
        assert rows[("borealis", "genre_mix", r.label)][0] == r.n
    for r in issues.top_countries(spark, d).collect():
        assert rows[(r.platform, "top_countries", r.country)] == (r.n, float(r.rank))
    for r in issues.director_histogram(spark, d).collect():
        assert rows[(r.platform, "director_histogram", str(r.bin))][0] == r.n_groups
    for r in issues.country_histogram(spark, d).collect():
        assert rows[(r.platform, "country_histogram", str(r.bin))] == (r.n_groups, r.bin_start)
    for r in issues.top_directors(spark, d).collect():
        assert rows[(r.platform, "top_directors", r.director)] == (r.n, float(r.rank))
    for job, section in ((issues.country_stats, "country_stats"),
                         (issues.director_stats, "director_stats")):
        for r in job(spark, d).collect():
            assert rows[(r.platform, section, "singletons")][1] == r.singletons
            assert rows[(r.platform, section, "median_n")][1] == r.median_n
            assert abs(rows[(r.platform, section, "mean_n")][1] - r.mean_n) < 1e-9
    for r in issues.missing_country_job(spark, d).collect():
        assert rows[(r.platform, "missing_country", "country")][0] == r.n
    for r in issues.cast_appearances_job(spark, d).collect():
        assert rows[(r.platform, "cast_search", "Orin Maleck")][0] == r.n
    assert not [k for k in rows if k[1] == "genre_mix" and k[0] not in ("aurora", "borealis")]


def _snapshot_brute_force(specs):
    from collections import Counter
    rows = sorted(specs, key=lambda r: (r["platform"], r["show_id"], r["loaded_at"], r["record_id"]))
    out = Counter()
    prev = None
    for r in rows:
        key = (r["platform"], r["show_id"])
        if prev is None or prev[0] != key:
            status = "new"
        else:
            status = "same" if prev[1] == r["description"] else "changed"
        out[(r["platform"], r["loaded_at"].date(), status)] += 1
        prev = (key, r["description"])
    return out


@pytest.mark.parametrize("partitions", [1, 3, 7, 40])
def test_snapshot_changes_split_a_hot_key(spark, tmp_dir, partitions):
    from reelscope.operators import versions as ver
    base = dt.datetime(2026, 3, 1)
    specs = []
    # A hot key stored 300 times with a few edits, plus small keys around it.
    for i in range(300):
        specs.append({"show_id": "s500", "description": f"v{i // 40}",
                      "loaded_at": base + dt.timedelta(hours=i)})
    for k in range(30):
        for j in range(k % 4 + 1):
            specs.append({"show_id": f"s{k:03d}", "description": None if j == 1 else f"d{j % 2}",
                          "loaded_at": base + dt.timedelta(days=j)})
    for i, s in enumerate(specs, start=1):
        s["record_id"] = i
        s["title"] = "Same title"
        s["platform"] = "aurora" if i % 5 else "borealis"
        if s["show_id"] == "s500":
            s["platform"] = "aurora"
    d = write_titles(spark, tmp_dir, specs)
    got = {(r.platform, r.load_day, r.status): r.n for r in
           ver.snapshot_changes(spark.read.parquet(f"{d}/catalog_titles.parquet"), partitions).collect()}
    assert got == dict(_snapshot_brute_force(specs))


def test_json_files_array_or_single_object(spark, tmp_dir):
    import json
    import os

    from reelscope.sources.json_files import read_json_files
    # Made-up catalogue files: a pretty-printed array of five titles and a
    # file holding one title object.
    os.makedirs(f"{tmp_dir}/many")
    with open(f"{tmp_dir}/many/titles.json", "w") as fh:
        json.dump([{"show_id": f"s{i}", "cast": "X", "release_year": 2000 + i} for i in range(5)],
                  fh, indent=2)
    os.makedirs(f"{tmp_dir}/one")
    with open(f"{tmp_dir}/one/title.json", "w") as fh:
        json.dump({"show_id": "solo", "country": "", "release_year": " 1999"}, fh, indent=2)
    many = read_json_files(spark, f"{tmp_dir}/many", platform="aurora").collect()
    assert sorted(r.show_id for r in many) == [f"s{i}" for i in range(5)]
    assert {r.cast_members for r in many} == {"X"} and {r.platform for r in many} == {"aurora"}
    one = read_json_files(spark, f"{tmp_dir}/one").collect()
    assert len(one) == 1 and one[0].country == "" and one[0].release_year == 1999


def test_platform_scan_of_a_stored_table(spark, data_root):
    from reelscope.sources import delimited
    d = f"{data_root}/sf0.001"
    stored = loading.import_delimited_catalogue(spark, d)
    path = stored.inputFiles()[0].split("/platform=")[0]
    one = tables.scan_titles(spark, path, delimited.IMPORTED_SCHEMA, "aurora")
    assert one.count() == stored.where("platform = 'aurora'").count()
    assert "PartitionFilters: [isnotnull(platform" in one._jdf.queryExecution().executedPlan().toString()


def test_genre_trend_report_agrees_with_its_parts(spark, data_root):
    from reelscope.sources import catalog, delimited
    d = f"{data_root}/sf0.01"
    rows = delimited.scan_lines(catalog.lines(spark, d)).withColumn(
        "release_year", digits_to_int("release_year"))
    report = {(r.platform, r.section, r.genre, r.key): r.n
              for r in genres.genre_trend_report(spark, d).collect()}
    expected = {}
    for r in genres.genre_title_count(rows).collect():
        expected[(r.platform, "genre_titles", r.genre, r.stem)] = r.n
    for r in genres.genre_by_year_added(rows).collect():
        expected[(r.platform, "by_year_added", r.genre, r.year_added)] = r.n
    for r in genres.genre_by_release_year(rows).collect():
        key = None if r.release_year is None else str(r.release_year)
        expected[(r.platform, "by_release_year", r.genre, key)] = r.n
    for r in basics.prolific_credit_counts(rows).collect():
        expected[(r.platform, "prolific_directors", "Documentaries", r.director)] = r.n
    for r in rows.groupBy("platform").count().collect():
        expected[(r.platform, "lines", None, None)] = r["count"]
    for r in rows.select("platform", "director").distinct().groupBy("platform").count().collect():
        expected[(r.platform, "distinct_credits", None, None)] = r["count"]
    prolific = basics.prolific_credit_counts(rows)
    for r in prolific.groupBy("platform").count().collect():
        expected[(r.platform, "prolific_credit_count", "Documentaries", None)] = r["count"]
    assert report == expected


def test_single_quoted_json_is_not_valid(spark):
    from reelscope.sources.json_feed import parse_items
    # Made-up bodies: one with single quotes, one proper.
    df = spark.createDataFrame([("{'show_id': 'x'}",), ('{"show_id": "x"}',)], "body string")
    got = [r[0] for r in df.select(parse_items("body")).collect()]
    assert got[0] is None and got[1][0].show_id == "x"


def test_only_whole_json_values_are_valid(spark):
    from reelscope.sources.json_feed import parse_items
    # Made-up bodies: text after the value, a second value, a non-number, a cut body, and valid ones.
    bad = ['{"show_id":"x"} junk', '[{"show_id":"x"}] ]', '{"release_year": NaN}', '{"show_id":"x"}{"show_id":"y"}',
           '{"show_id":"x"', "", " ", '{"show_id":"x"},{"show_id":"y"}']
    empty = ["[]", "null", "5", "[1]", ' "x" ']
    df = spark.createDataFrame([(b,) for b in bad + empty + ['[{"show_id":"x"}, {"show_id":"y"}]\n']], "body string")
    got = [r[0] if r[0] is None else [x.show_id for x in r[0] if x] for r in df.select(parse_items("body")).collect()]
    assert got == [None] * len(bad) + [[]] * len(empty) + [["x", "y"]]


def test_result_names_cannot_leave_the_results_folder(spark, data_root):
    for bad in ["../elsewhere", "a/b", "", ".hidden"]:
        with pytest.raises(ValueError):
            loading.director_credit_materialize(spark, f"{data_root}/sf0.001", bad)
