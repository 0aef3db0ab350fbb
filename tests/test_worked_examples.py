"""Jobs on seven made-up titles, with results worked out by hand from what each job promises."""

from __future__ import annotations

import tempfile

import pytest

from reelscope.plans import basics, genres, issues
from tests.helpers import write_table, write_titles

TITLES = [
    {"show_id": "s1", "director": "Ana, Bo", "cast_members": "Cy, Orin Maleck Jr", "country": "France, Spain",
     "release_year": 1999, "listed_in": "Documentaries", "date_added": "1/2/2020"},
    {"show_id": "s2", "director": "Ana", "cast_members": "ORIN MALECK", "country": "France", "release_year": 2000,
     "listed_in": "Documentaries, Dramas", "date_added": "9/2/2020"},
    {"show_id": "s3", "type": "TV Show", "director": "Ana", "release_year": 2021, "listed_in": "Docuseries", "date_added": "1/1/2021"},
    {"show_id": "s4", "type": "movie", "country": "", "release_year": None},
    {"show_id": "s5", "country": "Spain", "release_year": 2021, "listed_in": "International Movies", "date_added": "May 3, 2021"},
    {"show_id": "s1", "platform": "borealis", "director": "Ana", "country": "Peru", "release_year": 2021,
     "listed_in": "Documentary", "date_added": "3/3/2022"},
    {"show_id": "s10", "platform": "borealis", "type": "TV Show", "director": "Di", "country": "Peru", "release_year": 2020,
     "listed_in": "Arts, Entertainment, and Culture", "date_added": "3/3/2021"},
]
DOCU, ARTS, INDIE = "Documentaries", "Arts, Entertainment, and Culture", "Independent movies"
A, B = "aurora", "borealis"

EXPECTED = [
    (basics.project_fields, [(1, A, "1/2/2020", DOCU), (2, A, "9/2/2020", "Documentaries, Dramas"), (3, A, "1/1/2021", "Docuseries"),
                             (4, A, None, None), (5, A, "May 3, 2021", "International Movies"), (6, B, "3/3/2022", "Documentary"),
                             (7, B, "3/3/2021", ARTS)]),
    (basics.flatten_group_key, [(A, None, 1), (A, "", 1), (A, "France", 1), (A, "France, Spain", 1), (A, "Spain", 1), (B, "Peru", 2)]),
    (basics.filter_equals, [(1, A, "Movie"), (2, A, "Movie"), (5, A, "Movie"), (6, B, "Movie")]),
    (basics.filter_missing, [(3, A, "s3")]),
    (basics.filter_min_count, [(A, "Ana", 3)]),
    (basics.filter_min_year, [(A, 2000, 1), (A, 2021, 2), (B, 2020, 1), (B, 2021, 1)]),
    (basics.count_rows, [(A, 5), (B, 2)]),
    (basics.count_matching, [(A, 2), (B, 0)]),
    (basics.count_by, [(A, None, 1), (A, 1999, 1), (A, 2000, 1), (A, 2021, 2), (B, 2020, 1), (B, 2021, 1)]),
    # Only Ana alone has two credits whose genre starts with Docu.
    (basics.count_groups_at_least, [(A, 1), (B, 0)]),
    # The blank country counts as one with a single title.
    (basics.count_singletons, [(A, 1), (B, 0)]),
    (basics.frequency_mean, [(A, 5 / 3), (B, 2.0)]),
    (basics.share_of_total, [(A, "", 1, 20.0), (A, "France", 2, 40.0), (A, "Spain", 2, 40.0), (B, "Peru", 2, 100.0)]),
    (basics.sort_by_key, [(A, None, 1, 1), (A, 1999, 1, 2), (A, 2000, 1, 3), (A, 2021, 2, 4), (B, 2020, 1, 1), (B, 2021, 1, 2)]),
    (basics.preview, [(1, 1, A, "s1", "Title 1"), (2, 2, A, "s2", "Title 2"), (3, 3, A, "s3", "Title 3"), (4, 4, A, "s4", "Title 4")]),
    (basics.map_reduce_sum, [(A, None, 2), (A, "Ana", 2), (A, "Ana, Bo", 1), (B, "Ana", 1), (B, "Di", 1)]),
    # A longer name that contains the person counts, another case doesn't.
    (issues.cast_appearances_job, [(A, 1), (B, 0)]),
    (issues.missing_country_job, [(A, 1), (B, 0)]),
    (issues.country_stats, [(A, 1, 2.0, 5 / 3), (B, 0, 2.0, 2.0)]),
    (issues.director_stats, [(A, 1, 2.0, 2.0), (B, 2, 1.0, 1.0)]),
    (issues.top_countries, [(A, 1, "France", 2), (A, 2, "Spain", 2), (A, 3, "", 1), (B, 1, "Peru", 2)]),
    (issues.top_directors, [(A, 1, "Ana", 3), (A, 2, "Bo", 1), (B, 1, "Ana", 1), (B, 2, "Di", 1)]),
    (genres.genre_title_count_job, [(A, DOCU, "Docu", 3), (A, INDIE, "Inde", 0), (B, ARTS, "Arts", 1), (B, DOCU, "Docu", 1)]),
    (genres.genre_by_year_added_job, [(A, DOCU, "2020", 2), (A, DOCU, "2021", 1), (B, ARTS, "2021", 1), (B, DOCU, "2022", 1)]),
    (genres.genre_by_release_year_job, [(A, DOCU, 1999, 1), (A, DOCU, 2000, 1), (A, DOCU, 2021, 1), (B, ARTS, 2020, 1), (B, DOCU, 2021, 1)]),
    (genres.genre_by_release_year_since, [(A, DOCU, 2000, 1), (A, DOCU, 2021, 1), (B, ARTS, 2020, 1), (B, DOCU, 2021, 1)]),
    (genres.prolific_directors, [(A, "Ana", 2)]),
]


@pytest.fixture(scope="module")
def folder(spark):
    return write_titles(spark, tempfile.mkdtemp(prefix="reelscope-test-"), TITLES)


@pytest.mark.parametrize("job,expected", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_result_worked_out_by_hand(spark, folder, job, expected):
    found = sorted(map(tuple, job(spark, folder).collect()), key=lambda row: [(x is not None, x) for x in row])
    assert found == sorted(expected, key=lambda row: [(x is not None, x) for x in row])


def test_sample_logged_without_and_with_a_time_counts(spark, tmp_dir):
    rows = [(1, "q", A, None), (1, "q", A, 0.5), (2, "q", A, 1.5), (2, "q", A, None), (3, "r", A, None)]
    for i, order in enumerate((rows, rows[::-1])):
        folder = write_table(spark, f"{tmp_dir}/{i}", "timing_samples", order, "sample_id long, run_label string, platform string, seconds double")
        found = {r.run_label: tuple(r)[2:] for r in basics.measure_summary(spark, folder).collect()}
        assert found == {"q": (2, 1.0, pytest.approx(0.5 ** 0.5)), "r": (0, None, None)}
