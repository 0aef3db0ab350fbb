"""Physical plans: pruning, pushdown, partial aggregation, bounded top-k, no Python on JVM jobs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reelscope.plans import basics, explore, genres, issues, people, quality


def scans(plan: str) -> int:
    """Number of Parquet scans in a formatted plan (one details entry per scan)."""
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M))


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_counts_read_two_columns_and_aggregate_partially(spark, sf001):
    plan = plan_of(issues.titles_per_country_job(spark, sf001))
    assert "ReadSchema: struct<platform:string,country:string>" in plan
    assert plan.count("HashAggregate") >= 2
    assert "Generate" in plan


def test_substring_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(basics.filter_regex(spark, sf001))
    assert "StringContains(description,ecology)" in plan


def test_year_bound_passes_the_aggregate(spark, sf001):
    plan = plan_of(genres.genre_by_release_year_since(spark, sf001))
    assert "GreaterThanOrEqual(release_year,2000)" in plan
    assert "StringContains(listed_in," in plan


def test_report_counts_share_one_scan(spark, sf001):
    for job in (issues.keyword_coverage_job, issues.genre_mix_aurora, quality.field_completeness_job,
                quality.invalid_value_report, issues.type_mix_job):
        assert scans(plan_of(job(spark, sf001))) == 1


def test_top_k_is_trimmed_before_the_shuffle(spark, sf001):
    for job in (issues.top_countries, people.top_cast_members, people.top_directors_per_country):
        plan = plan_of(job(spark, sf001))
        assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [issues.titles_per_country_job, issues.keyword_coverage_job,
                                 genres.genre_terms_tfidf, quality.monthly_additions_running_total,
                                 people.director_country_reach, basics.delimited_scan])
def test_jvm_jobs_run_no_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_unicode_folding_is_arrow_batched(spark, sf001):
    plan = plan_of(explore.title_search(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
