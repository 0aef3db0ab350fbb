"""Every job that has a SQL statement agrees with it, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from reelscope.plans import (basics, current, explore, genres, issues, loading, people, quality, streams,
                             topics, versions)
from tests.compare import assert_same_rows, duckdb_rows, duckdb_schema

CASES = [
    ("delimited_scan", basics.delimited_scan, basics.DELIMITED_SCAN_SQL),
    ("project_fields", basics.project_fields, basics.PROJECT_FIELDS_SQL),
    ("flatten_group_key", basics.flatten_group_key, basics.FLATTEN_GROUP_KEY_SQL),
    ("filter_equals", basics.filter_equals, basics.FILTER_EQUALS_SQL),
    ("filter_regex", basics.filter_regex, basics.FILTER_REGEX_SQL),
    ("filter_all_of", basics.filter_all_of, basics.FILTER_ALL_OF_SQL),
    ("filter_not_regex", basics.filter_not_regex, basics.FILTER_NOT_REGEX_SQL),
    ("filter_missing", basics.filter_missing, basics.FILTER_MISSING_SQL),
    ("filter_genre_stem", basics.filter_genre_stem, basics.FILTER_GENRE_STEM_SQL),
    ("filter_min_count", basics.filter_min_count, basics.FILTER_MIN_COUNT_SQL),
    ("filter_min_year", basics.filter_min_year, basics.FILTER_MIN_YEAR_SQL),
    ("count_rows", basics.count_rows, basics.COUNT_ROWS_SQL),
    ("count_matching", basics.count_matching, basics.COUNT_MATCHING_SQL),
    ("count_by", basics.count_by, basics.COUNT_BY_SQL),
    ("count_distinct_values", basics.count_distinct_values, basics.COUNT_DISTINCT_VALUES_SQL),
    ("count_groups_at_least", basics.count_groups_at_least, basics.COUNT_GROUPS_AT_LEAST_SQL),
    ("count_singletons", basics.count_singletons, basics.COUNT_SINGLETONS_SQL),
    ("frequency_median", basics.frequency_median, basics.FREQUENCY_MEDIAN_SQL),
    ("frequency_mean", basics.frequency_mean, basics.FREQUENCY_MEAN_SQL),
    ("frequency_histogram", basics.frequency_histogram, basics.FREQUENCY_HISTOGRAM_SQL),
    ("share_of_total", basics.share_of_total, basics.SHARE_OF_TOTAL_SQL),
    ("residual_bucket", basics.residual_bucket, basics.RESIDUAL_BUCKET_SQL),
    ("measure_summary", basics.measure_summary, basics.MEASURE_SUMMARY_SQL),
    ("sort_by_count", basics.sort_by_count, basics.SORT_BY_COUNT_SQL),
    ("sort_by_key", basics.sort_by_key, basics.SORT_BY_KEY_SQL),
    ("preview", basics.preview, basics.PREVIEW_SQL),
    ("top_k", basics.top_k, basics.TOP_K_SQL),
    ("top_k_offset", basics.top_k_offset, basics.TOP_K_OFFSET_SQL),
    ("split_list", basics.split_list, basics.SPLIT_LIST_SQL),
    ("unnest_list", basics.unnest_list, basics.UNNEST_LIST_SQL),
    ("date_year_token", basics.date_year_token, basics.DATE_YEAR_TOKEN_SQL),
    ("cast_year", basics.cast_year, basics.CAST_YEAR_SQL),
    ("map_reduce_sum", basics.map_reduce_sum, basics.MAP_REDUCE_SUM_SQL),
    ("country_by_year_added", issues.country_by_year_added, issues.COUNTRY_BY_YEAR_ADDED_SQL),
    ("genre_label_counts", genres.genre_label_counts, genres.GENRE_LABEL_COUNTS_SQL),
    ("director_type_mix", people.director_type_mix, people.DIRECTOR_TYPE_MIX_SQL),
    ("topic_share_by_type", topics.topic_share_by_type, topics.TOPIC_SHARE_BY_TYPE_SQL),
    ("type_mix", issues.type_mix_job, issues.TYPE_MIX_SQL),
    ("genre_mix_aurora", issues.genre_mix_aurora, issues.GENRE_MIX_AURORA_SQL),
    ("genre_mix_borealis", issues.genre_mix_borealis, issues.GENRE_MIX_BOREALIS_SQL),
    ("cast_appearances", issues.cast_appearances_job, issues.CAST_APPEARANCES_SQL),
    ("keyword_coverage", issues.keyword_coverage_job, issues.KEYWORD_COVERAGE_SQL),
    ("titles_per_country", issues.titles_per_country_job, issues.TITLES_PER_COUNTRY_SQL),
    ("titles_per_director", issues.titles_per_director_job, issues.TITLES_PER_DIRECTOR_SQL),
    ("missing_country", issues.missing_country_job, issues.MISSING_COUNTRY_SQL),
    ("country_stats", issues.country_stats, issues.COUNTRY_STATS_SQL),
    ("director_stats", issues.director_stats, issues.DIRECTOR_STATS_SQL),
    ("country_histogram", issues.country_histogram, issues.COUNTRY_HISTOGRAM_SQL),
    ("director_histogram", issues.director_histogram, issues.DIRECTOR_HISTOGRAM_SQL),
    ("top_countries", issues.top_countries, issues.TOP_COUNTRIES_SQL),
    ("top_directors", issues.top_directors, issues.TOP_DIRECTORS_SQL),
    ("genre_title_count", genres.genre_title_count_job, genres.GENRE_TITLE_COUNT_SQL),
    ("genre_by_year_added", genres.genre_by_year_added_job, genres.GENRE_BY_YEAR_ADDED_SQL),
    ("genre_by_release_year", genres.genre_by_release_year_job, genres.GENRE_BY_RELEASE_YEAR_SQL),
    ("genre_by_release_year_since", genres.genre_by_release_year_since,
     genres.GENRE_BY_RELEASE_YEAR_SINCE_SQL),
    ("prolific_directors", genres.prolific_directors, genres.PROLIFIC_DIRECTORS_SQL),
    ("top_genre_directors", genres.top_genre_directors, genres.TOP_GENRE_DIRECTORS_SQL),
    ("documentary_share_by_year_added", genres.documentary_share_by_year_added,
     genres.DOCUMENTARY_SHARE_BY_YEAR_ADDED_SQL),
    ("genre_terms_tfidf", genres.genre_terms_tfidf, genres.GENRE_TERMS_TFIDF_SQL),
    ("field_completeness", quality.field_completeness_job, quality.FIELD_COMPLETENESS_SQL),
    ("invalid_value_report", quality.invalid_value_report, quality.INVALID_VALUE_REPORT_SQL),
    ("duration_summary_by_type", quality.duration_summary_by_type,
     quality.DURATION_SUMMARY_BY_TYPE_SQL),
    ("rating_mix", quality.rating_mix, quality.RATING_MIX_SQL),
    ("addition_lag_distribution", quality.addition_lag_distribution,
     quality.ADDITION_LAG_DISTRIBUTION_SQL),
    ("monthly_additions_running_total", quality.monthly_additions_running_total,
     quality.MONTHLY_ADDITIONS_RUNNING_TOTAL_SQL),
    ("catalogue_current_state", versions.catalogue_current_state,
     versions.CATALOGUE_CURRENT_STATE_SQL),
    ("repeated_show_records", versions.repeated_show_records, versions.REPEATED_SHOW_RECORDS_SQL),
    ("snapshot_change_summary", versions.snapshot_change_summary,
     versions.SNAPSHOT_CHANGE_SUMMARY_SQL),
    ("top_cast_members", people.top_cast_members, people.TOP_CAST_MEMBERS_SQL),
    ("top_directors_per_country", people.top_directors_per_country,
     people.TOP_DIRECTORS_PER_COUNTRY_SQL),
    ("shared_directors_across_platforms", people.shared_directors_across_platforms,
     people.SHARED_DIRECTORS_ACROSS_PLATFORMS_SQL),
    ("director_country_reach", people.director_country_reach, people.DIRECTOR_COUNTRY_REACH_SQL),
    ("country_concentration_index", people.country_concentration_index,
     people.COUNTRY_CONCENTRATION_INDEX_SQL),
    ("keyword_coverage_all_topics", topics.keyword_coverage_all_topics,
     topics.KEYWORD_COVERAGE_ALL_TOPICS_SQL),
    ("topic_coverage_by_year_added", topics.topic_coverage_by_year_added,
     topics.TOPIC_COVERAGE_BY_YEAR_ADDED_SQL),
    ("topic_coverage_by_country", topics.topic_coverage_by_country,
     topics.TOPIC_COVERAGE_BY_COUNTRY_SQL),
    ("topic_cooccurrence", topics.topic_cooccurrence, topics.TOPIC_COOCCURRENCE_SQL),
    ("import_json_catalogue", loading.import_json_catalogue, loading.IMPORT_JSON_CATALOGUE_SQL),
    ("import_delimited_catalogue", loading.import_delimited_catalogue,
     loading.IMPORT_DELIMITED_CATALOGUE_SQL),
    ("resume_json_import", loading.resume_json_import, loading.IMPORT_JSON_CATALOGUE_SQL),
    ("director_credit_materialize", loading.director_credit_materialize,
     loading.DIRECTOR_CREDIT_MATERIALIZE_SQL),
    ("streaming_json_ingest", streams.streaming_json_ingest, loading.IMPORT_JSON_CATALOGUE_SQL),
    ("streaming_titles_per_country", streams.streaming_titles_per_country,
     streams.STREAMING_TITLES_PER_COUNTRY_SQL),
    ("streaming_issue_titles", streams.streaming_issue_titles, streams.STREAMING_ISSUE_TITLES_SQL),
    ("title_pattern_search", explore.title_pattern_search, explore.TITLE_PATTERN_SEARCH_SQL),
    ("issue_title_profile", current.issue_title_profile, current.ISSUE_TITLE_PROFILE_SQL),
    ("platform_topic_comparison", current.platform_topic_comparison, current.PLATFORM_TOPIC_COMPARISON_SQL),
    ("cast_role_profile", current.cast_role_profile, current.CAST_ROLE_PROFILE_SQL),
    ("fill_missing_countries", current.fill_missing_countries, current.FILL_MISSING_COUNTRIES_SQL),
    ("clean_catalogue", current.clean_catalogue, current.CLEAN_CATALOGUE_SQL),
    ("export_delimited_catalogue", current.export_delimited_catalogue, current.EXPORT_DELIMITED_CATALOGUE_SQL),
    ("unified_catalogue", current.unified_catalogue, current.UNIFIED_CATALOGUE_SQL),
    ("topic_keyword_suggestions", topics.topic_keyword_suggestions, topics.TOPIC_KEYWORD_SUGGESTIONS_SQL),
    ("title_history", versions.title_history, versions.TITLE_HISTORY_SQL),
    ("streaming_daily_arrivals", streams.streaming_daily_arrivals,
     streams.STREAMING_DAILY_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    got = job(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in got], duckdb_rows(data_dir, sql))


SPARK_TO_DUCKDB = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE",
                   "date": "DATE", "timestamp": "TIMESTAMP WITH TIME ZONE",
                   "array<string>": "VARCHAR[]"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_schema_matches_sql(spark, data_root, name, job, sql):
    data_dir = f"{data_root}/sf0.001"
    names, types = duckdb_schema(data_dir, sql)
    fields = job(spark, data_dir).schema.fields
    assert [f.name for f in fields] == names
    assert [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString())
            for f in fields] == types
