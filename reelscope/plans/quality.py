"""Data quality and catalogue make-up: completeness, format checks, durations,
age ratings, how long titles take to reach a platform and how the catalogue grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions.text import DMY_REGEX, dmy_date, year_token
from reelscope.operators import aggregates as agg
from reelscope.schema import COMPLETENESS_FIELDS
from reelscope.sources import catalog

BLANK_REGEX = r"^\s*\z"


def field_completeness(titles: DataFrame, fields=COMPLETENESS_FIELDS) -> DataFrame:
    """Per platform and field: rows, nulls, blank texts and the missing share.

    All counts come from one aggregate over one scan, then are unpivoted to
    one row per field.
    """
    text_fields = {f.name for f in titles.schema.fields if f.dataType.typeName() == "string"}
    exprs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        exprs.append(F.count_if(F.col(f).isNull()).alias(f"null{i}"))
        blank = F.col(f).rlike(BLANK_REGEX) if f in text_fields else F.lit(False)
        exprs.append(F.count_if(F.coalesce(blank, F.lit(False))).alias(f"blank{i}"))
    wide = titles.groupBy("platform").agg(*exprs)
    args = ", ".join(f"'{f}', null{i}, blank{i}" for i, f in enumerate(fields))
    long = wide.selectExpr("platform", "n_rows",
                           f"stack({len(fields)}, {args}) AS (field, n_null, n_blank)")
    return long.select("platform", "field", "n_rows", "n_null", "n_blank",
                       ((F.col("n_null") + F.col("n_blank")) * F.lit(100.0) / F.col("n_rows"))
                       .alias("pct_missing"))


def field_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_completeness(catalog.titles(spark, data_dir))


def _completeness_sql() -> str:
    parts = []
    for f in COMPLETENESS_FIELDS:
        blank = ("0" if f == "release_year"
                 else f"count(*) FILTER (WHERE regexp_full_match({f}, '\\s*'))")
        parts.append(f"SELECT platform, '{f}' AS field, count(*) AS n_rows, "
                     f"count(*) FILTER (WHERE {f} IS NULL) AS n_null, CAST({blank} AS BIGINT) AS n_blank "
                     f"FROM catalog_titles GROUP BY platform")
    return ("SELECT platform, field, n_rows, n_null, n_blank, "
            "100.0 * (n_null + n_blank) / n_rows AS pct_missing FROM (\n"
            + "\nUNION ALL\n".join(parts) + ")")


FIELD_COMPLETENESS_SQL = _completeness_sql()

# Format checks of invalid_value_report: (name, condition that fails the row).
# A null value passes every check.
def _checks():
    dmy = F.col("date_added").rlike(DMY_REGEX)
    return [
        ("type_unknown", ~F.col("type").isin("Movie", "TV Show")),
        ("date_not_dmy", ~dmy),
        ("year_after_added",
         dmy & (F.col("release_year") > F.regexp_extract("date_added", DMY_REGEX, 3).try_cast("int"))),
        ("rating_is_duration", F.col("rating").endswith(" min")),
        ("country_stray_comma", F.col("country").rlike(r"^,|,\z|,[^ ]")),
    ]


def invalid_values(titles: DataFrame) -> DataFrame:
    """Rows failing each format check, per platform and check, zero counts kept."""
    checks = _checks()
    wide = agg.count_many(titles, {name: cond for name, cond in checks})
    args = ", ".join(f"'{name}', {name}" for name, _ in checks)
    return wide.selectExpr("platform", f"stack({len(checks)}, {args}) AS (check_name, n)")


def invalid_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_values(catalog.titles(spark, data_dir))


INVALID_VALUE_REPORT_SQL = """
WITH w AS (SELECT platform,
  count(*) FILTER (WHERE type NOT IN ('Movie', 'TV Show')) AS type_unknown,
  count(*) FILTER (WHERE NOT regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')) AS date_not_dmy,
  count(*) FILTER (WHERE regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND release_year > TRY_CAST(string_split(date_added, '/')[3] AS INTEGER)) AS year_after_added,
  count(*) FILTER (WHERE suffix(rating, ' min')) AS rating_is_duration,
  count(*) FILTER (WHERE regexp_matches(country, '^,|,$|,[^ ]')) AS country_stray_comma
  FROM catalog_titles GROUP BY platform)
SELECT platform, check_name, n FROM w
UNPIVOT (n FOR check_name IN (type_unknown, date_not_dmy, year_after_added, rating_is_duration,
                              country_stray_comma))
"""


def duration_summary(titles: DataFrame) -> DataFrame:
    """Film running times (minutes) and series lengths (seasons) per platform and type."""
    minutes = F.regexp_extract("duration", r"^([0-9]+) min\z", 1)
    seasons = F.regexp_extract("duration", r"^([0-9]+) Seasons?\z", 1)
    value = (F.when((F.col("type") == "Movie") & (minutes != ""), minutes.try_cast("long"))
             .when((F.col("type") == "TV Show") & (seasons != ""), seasons.try_cast("long")))
    unit = F.when(F.col("type") == "Movie", "min").otherwise("season")
    rows = (titles.where(F.col("type").isin("Movie", "TV Show"))
            .select("platform", "type", value.alias("value"), unit.alias("unit"))
            .where(F.col("value").isNotNull()))
    return rows.groupBy("platform", "type", "unit").agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def duration_summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_summary(catalog.titles(spark, data_dir))


DURATION_SUMMARY_BY_TYPE_SQL = """
WITH v AS (
  SELECT platform, type, 'min' AS unit, CAST(regexp_extract(duration, '^([0-9]+) min$', 1) AS BIGINT) AS value
  FROM catalog_titles WHERE type = 'Movie' AND regexp_full_match(duration, '[0-9]+ min')
  UNION ALL
  SELECT platform, type, 'season', CAST(regexp_extract(duration, '^([0-9]+) Seasons?$', 1) AS BIGINT)
  FROM catalog_titles WHERE type = 'TV Show' AND regexp_full_match(duration, '[0-9]+ Seasons?'))
SELECT platform, type, unit, count(*) AS n_values, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM v GROUP BY platform, type, unit
"""


def rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per age rating per platform with each rating's share of the platform."""
    counts = agg.count_by(catalog.titles(spark, data_dir), ["rating"])
    return agg.share_of_total(counts)


RATING_MIX_SQL = """
SELECT platform, rating, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY platform) AS pct
FROM catalog_titles GROUP BY platform, rating
"""


def addition_lag(titles: DataFrame) -> DataFrame:
    """Distribution of (year added - production year) per platform."""
    token = year_token("date_added")
    lag = (token.try_cast("int") - F.col("release_year")).alias("lag")
    rows = titles.where(token.rlike(r"^[0-9]{4}\z") & F.col("release_year").isNotNull())
    return rows.groupBy("platform", lag).agg(F.count(F.lit(1)).alias("n"))


def addition_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return addition_lag(catalog.titles(spark, data_dir))


ADDITION_LAG_DISTRIBUTION_SQL = """
SELECT platform, TRY_CAST(string_split(date_added, '/')[-1] AS INTEGER) - release_year AS lag, count(*) AS n
FROM catalog_titles
WHERE regexp_full_match(string_split(date_added, '/')[-1], '[0-9]{4}') AND release_year IS NOT NULL
GROUP BY ALL
"""


def monthly_additions(titles: DataFrame) -> DataFrame:
    """Titles added per month and the running catalogue size per platform.

    The running total is a window over the monthly counts (one row per
    platform and month), not over the titles.
    """
    month = F.trunc(dmy_date("date_added"), "month")
    monthly = (titles.select("platform", month.alias("month_start"))
               .where(F.col("month_start").isNotNull())
               .groupBy("platform", "month_start").agg(F.count(F.lit(1)).alias("n")))
    w = (Window.partitionBy("platform").orderBy("month_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_total", F.sum("n").over(w))


def monthly_additions_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_additions(catalog.titles(spark, data_dir))


MONTHLY_ADDITIONS_RUNNING_TOTAL_SQL = """
WITH m AS (
  SELECT platform, CAST(date_trunc('month', try_strptime(date_added, '%d/%m/%Y')) AS DATE) AS month_start,
         count(*) AS n
  FROM catalog_titles
  WHERE regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND try_strptime(date_added, '%d/%m/%Y') IS NOT NULL
  GROUP BY ALL)
SELECT platform, month_start, n,
       CAST(sum(n) OVER (PARTITION BY platform ORDER BY month_start) AS BIGINT) AS running_total
FROM m
"""
