"""Building-block jobs: scans, projections, filters, counts, orderings, text splits.

Each job applies one operator to the stored titles with its default
arguments, so it can be checked on its own and timed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import presets
from reelscope.functions.text import split_literal, year_token
from reelscope.operators import aggregates as agg
from reelscope.operators import distribution as dist
from reelscope.operators import filters as flt
from reelscope.operators import ranking as rk
from reelscope.sources import catalog, delimited


# -- scans and projections ---------------------------------------------------

def delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines as the plain line splitter sees them: twelve text fields per non-blank line."""
    return delimited.scan_lines(catalog.lines(spark, data_dir))


DELIMITED_SCAN_SQL = """
WITH l AS (
  SELECT line_id, platform,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ';') AS p
  FROM catalog_lines)
SELECT line_id, platform,
  nullif(p[1], '') AS show_id, nullif(p[2], '') AS type, nullif(p[3], '') AS title,
  nullif(p[4], '') AS director, nullif(p[5], '') AS cast_members, nullif(p[6], '') AS country,
  nullif(p[7], '') AS date_added, nullif(p[8], '') AS release_year, nullif(p[9], '') AS rating,
  nullif(p[10], '') AS duration, nullif(p[11], '') AS listed_in, nullif(p[12], '') AS description
FROM l WHERE NOT (len(p) = 1 AND p[1] = '')
"""


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date added and genre fields of every stored title (the scan reads only these)."""
    return catalog.titles(spark, data_dir).select("record_id", "platform", "date_added", "listed_in")


PROJECT_FIELDS_SQL = "SELECT record_id, platform, date_added, listed_in FROM catalog_titles"


def flatten_group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per (platform, whole country value), the compound key returned as flat columns."""
    t = catalog.titles(spark, data_dir)
    nested = t.groupBy(F.struct("platform", "country").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return nested.select("key.*", "n")


FLATTEN_GROUP_KEY_SQL = """
SELECT platform, country, count(*) AS n FROM catalog_titles GROUP BY platform, country
"""


# -- filters ----------------------------------------------------------------

def filter_equals(spark: SparkSession, data_dir: str, value: str = "Movie") -> DataFrame:
    t = catalog.titles(spark, data_dir)
    return flt.where_equals(t, "type", value).select("record_id", "platform", "type")


FILTER_EQUALS_SQL = "SELECT record_id, platform, type FROM catalog_titles WHERE type = 'Movie'"


def filter_regex(spark: SparkSession, data_dir: str, term: str = "ecology") -> DataFrame:
    t = catalog.titles(spark, data_dir)
    return flt.where_contains(t, "description", term).select("record_id", "platform", "description")


FILTER_REGEX_SQL = """
SELECT record_id, platform, description FROM catalog_titles WHERE contains(description, 'ecology')
"""


def filter_all_of(spark: SparkSession, data_dir: str, terms=("women", "rights")) -> DataFrame:
    t = catalog.titles(spark, data_dir)
    return flt.where_contains_all(t, "description", list(terms)).select(
        "record_id", "platform", "description")


FILTER_ALL_OF_SQL = """
SELECT record_id, platform, description FROM catalog_titles
WHERE contains(description, 'women') AND contains(description, 'rights')
"""


def filter_not_regex(spark: SparkSession, data_dir: str, term: str = "Reality TV") -> DataFrame:
    t = catalog.titles(spark, data_dir)
    return flt.where_lacks(t, "listed_in", term).select("record_id", "platform", "listed_in")


FILTER_NOT_REGEX_SQL = """
SELECT record_id, platform, listed_in FROM catalog_titles
WHERE listed_in IS NULL OR NOT contains(listed_in, 'Reality TV')
"""


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    t = catalog.titles(spark, data_dir)
    return flt.where_missing(t, "country").select("record_id", "platform", "show_id")


FILTER_MISSING_SQL = "SELECT record_id, platform, show_id FROM catalog_titles WHERE country IS NULL"


def filter_genre_stem(spark: SparkSession, data_dir: str,
                      genre: str = presets.DEFAULT_GENRE) -> DataFrame:
    t = catalog.titles(spark, data_dir)
    return flt.where_genre_stem(t, genre).select("record_id", "platform", "listed_in")


FILTER_GENRE_STEM_SQL = """
SELECT record_id, platform, listed_in FROM catalog_titles WHERE contains(listed_in, 'Docu')
"""


def titles_per_director_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.count_pieces(catalog.titles(spark, data_dir), "director")


def filter_min_count(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Director pieces with at least ``k`` titles (a HAVING on the per-director counts)."""
    return flt.where_at_least(titles_per_director_counts(spark, data_dir), "n", k)


FILTER_MIN_COUNT_SQL = """
SELECT platform, director, count(*) AS n
FROM (SELECT platform, unnest(string_split(director, ', ')) AS director FROM catalog_titles)
GROUP BY platform, director HAVING count(*) >= 2
"""


def filter_min_year(spark: SparkSession, data_dir: str, since: int = 2000) -> DataFrame:
    yearly = agg.count_by(catalog.titles(spark, data_dir), ["release_year"])
    return flt.where_at_least(yearly, "release_year", since)


FILTER_MIN_YEAR_SQL = """
SELECT platform, release_year, count(*) AS n FROM catalog_titles
WHERE release_year >= 2000 GROUP BY platform, release_year
"""


# -- counts -----------------------------------------------------------------

def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.count_rows(catalog.titles(spark, data_dir))


COUNT_ROWS_SQL = "SELECT platform, count(*) AS n FROM catalog_titles GROUP BY platform"


def count_matching(spark: SparkSession, data_dir: str, term: str = "Documentaries") -> DataFrame:
    t = catalog.titles(spark, data_dir)
    return agg.count_matching(t, F.col("listed_in").contains(term))


COUNT_MATCHING_SQL = """
SELECT platform, count(*) FILTER (WHERE contains(listed_in, 'Documentaries')) AS n
FROM catalog_titles GROUP BY platform
"""


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.count_by(catalog.titles(spark, data_dir), ["release_year"])


COUNT_BY_SQL = """
SELECT platform, release_year, count(*) AS n FROM catalog_titles GROUP BY platform, release_year
"""


def count_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.count_distinct_values(catalog.titles(spark, data_dir), "director")


COUNT_DISTINCT_VALUES_SQL = """
SELECT platform, count(*) AS n_distinct
FROM (SELECT DISTINCT platform, director FROM catalog_titles) GROUP BY platform
"""


def genre_credit_counts(titles: DataFrame, genre: str) -> DataFrame:
    """Rows per (platform, whole director credit) among titles of a genre stem."""
    return agg.count_by(flt.where_genre_stem(titles, genre), ["director"])


def count_groups_at_least(spark: SparkSession, data_dir: str,
                          genre: str = presets.DEFAULT_GENRE, k: int = 2) -> DataFrame:
    t = catalog.titles(spark, data_dir)
    counted = agg.count_groups_at_least(genre_credit_counts(t, genre), k)
    return agg.fill_groups(counted, t, zero_columns=("n_groups",))


COUNT_GROUPS_AT_LEAST_SQL = """
WITH g AS (SELECT platform, director, count(*) AS n FROM catalog_titles
           WHERE contains(listed_in, 'Docu') GROUP BY platform, director),
p AS (SELECT DISTINCT platform FROM catalog_titles)
SELECT p.platform, CAST(coalesce((SELECT count(*) FROM g WHERE g.platform = p.platform AND g.n >= 2), 0)
       AS BIGINT) AS n_groups
FROM p
"""


def titles_per_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.count_pieces(catalog.titles(spark, data_dir), "country")


def count_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.count_singletons(titles_per_country_counts(spark, data_dir))


COUNTRY_COUNTS_CTE = """
WITH f AS (SELECT platform, country, count(*) AS n
           FROM (SELECT platform, unnest(string_split(country, ', ')) AS country FROM catalog_titles)
           GROUP BY platform, country)
"""

COUNT_SINGLETONS_SQL = COUNTRY_COUNTS_CTE + """
SELECT platform, count(*) FILTER (WHERE n = 1) AS singletons FROM f GROUP BY platform
"""


def frequency_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.frequency_median(titles_per_country_counts(spark, data_dir))


FREQUENCY_MEDIAN_SQL = COUNTRY_COUNTS_CTE + """
SELECT platform, CAST(median(n) AS DOUBLE) AS median_n FROM f GROUP BY platform
"""


def frequency_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.frequency_mean(titles_per_country_counts(spark, data_dir))


FREQUENCY_MEAN_SQL = COUNTRY_COUNTS_CTE + """
SELECT platform, avg(n) AS mean_n FROM f GROUP BY platform
"""


def frequency_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return dist.histogram(titles_per_country_counts(spark, data_dir), bins)


def histogram_sql(counts_cte: str, bins: int) -> str:
    """DuckDB statement of an equal-width histogram over the frequency table ``f``."""
    return counts_cte + f"""
, r AS (SELECT platform, min(n) AS lo, max(n) AS hi FROM f GROUP BY platform),
b AS (SELECT f.platform,
             CAST(CASE WHEN r.hi = r.lo THEN {bins // 2}
                  ELSE least(((f.n - r.lo) * {bins}) // (r.hi - r.lo), {bins - 1}) END AS BIGINT) AS bin
      FROM f JOIN r USING (platform)),
c AS (SELECT platform, bin, count(*) AS n_groups FROM b GROUP BY platform, bin)
SELECT r.platform, CAST(s.bin AS BIGINT) AS bin,
       CAST(r.lo + s.bin * (r.hi - r.lo) / {float(bins)} AS DOUBLE) AS bin_start,
       CAST(coalesce(c.n_groups, 0) AS BIGINT) AS n_groups
FROM r CROSS JOIN range(0, {bins}) s(bin)
LEFT JOIN c ON c.platform = r.platform AND c.bin = s.bin
"""


FREQUENCY_HISTOGRAM_SQL = histogram_sql(COUNTRY_COUNTS_CTE, 20)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.share_of_total(titles_per_country_counts(spark, data_dir))


SHARE_OF_TOTAL_SQL = COUNTRY_COUNTS_CTE + """
SELECT platform, country, n, 100.0 * n / sum(n) OVER (PARTITION BY platform) AS pct FROM f
"""


def genre_mix(titles: DataFrame, platform: str,
              rules=None, with_share: bool = True) -> DataFrame:
    """Category counts with an Other bucket, for one platform.

    Other is the platform's rows minus the sum of the category counts.  The
    categories may overlap and are still subtracted as if disjoint, so Other
    undercounts unmatched titles and can be negative; the shares still sum
    to 100.  All counts come from one aggregate over one scan.
    """
    rules = rules if rules is not None else presets.GENRE_MIX_RULES[platform]
    rows = flt.where_equals(titles, "platform", platform)
    preds = {}
    for i, (_, must, must_not) in enumerate(rules):
        cond = F.lit(True)
        for term in must:
            cond = cond & F.col("listed_in").contains(term)
        for term in must_not:
            cond = cond & ~F.col("listed_in").contains(term)
        preds[f"c{i}"] = cond
    wide = rows.agg(F.count(F.lit(1)).alias("total"),
                    *[F.count_if(F.coalesce(p, F.lit(False))).alias(k) for k, p in preds.items()])
    other = F.col("total")
    for k in preds:
        other = other - F.col(k)
    stack_args = ", ".join([f"'{label}', c{i}" for i, (label, _, _) in enumerate(rules)]
                           + [f"'{presets.OTHER_LABEL}', other"])
    long = (wide.withColumn("other", other)
            .selectExpr("total", f"stack({len(rules) + 1}, {stack_args}) AS (label, n)"))
    cols = [F.col("label"), F.col("n").cast("long").alias("n")]
    if with_share:
        cols.append(F.try_divide(F.col("n") * F.lit(100.0), F.col("total")).alias("pct"))
    return long.select(*cols)


def residual_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre categories of the aurora catalogue with the residual Other bucket."""
    return genre_mix(catalog.titles(spark, data_dir), "aurora", with_share=False)


def genre_mix_sql(platform: str, with_share: bool = True) -> str:
    rules = presets.GENRE_MIX_RULES[platform]
    conds = []
    for _, must, must_not in rules:
        parts = [f"contains(listed_in, '{t}')" for t in must]
        parts += [f"NOT contains(listed_in, '{t}')" for t in must_not]
        conds.append(" AND ".join(parts))
    counts = ",\n  ".join(f"count(*) FILTER (WHERE {c}) AS c{i}" for i, c in enumerate(conds))
    other = " - ".join(["total"] + [f"c{i}" for i in range(len(rules))])
    rows = "\nUNION ALL ".join(
        [f"SELECT '{label}' AS label, c{i} AS n, total FROM w" for i, (label, _, _) in enumerate(rules)]
        + [f"SELECT '{presets.OTHER_LABEL}', {other}, total FROM w"])
    share = ", 100.0 * n / total AS pct" if with_share else ""
    return f"""
WITH w AS (SELECT count(*) AS total,
  {counts}
  FROM catalog_titles WHERE platform = '{platform}'),
l AS ({rows})
SELECT label, CAST(n AS BIGINT) AS n{share} FROM l
"""


RESIDUAL_BUCKET_SQL = genre_mix_sql("aurora", with_share=False)


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of logged query run times per timed query and platform."""
    samples = catalog.timing_samples(spark, data_dir)
    return agg.measure_summary(samples, "seconds", ["run_label", "platform"], "sample_id")


MEASURE_SUMMARY_SQL = """
WITH d AS (SELECT sample_id, run_label, platform, max(seconds) AS seconds FROM timing_samples GROUP BY ALL)
SELECT run_label, platform, count(seconds) AS n_samples, avg(seconds) AS mean_seconds,
       stddev_samp(seconds) AS stddev_seconds
FROM d GROUP BY run_label, platform
"""


def map_reduce_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per whole director credit as a user map/reduce: key = director, value = 1, summed.

    Credits are not split; a missing director is one group with key null.
    """
    t = catalog.titles(spark, data_dir)
    return agg.sum_by(t, F.col("director"), F.lit(1).cast("long"), "director", "n", by=["platform"])


MAP_REDUCE_SUM_SQL = """
SELECT platform, director, CAST(sum(1) AS BIGINT) AS n FROM catalog_titles GROUP BY platform, director
"""


# -- orderings --------------------------------------------------------------

def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country counts with their position by descending count, ties by country."""
    return rk.positions(titles_per_country_counts(spark, data_dir), rk.by_count_desc("country"))


SORT_BY_COUNT_SQL = COUNTRY_COUNTS_CTE + """
SELECT platform, country, n,
       row_number() OVER (PARTITION BY platform ORDER BY n DESC, country ASC) AS pos FROM f
"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts with their position by ascending year, the null year first."""
    yearly = agg.count_by(catalog.titles(spark, data_dir), ["release_year"])
    return rk.positions(yearly, [F.col("release_year").asc_nulls_first()])


SORT_BY_KEY_SQL = """
SELECT platform, release_year, count(*) AS n,
       row_number() OVER (PARTITION BY platform ORDER BY release_year ASC NULLS FIRST) AS pos
FROM catalog_titles GROUP BY platform, release_year
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four stored titles by platform, show_id, record_id."""
    t = catalog.titles(spark, data_dir)
    order = [F.col("platform").asc(), F.col("show_id").asc(), F.col("record_id").asc()]
    return rk.preview(t, order, 4).select("pos", "record_id", "platform", "show_id", "title")


PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY platform, show_id, record_id) AS pos, record_id, platform, show_id, title
FROM catalog_titles ORDER BY platform, show_id, record_id LIMIT 4
"""


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    ranked = rk.top_k(titles_per_country_counts(spark, data_dir), k, rk.by_count_desc("country"))
    return ranked.select("platform", "rank", "country", "n")


TOP_K_SQL = COUNTRY_COUNTS_CTE + """
SELECT platform, rank, country, n FROM (
  SELECT platform, country, n,
         row_number() OVER (PARTITION BY platform ORDER BY n DESC, country ASC) AS rank FROM f)
WHERE rank <= 10
"""


def prolific_credit_counts(titles: DataFrame, genre: str = presets.DEFAULT_GENRE,
                           k: int = 2) -> DataFrame:
    """Whole director credits with at least ``k`` titles of a genre stem (null credit included)."""
    return flt.where_at_least(genre_credit_counts(titles, genre), "n", k)


def top_k_offset(spark: SparkSession, data_dir: str, offset: int = 1, k: int = 10) -> DataFrame:
    """Prolific documentary credits at positions 2 to 11, skipping the largest group."""
    prolific = prolific_credit_counts(catalog.titles(spark, data_dir))
    ranked = rk.top_k(prolific, k, rk.by_count_desc("director"), offset=offset)
    return ranked.select("platform", "rank", "director", "n")


PROLIFIC_CTE = """
WITH g AS (SELECT platform, director, count(*) AS n FROM catalog_titles
           WHERE contains(listed_in, 'Docu') GROUP BY platform, director HAVING count(*) >= 2)
"""

TOP_K_OFFSET_SQL = PROLIFIC_CTE + """
SELECT platform, rank, director, n FROM (
  SELECT platform, director, n,
         row_number() OVER (PARTITION BY platform ORDER BY n DESC, director ASC NULLS FIRST) AS rank
  FROM g)
WHERE rank BETWEEN 2 AND 11
"""


# -- scalar text functions -------------------------------------------------------

def split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    t = catalog.titles(spark, data_dir)
    return t.select("record_id", "platform", split_literal("country").alias("countries"))


SPLIT_LIST_SQL = """
SELECT record_id, platform, string_split(country, ', ') AS countries FROM catalog_titles
"""


def unnest_list(spark: SparkSession, data_dir: str) -> DataFrame:
    t = catalog.titles(spark, data_dir)
    out = agg.unnest_pieces(t, "country", keep=("record_id", "platform"), with_pos=True)
    return out.select("record_id", "platform", F.col("pos").cast("int").alias("pos"), "country")


UNNEST_LIST_SQL = """
SELECT record_id, platform, CAST(i - 1 AS INTEGER) AS pos, parts[i] AS country
FROM (SELECT record_id, platform, string_split(country, ', ') AS parts
      FROM catalog_titles WHERE country IS NOT NULL) s,
     range(1, len(parts) + 1) r(i)
"""


def date_year_token(spark: SparkSession, data_dir: str) -> DataFrame:
    t = catalog.titles(spark, data_dir)
    return t.select("record_id", "date_added", year_token("date_added").alias("year_added"))


DATE_YEAR_TOKEN_SQL = """
SELECT record_id, date_added, string_split(date_added, '/')[-1] AS year_added FROM catalog_titles
"""


def cast_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production-year text of each export line and its integer value when it is a plain year."""
    return delimited.year_text(catalog.lines(spark, data_dir))


CAST_YEAR_SQL = """
WITH l AS (
  SELECT line_id, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t FROM catalog_lines)
SELECT line_id, string_split(t, ';')[8] AS year_text,
       CASE WHEN regexp_full_match(trim(string_split(t, ';')[8]), '[0-9]+')
            THEN TRY_CAST(trim(string_split(t, ';')[8]) AS INTEGER) END AS release_year
FROM l WHERE t <> ''
"""
