"""The social-issue report: does each platform's catalogue address social issues?

Content mix (films against series, genre categories), a cast search,
coverage of social-issue topics in descriptions, and representation by
country and director (counts, statistics, histograms, rankings).  Each part
is a job of its own; :func:`platform_issue_report` assembles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import presets
from reelscope.functions.text import contains_all, pieces, year_token
from reelscope.operators import aggregates as agg
from reelscope.operators import distribution as dist
from reelscope.operators import ranking as rk
from reelscope.plans.basics import COUNTRY_COUNTS_CTE, genre_mix, genre_mix_sql, histogram_sql
from reelscope.session import reliable_checkpoint
from reelscope.sources import catalog

DIRECTOR_COUNTS_CTE = """
WITH f AS (SELECT platform, director, count(*) AS n
           FROM (SELECT platform, unnest(string_split(director, ', ')) AS director FROM catalog_titles)
           GROUP BY platform, director)
"""


def type_mix(titles: DataFrame) -> DataFrame:
    """Films against series per platform; other type values are outside the denominator."""
    wide = agg.count_many(titles, {"movie": F.col("type") == "Movie",
                                   "series": F.col("type") == "TV Show"})
    long = wide.selectExpr("platform", "movie + series AS both",
                           "stack(2, 'Movie', movie, 'TV Show', series) AS (type, n)")
    return long.select("platform", "type", "n",
                       F.try_divide(F.col("n") * F.lit(100.0), F.col("both")).alias("pct"))


def type_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_mix(catalog.titles(spark, data_dir))


TYPE_MIX_SQL = """
WITH w AS (SELECT platform, count(*) FILTER (WHERE type = 'Movie') AS movie,
                  count(*) FILTER (WHERE type = 'TV Show') AS series
           FROM catalog_titles GROUP BY platform)
SELECT platform, 'Movie' AS type, movie AS n,
       CASE WHEN movie + series > 0 THEN 100.0 * movie / (movie + series) END AS pct FROM w
UNION ALL
SELECT platform, 'TV Show', series,
       CASE WHEN movie + series > 0 THEN 100.0 * series / (movie + series) END FROM w
"""


def genre_mix_aurora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documentaries, docuseries that are not reality TV, independent movies and Other on aurora."""
    return genre_mix(catalog.titles(spark, data_dir), "aurora")


GENRE_MIX_AURORA_SQL = genre_mix_sql("aurora")


def genre_mix_borealis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documentary, culture, special-interest and Other titles on borealis."""
    return genre_mix(catalog.titles(spark, data_dir), "borealis")


GENRE_MIX_BOREALIS_SQL = genre_mix_sql("borealis")


def cast_appearances(titles: DataFrame, person: str = presets.DEFAULT_PERSON) -> DataFrame:
    """Titles per platform whose cast mentions ``person`` (case-sensitive substring)."""
    return agg.count_matching(titles, F.col("cast_members").contains(person))


def cast_appearances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_appearances(catalog.titles(spark, data_dir))


CAST_APPEARANCES_SQL = f"""
SELECT platform, count(*) FILTER (WHERE contains(cast_members, '{presets.DEFAULT_PERSON}')) AS n
FROM catalog_titles GROUP BY platform
"""


def keyword_coverage(titles: DataFrame, topics=presets.PRESET_TOPICS) -> DataFrame:
    """Titles per platform whose description matches each topic; zero counts kept.

    All topic tests run in one aggregate over one scan; a title counts once
    per topic however often the phrase occurs.
    """
    preds = {f"t{i}": contains_all("description", terms) for i, (_, terms) in enumerate(topics)}
    wide = agg.count_many(titles, preds)
    stack_args = ", ".join(f"'{label}', t{i}" for i, (label, _) in enumerate(topics))
    return wide.selectExpr("platform", f"stack({len(topics)}, {stack_args}) AS (topic, n)")


def keyword_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_coverage(catalog.titles(spark, data_dir))


def _keyword_coverage_sql() -> str:
    parts = []
    for label, terms in presets.PRESET_TOPICS:
        cond = " AND ".join(f"contains(description, '{t}')" for t in terms)
        parts.append(f"SELECT platform, '{label}' AS topic, count(*) FILTER (WHERE {cond}) AS n "
                     f"FROM catalog_titles GROUP BY platform")
    return "\nUNION ALL\n".join(parts)


KEYWORD_COVERAGE_SQL = _keyword_coverage_sql()


def titles_per_country(titles: DataFrame) -> DataFrame:
    """Titles per individual country per platform; a co-production counts for each country."""
    return agg.count_pieces(titles, "country")


def titles_per_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles_per_country(catalog.titles(spark, data_dir))


TITLES_PER_COUNTRY_SQL = COUNTRY_COUNTS_CTE + "SELECT platform, country, n FROM f"


def titles_per_director(titles: DataFrame) -> DataFrame:
    """Titles per individual director per platform; co-directors each credited."""
    return agg.count_pieces(titles, "director")


def titles_per_director_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles_per_director(catalog.titles(spark, data_dir))


TITLES_PER_DIRECTOR_SQL = DIRECTOR_COUNTS_CTE + "SELECT platform, director, n FROM f"


def country_by_year_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per individual country and year added (text after the last ``/``), per platform,
    to see whether a platform's country mix shifts over time."""
    t = catalog.titles(spark, data_dir).withColumn("year_added", year_token("date_added"))
    return agg.count_pieces(t, "country", by=("platform", "year_added"))


COUNTRY_BY_YEAR_ADDED_SQL = """
SELECT platform, string_split(date_added, '/')[-1] AS year_added, country, count(*) AS n
FROM (SELECT platform, date_added, unnest(string_split(country, ', ')) AS country FROM catalog_titles)
GROUP BY ALL
"""


def missing_country(titles: DataFrame) -> DataFrame:
    return agg.count_matching(titles, F.col("country").isNull())


def missing_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_country(catalog.titles(spark, data_dir))


MISSING_COUNTRY_SQL = """
SELECT platform, count(*) FILTER (WHERE country IS NULL) AS n FROM catalog_titles GROUP BY platform
"""


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.frequency_stats(titles_per_country(catalog.titles(spark, data_dir)))


STATS_SELECT = """
SELECT platform, count(*) FILTER (WHERE n = 1) AS singletons, CAST(median(n) AS DOUBLE) AS median_n,
       avg(n) AS mean_n FROM f GROUP BY platform
"""

COUNTRY_STATS_SQL = COUNTRY_COUNTS_CTE + STATS_SELECT


def director_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.frequency_stats(titles_per_director(catalog.titles(spark, data_dir)))


DIRECTOR_STATS_SQL = DIRECTOR_COUNTS_CTE + STATS_SELECT


def country_histogram(spark: SparkSession, data_dir: str, bins: int = 200) -> DataFrame:
    return dist.histogram(titles_per_country(catalog.titles(spark, data_dir)), bins)


COUNTRY_HISTOGRAM_SQL = histogram_sql(COUNTRY_COUNTS_CTE, 200)


def director_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return dist.histogram(titles_per_director(catalog.titles(spark, data_dir)), bins)


DIRECTOR_HISTOGRAM_SQL = histogram_sql(DIRECTOR_COUNTS_CTE, 20)


def top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    freq = titles_per_country(catalog.titles(spark, data_dir))
    return rk.top_k(freq, k, rk.by_count_desc("country")).select("platform", "rank", "country", "n")


TOP_SELECT = """
SELECT platform, rank, {key}, n FROM (
  SELECT platform, {key}, n,
         row_number() OVER (PARTITION BY platform ORDER BY n DESC, {key} ASC) AS rank FROM f)
WHERE rank <= 10
"""

TOP_COUNTRIES_SQL = COUNTRY_COUNTS_CTE + TOP_SELECT.format(key="country")


def top_directors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    freq = titles_per_director(catalog.titles(spark, data_dir))
    return rk.top_k(freq, k, rk.by_count_desc("director")).select("platform", "rank", "director", "n")


TOP_DIRECTORS_SQL = DIRECTOR_COUNTS_CTE + TOP_SELECT.format(key="director")


def _section(df: DataFrame, section: str, label, n=None, value=None) -> DataFrame:
    return df.select(
        "platform", F.lit(section).alias("section"), F.col(label).cast("string").alias("label"),
        (F.col(n).cast("long") if n else F.lit(None).cast("long")).alias("n"),
        (F.col(value).cast("double") if value else F.lit(None).cast("double")).alias("value"))


def _scalar_sections(titles: DataFrame, person: str = presets.DEFAULT_PERSON) -> DataFrame:
    """Every per-platform count of the report from one aggregate over one scan.

    Type mix, genre-mix categories (each platform's own rules), the cast
    search, the nine topics and the missing-country count are ``count_if``
    columns of a single aggregate; one ``stack`` turns them into rows.
    """
    measures = {
        "total": F.lit(True),
        "movie": F.col("type") == "Movie",
        "series": F.col("type") == "TV Show",
        "cast_hits": F.col("cast_members").contains(person),
        "missing_country": F.col("country").isNull(),
    }
    for i, (_, terms) in enumerate(presets.PRESET_TOPICS):
        measures[f"topic{i}"] = contains_all("description", terms)
    for platform, rules in presets.GENRE_MIX_RULES.items():
        for j, (_, must, must_not) in enumerate(rules):
            cond = F.col("platform") == platform
            for term in must:
                cond = cond & F.col("listed_in").contains(term)
            for term in must_not:
                cond = cond & ~F.col("listed_in").contains(term)
            measures[f"{platform}_{j}"] = cond
    wide = agg.count_many(titles, measures)

    def pct(n: str, total: str) -> str:
        return f"CAST({n} AS DOUBLE) * 100.0 / nullif({total}, 0)"

    entries = [
        ("'type_mix'", "'Movie'", "movie", pct("movie", "movie + series")),
        ("'type_mix'", "'TV Show'", "series", pct("series", "movie + series")),
        ("'cast_search'", f"'{person}'", "cast_hits", "CAST(NULL AS DOUBLE)"),
        ("'missing_country'", "'country'", "missing_country", "CAST(NULL AS DOUBLE)"),
    ]
    for i, (label, _) in enumerate(presets.PRESET_TOPICS):
        entries.append(("'keywords'", f"'{label}'", f"topic{i}", "CAST(NULL AS DOUBLE)"))
    for platform, rules in presets.GENRE_MIX_RULES.items():
        section = f"IF(platform = '{platform}', 'genre_mix', NULL)"
        other = " - ".join(["total"] + [f"{platform}_{j}" for j in range(len(rules))])
        for j, (label, _, _) in enumerate(rules):
            entries.append((section, f"'{label}'", f"{platform}_{j}", pct(f"{platform}_{j}", "total")))
        entries.append((section, f"'{presets.OTHER_LABEL}'", f"({other})", pct(f"({other})", "total")))
    args = ", ".join(f"{s}, {lab}, CAST({n} AS BIGINT), {v}" for s, lab, n, v in entries)
    return (wide.selectExpr("platform", f"stack({len(entries)}, {args}) AS (section, label, n, value)")
            .where(F.col("section").isNotNull()))


def platform_issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full per-platform social-issue report in one long table.

    Columns: platform, section, label, n, value.  Sections: type_mix (value
    is the share), genre_mix (value is the share), cast_search, keywords,
    missing_country, country_stats / director_stats (label is the statistic),
    top_countries / top_directors (value is the rank) and
    country_histogram / director_histogram (label is the bin, value its
    start).  The scalar sections share one aggregate; the country and director
    frequency tables come from a second aggregate over one more scan and are
    checkpointed, then read by their statistics, rankings and histograms.
    """
    t = catalog.titles(spark, data_dir)
    parts = [_scalar_sections(t)]
    # Country and director pieces are counted in one pass: each row emits
    # (kind, piece) entries for both lists.  The combined frequency table has
    # one row per key; checkpointing it lets the statistics, rankings and
    # histograms read it without another scan of the titles.
    def tagged(column: str):
        # A missing list contributes no entries (concat of a null is null).
        entry = F.transform(pieces(column), lambda p: F.struct(F.lit(column).alias("kind"),
                                                               p.alias("piece")))
        return F.coalesce(entry, F.array().cast("array<struct<kind:string,piece:string>>"))

    entries = F.concat(tagged("country"), tagged("director"))
    both = reliable_checkpoint(
        t.select("platform", F.explode(entries).alias("e"))
        .groupBy("platform", F.col("e.kind").alias("kind"), F.col("e.piece").alias("piece"))
        .agg(F.count(F.lit(1)).alias("n")))
    for name, plural, key, bins in (("country", "countries", "country", 200),
                                    ("director", "directors", "director", 20)):
        freq = both.where(F.col("kind") == name).select("platform", F.col("piece").alias(key), "n")
        stats = dist.frequency_stats(freq).selectExpr(
            "platform", "stack(3, 'singletons', CAST(singletons AS DOUBLE), 'median_n', median_n, "
            "'mean_n', mean_n) AS (label, value)")
        parts.append(_section(stats, f"{name}_stats", "label", value="value"))
        top = rk.top_k(freq, 10, rk.by_count_desc(key))
        parts.append(_section(top, f"top_{plural}", key, "n", "rank"))
        hist = dist.histogram(freq, bins)
        parts.append(_section(hist, f"{name}_histogram", "bin", "n_groups", "bin_start"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
