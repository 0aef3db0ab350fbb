"""Who makes and appears in the catalogue: cast rankings, directors by country,
directors shared by both platforms, directors' country reach and how
concentrated a platform's catalogue is on a few countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.text import pieces
from reelscope.functions.unicode import plain_text
from reelscope.operators import aggregates as agg
from reelscope.operators import ranking as rk
from reelscope.operators.versions import KEY, current_titles
from reelscope.plans.basics import COUNTRY_COUNTS_CTE
from reelscope.plans.current import clean_titles, is_issue_title
from reelscope.schema import VERSION_FIELDS
from reelscope.session import fresh_dir, reliable_checkpoint
from reelscope.sources import catalog


def cast_counts(titles: DataFrame) -> DataFrame:
    """Cast-member pieces per platform (the empty piece left out, repeats counted)."""
    return (agg.unnest_pieces(titles, "cast_members", keep_empty=False, alias="cast_member")
            .groupBy("platform", "cast_member").agg(F.count(F.lit(1)).alias("n")))


def top_cast_members(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` cast members in most titles per platform, ties by name."""
    ranked = rk.top_k(cast_counts(catalog.titles(spark, data_dir)), k, rk.by_count_desc("cast_member"))
    return ranked.select("platform", "rank", "cast_member", "n")


CAST_COUNTS_CTE = """
WITH f AS (SELECT platform, cast_member, count(*) AS n
           FROM (SELECT platform, unnest(string_split(cast_members, ', ')) AS cast_member
                 FROM catalog_titles)
           WHERE cast_member <> '' GROUP BY ALL)
"""

TOP_CAST_MEMBERS_SQL = CAST_COUNTS_CTE + """
SELECT platform, rank, cast_member, n FROM (
  SELECT *, row_number() OVER (PARTITION BY platform ORDER BY n DESC, cast_member) AS rank FROM f)
WHERE rank <= 20
"""


def top_directors_per_country(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` directors with most titles in each country, per platform.

    Each row adds one to every (country piece, director piece) pair of its
    own lists; the per-country ranking is trimmed to k rows per task before
    its shuffle, so a large country does not gather all its directors.
    """
    t = catalog.titles(spark, data_dir)
    pairs = (t.select("platform", F.explode(pieces("country")).alias("country"), "director")
             .select("platform", "country", F.explode(pieces("director")).alias("director")))
    counts = pairs.groupBy("platform", "country", "director").agg(F.count(F.lit(1)).alias("n"))
    ranked = rk.top_k(counts, k, rk.by_count_desc("director"), by=["platform", "country"])
    return ranked.select("platform", "country", "rank", "director", "n")


TOP_DIRECTORS_PER_COUNTRY_SQL = """
WITH p AS (SELECT platform, unnest(string_split(country, ', ')) AS country, director FROM catalog_titles),
q AS (SELECT platform, country, unnest(string_split(director, ', ')) AS director FROM p),
c AS (SELECT platform, country, director, count(*) AS n FROM q GROUP BY ALL)
SELECT platform, country, rank, director, n FROM (
  SELECT *, row_number() OVER (PARTITION BY platform, country ORDER BY n DESC, director) AS rank FROM c)
WHERE rank <= 3
"""


def shared_directors_across_platforms(spark: SparkSession, data_dir: str,
                                      first: str = "aurora", second: str = "borealis") -> DataFrame:
    """Director pieces credited on both platforms with their counts on each."""
    t = catalog.titles(spark, data_dir)
    counts = (agg.unnest_pieces(t.where(F.col("platform").isin(first, second)), "director",
                                keep_empty=False)
              .groupBy("director").agg(
                  F.count_if(F.col("platform") == first).alias(f"n_{first}"),
                  F.count_if(F.col("platform") == second).alias(f"n_{second}")))
    return counts.where((F.col(f"n_{first}") > 0) & (F.col(f"n_{second}") > 0))


SHARED_DIRECTORS_ACROSS_PLATFORMS_SQL = """
WITH d AS (SELECT platform, unnest(string_split(director, ', ')) AS director FROM catalog_titles)
SELECT director, count(*) FILTER (WHERE platform = 'aurora') AS n_aurora,
       count(*) FILTER (WHERE platform = 'borealis') AS n_borealis
FROM d WHERE director <> '' GROUP BY director
HAVING count(*) FILTER (WHERE platform = 'aurora') > 0 AND count(*) FILTER (WHERE platform = 'borealis') > 0
"""


def director_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per director piece: titles directed and distinct countries of those titles.

    Two aggregates keyed by (platform, director), joined: titles from the
    director-exploded rows, countries from distinct (director, country)
    pairs, so no director's country list is gathered in one place.
    """
    t = catalog.titles(spark, data_dir)
    rows = t.select("platform",
                    F.explode(F.array_distinct(pieces("director", keep_empty=False))).alias("director"),
                    F.array_distinct(pieces("country", keep_empty=False)).alias("countries"))
    n_titles = rows.groupBy("platform", "director").agg(F.count(F.lit(1)).alias("n_titles"))
    n_countries = (rows.select("platform", "director", F.explode("countries").alias("country"))
                   .distinct().groupBy("platform", "director")
                   .agg(F.count(F.lit(1)).alias("n_countries")))
    return (n_titles.join(n_countries, ["platform", "director"], "left")
            .select("platform", "director", "n_titles",
                    F.coalesce(F.col("n_countries"), F.lit(0)).cast("long").alias("n_countries")))


DIRECTOR_COUNTRY_REACH_SQL = """
WITH r AS (SELECT record_id, platform, unnest(list_distinct(string_split(director, ', '))) AS director,
                  string_split(country, ', ') AS countries FROM catalog_titles),
r2 AS (SELECT * FROM r WHERE director <> ''),
t AS (SELECT platform, director, count(*) AS n_titles FROM r2 GROUP BY ALL),
c AS (SELECT platform, director, count(DISTINCT country) AS n_countries
      FROM (SELECT platform, director, unnest(countries) AS country FROM r2) WHERE country <> '' GROUP BY ALL)
SELECT t.platform, t.director, t.n_titles, CAST(coalesce(c.n_countries, 0) AS BIGINT) AS n_countries
FROM t LEFT JOIN c USING (platform, director)
"""


def concentration(freq: DataFrame, top: int = 10) -> DataFrame:
    """Herfindahl index, number of keys and top-``top`` share of a frequency table per platform."""
    totals = freq.groupBy("platform").agg(F.sum("n").alias("total"),
                                          F.count(F.lit(1)).alias("n_countries"))
    hhi = (freq.join(totals, "platform")
           .groupBy("platform").agg(F.sum((F.col("n") / F.col("total")) ** 2).alias("hhi")))
    top_sum = (rk.top_k(freq, top, rk.by_count_desc("country"))
               .groupBy("platform").agg(F.sum("n").alias("top_n")))
    return (totals.join(hhi, "platform").join(top_sum, "platform")
            .select("platform", "n_countries", "hhi",
                    (F.col("top_n") * F.lit(100.0) / F.col("total")).alias("top_ten_share")))


def country_concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return concentration(agg.count_pieces(catalog.titles(spark, data_dir), "country"))


COUNTRY_CONCENTRATION_INDEX_SQL = COUNTRY_COUNTS_CTE + """
, t AS (SELECT platform, sum(n) AS total, count(*) AS n_countries FROM f GROUP BY platform),
r AS (SELECT platform, n, row_number() OVER (PARTITION BY platform ORDER BY n DESC, country) AS rk FROM f)
SELECT t.platform, t.n_countries,
       (SELECT sum((f.n / t.total) ^ 2) FROM f WHERE f.platform = t.platform) AS hhi,
       100.0 * (SELECT sum(r.n) FROM r WHERE r.platform = t.platform AND r.rk <= 10) / t.total AS top_ten_share
FROM t
"""


def director_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films against series per individual director, per platform.

    A title counts once per distinct director piece; types other than
    ``Movie`` and ``TV Show`` count in neither column.
    """
    t = catalog.titles(spark, data_dir)
    rows = t.select("platform", "type",
                    F.explode(F.array_distinct(pieces("director", keep_empty=False))).alias("director"))
    counts = rows.groupBy("platform", "director").agg(
        F.count_if(F.col("type") == "Movie").alias("movies"),
        F.count_if(F.col("type") == "TV Show").alias("series"))
    return counts.withColumn("pct_series", F.try_divide(F.col("series") * F.lit(100.0),
                                                        F.col("movies") + F.col("series")))


DIRECTOR_TYPE_MIX_SQL = """
SELECT platform, director, count(*) FILTER (WHERE type = 'Movie') AS movies,
       count(*) FILTER (WHERE type = 'TV Show') AS series,
       CASE WHEN movies + series > 0 THEN 100.0 * series / (movies + series) END AS pct_series
FROM (SELECT platform, type, unnest(list_distinct(string_split(director, ', '))) AS director
      FROM catalog_titles)
WHERE director <> '' GROUP BY ALL
"""


def people_directory(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write one directory of directors and cast over both platforms, spelling variants merged.

    A person's titles are counted once each, however often and in whatever spelling they name the person.
    """
    titles = clean_titles(current_titles(catalog.titles(spark, data_dir), *VERSION_FIELDS))
    named = lambda c, directs: F.transform(c, lambda n: F.struct(n.alias("name"), F.lit(directs).alias("directs")))
    credits = (titles.select(*KEY, "release_year", is_issue_title().alias("issue"),
                             F.explode(F.concat(named("directors", True), named("cast_members", False))).alias("credit"))
               .select(*KEY, "release_year", "issue", "credit.*").withColumn("person", plain_text(F.col("name"))).where("person != ''"))
    credits = reliable_checkpoint(credits)
    per_title = credits.groupBy("person", *KEY, "release_year", "issue").agg(
        F.bool_or("directs").alias("directed"), F.bool_or(~F.col("directs")).alias("appeared"))
    totals = per_title.groupBy("person").agg(
        F.count_if("directed").alias("directed"), F.count_if("appeared").alias("appeared"),
        F.count_if(F.col("directed") & F.col("appeared")).alias("both"), F.count_if("issue").alias("issue_titles"),
        F.size(F.collect_set("platform")).cast("long").alias("platforms"),
        F.min("release_year").alias("first_year"), F.max("release_year").alias("last_year"))
    spellings = (credits.select("person", "name", *KEY).distinct().groupBy("person", "name").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("person").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("name"), F.count(F.lit(1)).alias("spellings")))
    target = target or fresh_dir(spark, "people_directory")
    (spellings.join(totals, "person").select("person", "name", "spellings", "directed", "appeared", "both", "issue_titles",
                                             "platforms", "first_year", "last_year").write.parquet(target))
    return spark.read.parquet(target)
