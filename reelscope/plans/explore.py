"""Exploration jobs: sketches with stated error bounds, a reproducible sample,
accent- and case-insensitive title search, and titles offered on both platforms.

The sketches are single-pass, mergeable aggregates: each task builds a
fixed-size summary and only the summaries are shuffled, so their cost does
not depend on how many distinct names or countries exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.unicode import fold_for_search, fold_for_search_text, normalize_title
from reelscope.operators import aggregates as agg
from reelscope.operators import ranking as rk
from reelscope.sources import catalog

# HyperLogLog++ relative standard deviation; 0.01 keeps a 5% error bound
# at five standard deviations.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Items tracked per heavy-hitter sketch; estimates are within 3.5 / this
# fraction of the platform's cast pieces.
TOP_ITEMS_TRACKED = 100_000


def approx_distinct_cast_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cast members per platform (HyperLogLog++)."""
    t = catalog.titles(spark, data_dir)
    names = agg.unnest_pieces(t, "cast_members", keep_empty=False, alias="cast_member")
    return names.groupBy("platform").agg(
        F.approx_count_distinct("cast_member", rsd=DISTINCT_RSD).cast("double").alias("est_distinct"))


APPROX_DISTINCT_CAST_MEMBERS_EXACT_SQL = """
SELECT platform, CAST(count(DISTINCT cast_member) AS DOUBLE) AS est_distinct
FROM (SELECT platform, unnest(string_split(cast_members, ', ')) AS cast_member FROM catalog_titles)
WHERE cast_member <> '' GROUP BY platform
"""


QUANTILES = (0.5, 0.9, 0.99)


def approx_titles_per_country_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99) of titles per country per platform."""
    freq = agg.count_pieces(catalog.titles(spark, data_dir), "country")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = freq.groupBy("platform").agg(
        F.percentile_approx("n", qs, QUANTILE_ACCURACY).alias("values"))
    return (est.select("platform", F.arrays_zip(qs.alias("q"), F.col("values").alias("value")).alias("z"))
            .select("platform", F.explode("z").alias("z"))
            .select("platform", F.col("z.q").cast("double").alias("q"),
                    F.col("z.value").cast("long").alias("value")))


def approx_top_cast_members(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Approximate ``k`` most frequent cast members per platform with estimated counts.

    A frequent-items sketch per platform (``approx_top_k``) keeps at most
    :data:`TOP_ITEMS_TRACKED` counters per task, so a platform's names are
    never gathered in one place.
    """
    t = catalog.titles(spark, data_dir)
    names = agg.unnest_pieces(t, "cast_members", keep_empty=False, alias="cast_member")
    top = names.groupBy("platform").agg(
        F.expr(f"approx_top_k(cast_member, {k}, {TOP_ITEMS_TRACKED})").alias("top"))
    items = (top.select("platform", F.posexplode("top").alias("pos", "it"))
             .select("platform", F.col("it.item").alias("cast_member"),
                     F.col("it.count").cast("double").alias("est_n")))
    ranked = rk.top_k(items, k, [F.col("est_n").desc(), F.col("cast_member").asc()])
    return ranked.select("platform", "rank", "cast_member", "est_n")


def sample_titles(titles: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of (seed, record_id) mapped to [0, 1), so the same
    seed and input give the same rows however the input is split into
    partitions and whichever tasks are retried.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("record_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return titles.where(u < F.lit(fraction))


def sample_titles_by_platform(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                              seed: int = 17) -> DataFrame:
    t = catalog.titles(spark, data_dir)
    return sample_titles(t, fraction, seed).select("record_id", "platform", "show_id", "title")


# A run of ASCII characters that Python's str.split() treats as white space.
ASCII_WHITESPACE_RUN = r"[\t\n\x0B\f\r\x1C-\x1F ]+"


def _is_ascii(c: F.Column) -> F.Column:
    """True for ASCII text (one UTF-8 byte per character); null counts as ASCII."""
    return F.coalesce(F.length(c) == F.octet_length(c), F.lit(True))


def search_titles(titles: DataFrame, phrase: str) -> DataFrame:
    """Rows whose title or description contains ``phrase``, ignoring case and accents.

    Text is normalised by NFKD decomposition, removal of combining marks and
    full case folding; the phrase is normalised once on the driver.  For
    ASCII text that normalisation is plain lower-casing, so rows whose title
    and description are both ASCII are matched by JVM expressions, and only
    the other rows go through the Python normalisation.  (Spark would call a
    Python function for every row even inside a conditional, hence two
    filtered branches rather than one ``CASE``.)
    """
    needle = fold_for_search_text(phrase)
    title, description = F.col("title"), F.col("description")
    plain = _is_ascii(title) & _is_ascii(description)
    fast = titles.where(plain & (F.coalesce(F.lower(title).contains(needle), F.lit(False))
                                 | F.coalesce(F.lower(description).contains(needle), F.lit(False))))
    slow = titles.where(~plain).where(
        F.coalesce(fold_for_search(title).contains(needle), F.lit(False))
        | F.coalesce(fold_for_search(description).contains(needle), F.lit(False)))
    return fast.unionByName(slow)


def title_search(spark: SparkSession, data_dir: str, phrase: str = "cafe") -> DataFrame:
    t = catalog.titles(spark, data_dir)
    return search_titles(t, phrase).select("record_id", "platform", "show_id", "title")


def cross_platform_matches(titles: DataFrame, first: str = "aurora",
                           second: str = "borealis") -> DataFrame:
    """(normalised title, year) pairs offered on both platforms with distinct show ids on each."""
    rows = titles.where(F.col("title").isNotNull() & F.col("release_year").isNotNull()
                        & F.col("platform").isin(first, second))
    # ASCII titles are normalised by JVM expressions (lower-case, white-space
    # runs collapsed, ends trimmed, with Python's set of white-space
    # characters); only the others go through the Python normalisation.
    collapsed = F.regexp_replace(F.lower("title"), ASCII_WHITESPACE_RUN, " ")
    fast = (rows.where(_is_ascii(F.col("title")))
            .select(F.regexp_replace(collapsed, "^ | $", "").alias("norm_title"), "release_year",
                    "platform", "show_id"))
    slow = (rows.where(~_is_ascii(F.col("title")))
            .select(normalize_title("title").alias("norm_title"), "release_year", "platform",
                    "show_id"))
    keyed = fast.unionByName(slow).where(F.col("norm_title") != "").distinct()
    counts = keyed.groupBy("norm_title", "release_year").agg(
        F.count_if(F.col("platform") == first).alias(f"n_{first}"),
        F.count_if(F.col("platform") == second).alias(f"n_{second}"))
    return counts.where((F.col(f"n_{first}") > 0) & (F.col(f"n_{second}") > 0))


def cross_platform_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_platform_matches(catalog.titles(spark, data_dir))


WHOLE_WORDS = r"(^|[^A-Za-z])(ecology|harassment|racism)([^A-Za-z]|$)"


def title_pattern_search(spark: SparkSession, data_dir: str, field: str = "description",
                         pattern: str = WHOLE_WORDS) -> DataFrame:
    """Stored titles in which ``field`` matches a regular expression anywhere, case-sensitively.

    The default pattern finds three topics as whole words.
    """
    return (catalog.titles(spark, data_dir).where(F.col(field).rlike(pattern))
            .select("record_id", "platform", F.col(field).alias("text")))


TITLE_PATTERN_SEARCH_SQL = f"""
SELECT record_id, platform, description AS text FROM catalog_titles WHERE regexp_matches(description, '{WHOLE_WORDS}')
"""
