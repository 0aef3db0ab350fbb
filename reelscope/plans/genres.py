"""Genre trends: how many titles of a genre each platform adds and produces per year,
and which director credits are prolific in a genre.

A genre is matched by its stem, the first four characters of its name,
anywhere in ``listed_in`` (so ``Docu`` matches documentaries, documentary and
docuseries).  The preset (platform, genre) pairs are evaluated together: each
row gets the list of presets it matches, so one scan and one aggregate serve
all presets, and a row matching two presets counts for both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope import presets
from reelscope.functions.text import digits_to_int, genre_stem, split_literal, word_list, year_token
from reelscope.operators import aggregates as agg
from reelscope.operators import filters as flt
from reelscope.operators import ranking as rk
from reelscope.plans.basics import prolific_credit_counts
from reelscope.session import reliable_checkpoint
from reelscope.sources import catalog, delimited

Preset = tuple[str, str]


def _preset_predicate(platform: str, genre: str) -> Column:
    return (F.col("platform") == platform) & F.col("listed_in").contains(genre_stem(genre))


def matched_presets(df: DataFrame, genre_presets: Sequence[Preset] = presets.GENRE_PRESETS,
                    keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, matching preset) with the preset's platform, genre and stem."""
    preds = [_preset_predicate(p, g) for p, g in genre_presets]
    ids = F.array_compact(F.array(*[F.when(c, F.lit(i)) for i, c in enumerate(preds)]))
    genres = F.array(*[F.lit(g) for _, g in genre_presets])
    stems = F.array(*[F.lit(genre_stem(g)) for _, g in genre_presets])
    any_preset = preds[0]
    for c in preds[1:]:
        any_preset = any_preset | c
    # The disjunction is pushed into the scan, so rows of no preset are
    # dropped before the per-row preset list is built.
    exploded = df.where(any_preset).select("platform", *keep, F.explode(ids).alias("_preset"))
    return exploded.select("platform", F.get(genres, F.col("_preset")).alias("genre"),
                           F.get(stems, F.col("_preset")).alias("stem"), *keep)


def genre_title_count(titles: DataFrame,
                      genre_presets: Sequence[Preset] = presets.GENRE_PRESETS) -> DataFrame:
    """Titles matching each preset's stem; one row per preset, 0 when none match."""
    preds = {f"p{i}": _preset_predicate(p, g) for i, (p, g) in enumerate(genre_presets)}
    wide = titles.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in preds.items()])
    args = ", ".join(f"'{p}', '{g}', '{genre_stem(g)}', p{i}"
                     for i, (p, g) in enumerate(genre_presets))
    return wide.selectExpr(f"stack({len(genre_presets)}, {args}) AS (platform, genre, stem, n)")


def genre_title_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_title_count(catalog.titles(spark, data_dir))


PRESETS_CTE = "p AS (SELECT * FROM (VALUES " + ", ".join(
    f"('{p}', '{g}', '{genre_stem(g)}')" for p, g in presets.GENRE_PRESETS) + ") v(platform, genre, stem))"

GENRE_TITLE_COUNT_SQL = f"""
WITH {PRESETS_CTE}
SELECT p.platform, p.genre, p.stem,
       (SELECT count(*) FROM catalog_titles t
        WHERE t.platform = p.platform AND contains(t.listed_in, p.stem)) AS n
FROM p
"""


def genre_by_year_added(titles: DataFrame) -> DataFrame:
    """Titles of each preset per year added (the text after the last ``/`` of the date)."""
    rows = titles.withColumn("year_added", year_token("date_added"))
    return agg.count_by(matched_presets(rows, keep=["year_added"]), ["genre", "year_added"])


def genre_by_year_added_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_by_year_added(catalog.titles(spark, data_dir))


GENRE_BY_YEAR_ADDED_SQL = f"""
WITH {PRESETS_CTE}
SELECT p.platform, p.genre, string_split(t.date_added, '/')[-1] AS year_added, count(*) AS n
FROM p JOIN catalog_titles t ON t.platform = p.platform AND contains(t.listed_in, p.stem)
GROUP BY ALL
"""


def genre_by_release_year(titles: DataFrame) -> DataFrame:
    """Titles of each preset per production year; the null year is a group."""
    return agg.count_by(matched_presets(titles, keep=["release_year"]), ["genre", "release_year"])


def genre_by_release_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_by_release_year(catalog.titles(spark, data_dir))


GENRE_BY_RELEASE_YEAR_SQL = f"""
WITH {PRESETS_CTE}
SELECT p.platform, p.genre, t.release_year, count(*) AS n
FROM p JOIN catalog_titles t ON t.platform = p.platform AND contains(t.listed_in, p.stem)
GROUP BY ALL
"""


def genre_by_release_year_since(spark: SparkSession, data_dir: str, since: int = 2000) -> DataFrame:
    """Preset yearly counts from ``since`` on; the filter is pushed below the aggregate."""
    return flt.where_at_least(genre_by_release_year(catalog.titles(spark, data_dir)),
                              "release_year", since)


GENRE_BY_RELEASE_YEAR_SINCE_SQL = f"""
WITH {PRESETS_CTE}
SELECT p.platform, p.genre, t.release_year, count(*) AS n
FROM p JOIN catalog_titles t ON t.platform = p.platform AND contains(t.listed_in, p.stem)
WHERE t.release_year >= 2000
GROUP BY ALL
"""


def prolific_directors(spark: SparkSession, data_dir: str, genre: str = presets.DEFAULT_GENRE,
                       k: int = 2) -> DataFrame:
    """Whole director credits with at least ``k`` titles of a genre; the null credit is a group."""
    return prolific_credit_counts(catalog.titles(spark, data_dir), genre, k)


PROLIFIC_DIRECTORS_SQL = """
SELECT platform, director, count(*) AS n FROM catalog_titles
WHERE contains(listed_in, 'Docu') GROUP BY platform, director HAVING count(*) >= 2
"""


def top_genre_directors(spark: SparkSession, data_dir: str, genre: str = presets.DEFAULT_GENRE,
                        k_min: int = 2, k: int = 10) -> DataFrame:
    """The leading named credits of a genre: null and empty credits dropped, then top ``k``."""
    prolific = prolific_credit_counts(catalog.titles(spark, data_dir), genre, k_min)
    named = prolific.where(F.col("director").isNotNull() & (F.col("director") != ""))
    return rk.top_k(named, k, rk.by_count_desc("director")).select("platform", "rank", "director", "n")


TOP_GENRE_DIRECTORS_SQL = """
SELECT platform, rank, director, n FROM (
  SELECT platform, director, n,
         row_number() OVER (PARTITION BY platform ORDER BY n DESC, director ASC) AS rank
  FROM (SELECT platform, director, count(*) AS n FROM catalog_titles
        WHERE contains(listed_in, 'Docu') AND director IS NOT NULL AND director <> ''
        GROUP BY platform, director HAVING count(*) >= 2))
WHERE rank <= 10
"""


def documentary_share_by_year_added(spark: SparkSession, data_dir: str,
                                    stem: str = "Docu") -> DataFrame:
    """Per platform and year added: all titles, titles of the documentary stem, their share."""
    t = catalog.titles(spark, data_dir).withColumn("year_added", year_token("date_added"))
    counts = t.groupBy("platform", "year_added").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.coalesce(F.col("listed_in").contains(stem), F.lit(False))).alias("docu"))
    return counts.withColumn("pct", F.col("docu") * F.lit(100.0) / F.col("titles"))


DOCUMENTARY_SHARE_BY_YEAR_ADDED_SQL = """
SELECT platform, string_split(date_added, '/')[-1] AS year_added, count(*) AS titles,
       count(*) FILTER (WHERE contains(listed_in, 'Docu')) AS docu,
       100.0 * count(*) FILTER (WHERE contains(listed_in, 'Docu')) / count(*) AS pct
FROM catalog_titles GROUP BY ALL
"""


def genre_terms(titles: DataFrame, genre_presets: Sequence[Preset] = presets.GENRE_PRESETS,
                k: int = 10) -> DataFrame:
    """The ``k`` most distinctive description words of each preset by TF-IDF.

    Words are runs of letters, lower-cased.  Per platform N is the number of
    described titles and df(w) the number containing w; tf(w) counts w's
    occurrences in the preset's descriptions; score = tf * ln(N / df).  The
    document frequencies and term counts are two aggregates over exploded
    words, joined on (platform, word).
    """
    described = (titles.where(F.col("description").isNotNull())
                 .select("record_id", "platform", "listed_in",
                         word_list("description").alias("words")))
    n_docs = described.groupBy("platform").agg(F.count(F.lit(1)).alias("n_docs"))
    doc_freq = (described.select("platform", F.explode(F.array_distinct("words")).alias("word"))
                .groupBy("platform", "word").agg(F.count(F.lit(1)).alias("df")))
    term_freq = (matched_presets(described, genre_presets, keep=["words"])
                 .select("platform", "genre", F.explode("words").alias("word"))
                 .groupBy("platform", "genre", "word").agg(F.count(F.lit(1)).alias("tf")))
    scored = (term_freq.join(doc_freq, ["platform", "word"]).join(n_docs, ["platform"])
              .withColumn("score", F.col("tf") * F.log(F.col("n_docs") / F.col("df"))))
    ranked = rk.top_k(scored, k, [F.col("score").desc(), F.col("word").asc()],
                      by=["platform", "genre"])
    return ranked.select("platform", "genre", "rank", "word", "score")


def genre_terms_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_terms(catalog.titles(spark, data_dir))


GENRE_TERMS_TFIDF_SQL = f"""
WITH {PRESETS_CTE},
t AS (SELECT record_id, platform, listed_in,
             list_transform(regexp_extract_all(description, '\\p{{L}}+'), lambda w: lower(w)) AS words
      FROM catalog_titles WHERE description IS NOT NULL),
n AS (SELECT platform, count(*) AS n_docs FROM t GROUP BY platform),
d AS (SELECT platform, word, count(*) AS df
      FROM (SELECT DISTINCT record_id, platform, unnest(words) AS word FROM t) GROUP BY ALL),
x AS (SELECT p.platform, p.genre, t.words FROM p JOIN t
      ON t.platform = p.platform AND contains(t.listed_in, p.stem)),
tf AS (SELECT platform, genre, word, count(*) AS tf
       FROM (SELECT platform, genre, unnest(words) AS word FROM x) GROUP BY ALL),
s AS (SELECT tf.platform, tf.genre, tf.word, tf.tf * ln(n.n_docs / d.df) AS score
      FROM tf JOIN d USING (platform, word) JOIN n USING (platform))
SELECT platform, genre, rank, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY platform, genre ORDER BY score DESC, word ASC) AS rank
  FROM s) WHERE rank <= 10
"""


_KEEP = "\u0001"


def genre_label_list(column: str = "listed_in", sep: str = ", ") -> Column:
    """The distinct genre labels of a title: ``listed_in`` split on ``sep``, except
    that labels which contain commas themselves stay whole; empty pieces dropped."""
    protected = F.col(column)
    for label in presets.COMMA_LABELS:
        protected = F.replace(protected, F.lit(label), F.lit(label.replace(sep, _KEEP)))
    labels = F.transform(split_literal(protected, sep), lambda p: F.replace(p, F.lit(_KEEP), F.lit(sep)))
    return F.array_remove(F.array_distinct(labels), "")


def genre_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per individual genre label per platform."""
    t = catalog.titles(spark, data_dir)
    return (t.select("platform", F.explode(genre_label_list()).alias("genre"))
            .groupBy("platform", "genre").agg(F.count(F.lit(1)).alias("n")))


def _genre_label_counts_sql() -> str:
    text = "listed_in"
    for label in presets.COMMA_LABELS:
        kept = label.replace(", ", "' || chr(1) || '")
        text = f"replace({text}, '{label}', '{kept}')"
    return f"""
SELECT platform, genre, count(*) AS n FROM (
  SELECT platform, unnest(list_distinct(list_transform(string_split({text}, ', '),
                                                       lambda x: replace(x, chr(1), ', ')))) AS genre
  FROM catalog_titles)
WHERE genre <> '' GROUP BY ALL
"""


GENRE_LABEL_COUNTS_SQL = _genre_label_counts_sql()


def _long(df: DataFrame, section: str, genre, key, n: str = "n") -> DataFrame:
    return df.select("platform", F.lit(section).alias("section"),
                     (F.col(genre) if genre else F.lit(None)).cast("string").alias("genre"),
                     (F.col(key) if key else F.lit(None)).cast("string").alias("key"),
                     F.col(n).cast("long").alias("n"))


def _with_every_preset(counts: DataFrame, genre_presets: Sequence[Preset]) -> DataFrame:
    """Counts per preset with a zero row for every preset that matched nothing."""
    spark = counts.sparkSession
    listed = spark.createDataFrame([(i, p, g, genre_stem(g)) for i, (p, g) in enumerate(genre_presets)],
                                   "preset int, platform string, genre string, stem string")
    found = counts.select(F.col("preset").cast("int").alias("preset"), "n")
    return (listed.join(found, "preset", "left")
            .select("platform", "genre", "stem", F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def genre_trend_report(spark: SparkSession, data_dir: str,
                       genre_presets: Sequence[Preset] = presets.GENRE_PRESETS,
                       prolific_genre: str = presets.DEFAULT_GENRE, k: int = 2) -> DataFrame:
    """The genre-trend job over the delimited exports, in one long table.

    Lines are read as the line splitter sees them (every non-blank line,
    headers included), so the load check counts what a reader of the raw
    files would count.  Sections (columns platform, section, genre, key, n):

    * ``lines``: non-blank lines per platform (load check);
    * ``genre_titles``: rows matching each genre preset;
    * ``by_year_added`` / ``by_release_year``: preset rows per year (key);
    * ``prolific_directors``: whole credits with ``k`` or more rows of the
      prolific genre's stem;
    * ``distinct_credits`` / ``prolific_credit_count``: director totals.

    All sections come from one scan and one aggregate with grouping sets:
    every line is paired with the presets it matches plus an "all lines"
    entry, and the grouping sets (platform, preset), (platform, preset, year
    added), (platform, preset, production year) and (platform, preset,
    director) are counted together; the sections are then read off the
    small aggregated table, which is checkpointed once.
    """
    rows = delimited.scan_lines(catalog.lines(spark, data_dir))
    preds = [_preset_predicate(p, g) for p, g in genre_presets]
    # one more entry counts the credits of the prolific genre, preset or not
    prolific_entry = len(preds)
    preds.append(F.col("listed_in").contains(genre_stem(prolific_genre)))
    ids = F.array_compact(F.array(*[F.when(c, F.lit(i)) for i, c in enumerate(preds)]))
    entries = rows.select(
        "platform", "director", year_token("date_added").alias("year_added"),
        digits_to_int("release_year").alias("release_year"),
        F.explode(F.concat(F.array(F.lit(-1)), ids)).alias("preset"))
    sets = [["platform", "preset"], ["platform", "preset", "year_added"],
            ["platform", "preset", "release_year"], ["platform", "preset", "director"]]
    counts = (entries.groupingSets(sets, "platform", "preset", "year_added", "release_year",
                                   "director")
              .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")))
    # grouping_id bits (year_added, release_year, director); 1 marks a column
    # that is not part of the set.
    only_preset, by_added, by_release, by_director = 7, 3, 5, 6
    genre_of = F.get(F.array(*[F.lit(g) for _, g in genre_presets]), F.col("preset"))
    stem_of = F.get(F.array(*[F.lit(genre_stem(g)) for _, g in genre_presets]), F.col("preset"))
    # The aggregated table is small and feeds seven sections; checkpointing it
    # computes the scan and the aggregate once and cuts the lineage.
    counts = reliable_checkpoint(counts.withColumn("genre", genre_of).withColumn("stem", stem_of))
    preset_rows = F.col("preset").between(0, prolific_entry - 1)
    credits = counts.where((F.col("gid") == by_director))
    prolific = credits.where((F.col("preset") == prolific_entry) & (F.col("n") >= k))
    parts = [
        _long(counts.where((F.col("gid") == only_preset) & (F.col("preset") == -1)), "lines",
              None, None),
        _long(_with_every_preset(counts.where((F.col("gid") == only_preset) & preset_rows),
                                 genre_presets), "genre_titles", "genre", "stem"),
        _long(counts.where((F.col("gid") == by_added) & preset_rows), "by_year_added",
              "genre", "year_added"),
        _long(counts.where((F.col("gid") == by_release) & preset_rows), "by_release_year",
              "genre", "release_year"),
        _long(prolific.withColumn("genre", F.lit(prolific_genre)), "prolific_directors",
              "genre", "director"),
        _long(credits.where(F.col("preset") == -1).groupBy("platform")
              .agg(F.count(F.lit(1)).alias("n")), "distinct_credits", None, None),
        _long(prolific.groupBy("platform").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("genre", F.lit(prolific_genre)), "prolific_credit_count", "genre", None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
