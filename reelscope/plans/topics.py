"""Social-issue topics from the topic dictionary: coverage per platform, per year
added and per country, and which topics are mentioned together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.functions.text import pieces, word_list, year_token
from reelscope.operators import topics as tp
from reelscope.operators.versions import current_titles
from reelscope.session import reliable_checkpoint
from reelscope.sources import catalog


def _inputs(spark: SparkSession, data_dir: str):
    return catalog.titles(spark, data_dir), tp.load_topics(catalog.topic_terms(spark, data_dir))


def keyword_coverage_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per platform matching each topic of the dictionary, zero counts kept."""
    titles, topics = _inputs(spark, data_dir)
    return tp.coverage(titles, topics)


MATCHES_CTE = """
WITH m AS (SELECT t.*, k.topic_id FROM catalog_titles t JOIN topic_terms k
           ON contains(t.description, k.term_a) AND (k.term_b IS NULL OR contains(t.description, k.term_b)))
"""

KEYWORD_COVERAGE_ALL_TOPICS_SQL = MATCHES_CTE + """
, p AS (SELECT DISTINCT platform FROM catalog_titles)
SELECT p.platform, k.topic_id, k.topic,
       (SELECT count(*) FROM m WHERE m.platform = p.platform AND m.topic_id = k.topic_id) AS n
FROM p CROSS JOIN topic_terms k
"""


def topic_coverage_by_year_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching titles per platform, year added and topic (groups with at least one title)."""
    titles, topics = _inputs(spark, data_dir)
    rows = titles.withColumn("year_added", year_token("date_added"))
    ids = tp.with_topic_ids(rows, topics, keep=["platform", "year_added"])
    return (ids.select("platform", "year_added", F.explode("topic_ids").alias("topic_id"))
            .groupBy("platform", "year_added", "topic_id").agg(F.count(F.lit(1)).alias("n")))


TOPIC_COVERAGE_BY_YEAR_ADDED_SQL = MATCHES_CTE + """
SELECT platform, string_split(date_added, '/')[-1] AS year_added, topic_id, count(*) AS n
FROM m GROUP BY ALL
"""


def topic_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching titles per platform, country piece and topic; a title adds one per piece."""
    titles, topics = _inputs(spark, data_dir)
    ids = tp.with_topic_ids(titles.where(F.col("country").isNotNull()), topics,
                            keep=["platform", "country"])
    return (ids.where(F.size("topic_ids") > 0)
            .select("platform", F.explode(pieces("country")).alias("country"), "topic_ids")
            .select("platform", "country", F.explode("topic_ids").alias("topic_id"))
            .groupBy("platform", "country", "topic_id").agg(F.count(F.lit(1)).alias("n")))


TOPIC_COVERAGE_BY_COUNTRY_SQL = MATCHES_CTE + """
SELECT platform, country, topic_id, count(*) AS n
FROM (SELECT platform, unnest(string_split(country, ', ')) AS country, topic_id FROM m)
GROUP BY ALL
"""


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many titles mention both topics of each pair, per platform."""
    titles, topics = _inputs(spark, data_dir)
    ids = tp.with_topic_ids(titles, topics, keep=["platform"])
    pairs = (ids.where(F.size("topic_ids") > 1)
             .select("platform", F.explode(tp.pairs_in_row(F.col("topic_ids"))).alias("p")))
    return (pairs.select("platform", "p.topic_a", "p.topic_b")
            .groupBy("platform", "topic_a", "topic_b").agg(F.count(F.lit(1)).alias("n")))


TOPIC_COOCCURRENCE_SQL = MATCHES_CTE + """
SELECT a.platform, a.topic_id AS topic_a, b.topic_id AS topic_b, count(*) AS n
FROM m a JOIN m b ON a.record_id = b.record_id AND a.topic_id < b.topic_id
GROUP BY ALL
"""


def topic_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform, type (films, series) and topic: matching titles and their share of the type."""
    titles, topics = _inputs(spark, data_dir)
    typed = titles.where(F.col("type").isin("Movie", "TV Show"))
    ids = tp.with_topic_ids(typed, topics, keep=["platform", "type"])
    counts = (ids.select("platform", "type", F.explode("topic_ids").alias("topic_id"))
              .groupBy("platform", "type", "topic_id").agg(F.count(F.lit(1)).alias("n")))
    sizes = typed.groupBy("platform", "type").agg(F.count(F.lit(1)).alias("titles"))
    grid = tp.topic_grid(sizes, topics)
    return (grid.join(counts, ["platform", "type", "topic_id"], "left")
            .select("platform", "type", "topic_id", "topic",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    (F.coalesce(F.col("n"), F.lit(0)) * F.lit(100.0) / F.col("titles")).alias("pct")))


TOPIC_SHARE_BY_TYPE_SQL = MATCHES_CTE + """
, g AS (SELECT platform, type, count(*) AS titles FROM catalog_titles
        WHERE type IN ('Movie', 'TV Show') GROUP BY ALL)
, c AS (SELECT g.platform, g.type, k.topic_id, k.topic, g.titles,
              (SELECT count(*) FROM m WHERE m.platform = g.platform AND m.type = g.type
                                        AND m.topic_id = k.topic_id) AS n
       FROM g CROSS JOIN topic_terms k)
SELECT platform, type, topic_id, topic, n, 100.0 * n / titles AS pct FROM c
"""


def _log_likelihood(both: Column, topic: Column, term: Column, total: Column) -> Column:
    """Log-likelihood ratio of two kinds of titles: how far their overlap is from chance."""
    cells = ((both, topic, term), (topic - both, topic, total - term), (term - both, total - topic, term),
             (total - topic - term + both, total - topic, total - term))
    part = lambda n, row, column: F.when(n > 0, n * F.ln(n * total / (row.cast("double") * column))).otherwise(0.0)
    return 2 * reduce(Column.__add__, [part(*cell) for cell in cells])


def topic_keyword_suggestions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Further search words per topic: words and two-word phrases unusually frequent in its descriptions.

    Terms that contain a word of the topic's own phrases are left out, as the search finds those already.
    """
    topics = catalog.topic_terms(spark, data_dir)
    titles = current_titles(catalog.titles(spark, data_dir), "description").where("description is not null")
    words = F.col("words")
    phrases = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                          lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))
    matched = (tp.with_topic_ids(titles, tp.load_topics(topics), keep=["description"])
               .select("topic_ids", word_list("description").alias("words"))
               .select("topic_ids", F.array_distinct(F.concat(words, phrases)).alias("terms")))
    # The null topic stands for all titles and the null term for titles with any or no terms.
    everything = lambda c, kind: F.array_append(F.col(c), F.lit(None).cast(kind))
    counts = reliable_checkpoint(
        matched.select(F.explode(everything("topic_ids", "int")).alias("topic_id"), "terms")
        .select("topic_id", F.explode(everything("terms", "string")).alias("term"))
        .groupBy("topic_id", "term").agg(F.count(F.lit(1)).alias("n")))
    total = counts.where("topic_id is null and term is null").select(F.col("n").alias("total"))
    sizes = counts.where("topic_id is not null and term is null").select("topic_id", F.col("n").alias("size"))
    known = topics.select("topic_id", "topic", word_list(F.concat_ws(" ", "term_a", "term_b")).alias("known"))
    found = (counts.where("topic_id is not null and term is not null").withColumnRenamed("n", "n_topic")
             .join(counts.where("topic_id is null and term is not null").select("term", F.col("n").alias("n_all")), "term")
             .join(sizes, "topic_id").join(known, "topic_id").join(F.broadcast(total))
             .where(F.col("n_topic") * F.col("total") > F.col("n_all") * F.col("size"))
             .where(~F.exists("known", lambda w: F.col("term").contains(w)))
             .withColumn("score", _log_likelihood(*map(F.col, ("n_topic", "size", "n_all", "total")))))
    best = Window.partitionBy("topic_id").orderBy(F.desc(F.round("score", 9)), "term")
    return (found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
            .select("topic_id", "rank", "topic", "term", "n_topic", "n_all", "score"))


TOPIC_KEYWORD_SUGGESTIONS_SQL = """
WITH c AS (SELECT platform, show_id, description FROM catalog_titles
           QUALIFY row_number() OVER (PARTITION BY platform, show_id ORDER BY loaded_at DESC, record_id DESC) = 1),
d AS (SELECT row_number() OVER () AS id, description,
             list_transform(regexp_extract_all(description, '\\p{L}+'), lambda x: lower(x)) AS ws
      FROM c WHERE description IS NOT NULL),
e AS (SELECT DISTINCT id, unnest(list_concat(ws, list_transform(range(1, len(ws)), lambda i: ws[i] || ' ' || ws[i + 1]))) AS term FROM d),
m AS (SELECT k.topic_id, k.topic, d.id,
             list_transform(regexp_extract_all(term_a || ' ' || coalesce(term_b, ''), '\\p{L}+'), lambda x: lower(x)) AS known
      FROM topic_terms k JOIN d ON contains(description, term_a) AND (term_b IS NULL OR contains(description, term_b))),
a AS (SELECT term, CAST(count(*) AS DOUBLE) AS y FROM e GROUP BY term),
s AS (SELECT topic_id, CAST(count(*) AS DOUBLE) AS t FROM m GROUP BY topic_id),
o AS (SELECT topic_id, topic, term, known, CAST(count(*) AS DOUBLE) AS x FROM m JOIN e USING (id) GROUP BY ALL),
j AS (SELECT *, (SELECT CAST(count(*) AS DOUBLE) FROM d) AS n FROM o JOIN a USING (term) JOIN s USING (topic_id)
      WHERE len(list_filter(known, lambda w: contains(term, w))) = 0),
r AS (SELECT *, 2 * (x * ln(x * n / (t * y))
                     + CASE WHEN t > x THEN (t - x) * ln((t - x) * n / (t * (n - y))) ELSE 0 END
                     + CASE WHEN y > x THEN (y - x) * ln((y - x) * n / ((n - t) * y)) ELSE 0 END
                     + CASE WHEN n - t - y + x > 0 THEN (n - t - y + x) * ln((n - t - y + x) * n / ((n - t) * (n - y))) ELSE 0 END) AS score
      FROM j WHERE x * n > y * t)
SELECT topic_id, row_number() OVER (PARTITION BY topic_id ORDER BY round(score, 9) DESC, term) AS rank, topic, term,
       CAST(x AS BIGINT) AS n_topic, CAST(y AS BIGINT) AS n_all, score
FROM r QUALIFY rank <= 20
"""
