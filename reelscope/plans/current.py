"""Analyses of the current version of each title, and clean tables for other tools.

A title stored several times counts once here, with its latest version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope import presets
from reelscope.functions.text import contains_all, dmy_date, pieces
from reelscope.operators import topics as tp
from reelscope.operators.versions import KEY, current_titles
from reelscope.plans.genres import genre_label_list
from reelscope.plans.loading import IMPORT_DELIMITED_CATALOGUE_SQL, IMPORT_JSON_CATALOGUE_SQL
from reelscope.schema import TITLE_FIELDS, VERSION_FIELDS
from reelscope.session import fresh_dir, reliable_checkpoint
from reelscope.sources import catalog, delimited, json_feed, tables

_FIELDS = ", ".join(VERSION_FIELDS)


def _current_sql(*fields: str) -> str:
    return f"""(SELECT platform, show_id, {", ".join(fields)} FROM catalog_titles
  QUALIFY row_number() OVER (PARTITION BY platform, show_id ORDER BY loaded_at DESC, record_id DESC) = 1)"""


def is_issue_title(description: str = "description") -> Column:
    """True when the text matches at least one preset social-issue topic."""
    found = reduce(Column.__or__, [contains_all(description, terms) for _, terms in presets.PRESET_TOPICS])
    return F.coalesce(found, F.lit(False))


_ISSUE_SQL = "coalesce(" + " OR ".join(
    "(" + " AND ".join(f"contains(description, '{term}')" for term in terms) + ")"
    for _, terms in presets.PRESET_TOPICS) + ", false)"


def attributes(name: str, values: Column) -> Column:
    """(attribute, value) of each distinct value that is neither null nor empty."""
    present = F.array_distinct(F.filter(F.coalesce(values, F.array().cast("array<string>")), lambda v: v != ""))
    return F.transform(present, lambda v: F.struct(F.lit(name).alias("attribute"), v.alias("value")))


def issue_title_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of titles address social issues, against the platform's average.

    One row per platform and value of type, rating, country, genre and decade, and one
    for all titles.  ``lift`` is the value's share of issue titles divided by that of all titles.
    """
    titles = current_titles(catalog.titles(spark, data_dir), "type", "rating", "country", "listed_in",
                            "release_year", "description")
    decade = (F.col("release_year") - F.pmod("release_year", F.lit(10))).cast("string")
    entries = F.concat(
        attributes("all", F.array(F.lit("all"))), attributes("type", F.array("type")),
        attributes("rating", F.array("rating")), attributes("country", pieces("country")),
        attributes("genre", genre_label_list()), attributes("decade", F.array(decade)))
    counts = (titles.select("platform", is_issue_title().alias("issue"), F.explode(entries).alias("entry"))
              .groupBy("platform", "entry.attribute", "entry.value")
              .agg(F.count(F.lit(1)).alias("titles"), F.count_if("issue").alias("issue_titles")))
    shares = reliable_checkpoint(counts.withColumn("pct", F.col("issue_titles") * F.lit(100.0) / F.col("titles")))
    average = shares.where("attribute = 'all'").select("platform", F.col("pct").alias("average"))
    return (shares.join(average, "platform")
            .select("platform", "attribute", "value", "titles", "issue_titles", "pct",
                    F.try_divide("pct", "average").alias("lift")))


_GENRES_SQL = "listed_in"
for _label in presets.COMMA_LABELS:
    _GENRES_SQL = f"replace({_GENRES_SQL}, '{_label}', '{_label.replace(', ', '|')}')"

ISSUE_TITLE_PROFILE_SQL = f"""
WITH c AS (SELECT *, {_ISSUE_SQL} AS issue
           FROM {_current_sql("type", "rating", "country", "listed_in", "release_year", "description")}),
e AS (
  SELECT platform, show_id, issue, 'all' AS attribute, 'all' AS value FROM c
  UNION SELECT platform, show_id, issue, 'type', type FROM c
  UNION SELECT platform, show_id, issue, 'rating', rating FROM c
  UNION SELECT platform, show_id, issue, 'country', unnest(string_split(country, ', ')) FROM c
  UNION SELECT platform, show_id, issue, 'genre', replace(unnest(string_split({_GENRES_SQL}, ', ')), '|', ', ') FROM c
  UNION SELECT platform, show_id, issue, 'decade', CAST(release_year // 10 * 10 AS VARCHAR) FROM c),
g AS (SELECT platform, attribute, value, count(*) AS titles, count(*) FILTER (WHERE issue) AS issue_titles
      FROM e WHERE value <> '' GROUP BY ALL),
p AS (SELECT *, 100.0 * issue_titles / titles AS pct FROM g)
SELECT p.platform, p.attribute, p.value, p.titles, p.issue_titles, p.pct, p.pct / nullif(a.pct, 0) AS lift
FROM p JOIN p a ON a.platform = p.platform AND a.attribute = 'all'
"""


def platform_topic_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the platforms address each topic, and whether they differ by more than chance.

    ``z`` is the two-proportion z statistic of the matching shares.
    """
    terms = catalog.topic_terms(spark, data_dir)
    titles = current_titles(catalog.titles(spark, data_dir), "description")
    matched = tp.with_topic_ids(titles, tp.load_topics(terms), keep=["platform"])
    # a null topic on every title counts all titles in the same aggregate
    counts = (matched.select("platform", F.explode(F.array_append("topic_ids", F.lit(None).cast("int"))).alias("topic_id"))
              .groupBy("topic_id").agg(F.count_if(F.col("platform") == "aurora").alias("na"),
                                       F.count_if(F.col("platform") == "borealis").alias("nb")))
    everything = Window.partitionBy(F.lit(1))  # one row per topic
    total = lambda n: F.coalesce(F.max(F.when(F.col("topic").isNull(), F.col(n))).over(everything), F.lit(0))
    listed = terms.select(F.col("topic_id"), "topic").join(counts, "topic_id", "full_outer")
    n = listed.select("topic_id", "topic", F.coalesce("na", F.lit(0)).alias("n_aurora"),
                      F.coalesce("nb", F.lit(0)).alias("n_borealis"), total("na").alias("A"), total("nb").alias("B"))
    a, b = F.try_divide("n_aurora", "A"), F.try_divide("n_borealis", "B")
    p = F.try_divide(F.col("n_aurora") + F.col("n_borealis"), F.col("A") + F.col("B"))
    spread = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), "A") + F.try_divide(F.lit(1.0), "B")))
    return n.where("topic_id is not null").select(
        "topic_id", "topic", "n_aurora", "n_borealis", (100 * a).alias("pct_aurora"), (100 * b).alias("pct_borealis"),
        (100 * a - 100 * b).alias("diff"), F.try_divide(a - b, spread).alias("z"))


PLATFORM_TOPIC_COMPARISON_SQL = f"""
WITH c AS {_current_sql("description")},
s AS (SELECT count(*) FILTER (WHERE platform = 'aurora') AS a, count(*) FILTER (WHERE platform = 'borealis') AS b FROM c),
m AS (SELECT k.topic_id, k.topic, count(*) FILTER (WHERE c.platform = 'aurora') AS x,
             count(*) FILTER (WHERE c.platform = 'borealis') AS y
      FROM topic_terms k LEFT JOIN c ON contains(description, term_a) AND (term_b IS NULL OR contains(description, term_b))
      GROUP BY ALL),
r AS (SELECT *, x / nullif(a, 0) AS pa, y / nullif(b, 0) AS pb, (x + y) / nullif(a + b, 0) AS p FROM m, s)
SELECT topic_id, topic, x AS n_aurora, y AS n_borealis, 100 * pa AS pct_aurora, 100 * pb AS pct_borealis,
       100 * pa - 100 * pb AS diff,
       (pa - pb) / nullif(sqrt(p * (1 - p) * (1 / nullif(a, 0) + 1 / nullif(b, 0))), 0) AS z
FROM r
"""


def cast_role_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrators and actors: titles acted in and narrated per cast member.

    Also counts the narrated titles that are documentaries or address social issues.
    A credit listed twice counts once; credits of titles that are not stored are left out.
    """
    role = F.lower(F.trim("role"))
    has = lambda name: F.max(F.coalesce(role == name, F.lit(False)))
    credits = (catalog.read_table(spark, data_dir, "cast_roles").groupBy("platform", "cast_member", "show_id")
               .agg(has("actor").alias("acted"), has("narrator").alias("narrated")))
    titles = (current_titles(catalog.titles(spark, data_dir), "listed_in", "description")
              .select(*KEY, F.coalesce(F.col("listed_in").contains("Docu"), F.lit(False)).alias("docu"),
                      is_issue_title().alias("issue")))
    return credits.join(titles, KEY).groupBy("platform", "cast_member").agg(
        F.count(F.lit(1)).alias("titles"), F.count_if("acted").alias("acted"), F.count_if("narrated").alias("narrated"),
        F.count_if(F.col("narrated") & F.col("docu")).alias("docu_narrated"),
        F.count_if(F.col("narrated") & F.col("issue")).alias("issue_narrated"))


CAST_ROLE_PROFILE_SQL = f"""
WITH c AS (SELECT platform, show_id, coalesce(contains(listed_in, 'Docu'), false) AS docu, {_ISSUE_SQL} AS issue
           FROM {_current_sql("listed_in", "description")}),
r AS (SELECT platform, cast_member, show_id, lower(trim(role)) AS role FROM cast_roles),
j AS (SELECT r.*, docu, issue FROM r JOIN c USING (platform, show_id))
SELECT platform, cast_member, count(DISTINCT show_id) AS titles,
       count(DISTINCT show_id) FILTER (WHERE role = 'actor') AS acted,
       count(DISTINCT show_id) FILTER (WHERE role = 'narrator') AS narrated,
       count(DISTINCT show_id) FILTER (WHERE role = 'narrator' AND docu) AS docu_narrated,
       count(DISTINCT show_id) FILTER (WHERE role = 'narrator' AND issue) AS issue_narrated
FROM j GROUP BY ALL
"""


def fill_missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a country for each title that has none, from the other titles of its directors.

    Each of a title's directors votes for the countries of all titles that credit them.
    Votes are counted per director and country first, so a busy director's titles never meet one by one,
    and added up once for all titles with the same directors.
    """
    distinct = lambda c: F.coalesce(F.array_distinct(pieces(c, keep_empty=False)), F.array().cast("array<string>"))
    titles = (current_titles(catalog.titles(spark, data_dir), "director", "country")
              .select(*KEY, distinct("director").alias("directors"), distinct("country").alias("countries")))
    votes = (titles.select(F.explode("directors").alias("director"), "countries")
             .select("director", F.explode("countries").alias("country"))
             .groupBy("director", "country").agg(F.count(F.lit(1)).alias("votes")))
    asked = titles.where(F.size("countries") == 0).select(*KEY, F.array_sort("directors").alias("directors"))
    given = (asked.select("directors").distinct().select("directors", F.explode("directors").alias("director"))
             .join(votes, "director").groupBy("directors", "country").agg(F.sum("votes").alias("votes")))
    best = F.min(F.struct((-F.col("votes")).alias("less"), "country"))
    proposed = given.groupBy("directors").agg(best.alias("best"), F.sum("votes").alias("total"))
    return (asked.join(proposed, "directors", "left")
            .select(*KEY, "best.country", F.coalesce(-F.col("best.less"), F.lit(0)).alias("votes"),
                    (-F.col("best.less") / F.col("total")).alias("share")))


FILL_MISSING_COUNTRIES_SQL = f"""
WITH c AS (SELECT platform, show_id,
                  list_distinct(list_filter(string_split(coalesce(director, ''), ', '), lambda x: x <> '')) AS ds,
                  list_distinct(list_filter(string_split(coalesce(country, ''), ', '), lambda x: x <> '')) AS cs
           FROM {_current_sql("director", "country")}),
d AS (SELECT platform, show_id, cs, unnest(ds) AS director FROM c),
v AS (SELECT director, unnest(cs) AS country FROM d),
g AS (SELECT platform, show_id, v.country, count(*) AS votes FROM d JOIN v USING (director) WHERE len(cs) = 0 GROUP BY ALL),
r AS (SELECT *, votes / sum(votes) OVER (PARTITION BY platform, show_id) AS share FROM g
      QUALIFY row_number() OVER (PARTITION BY platform, show_id ORDER BY votes DESC, country) = 1)
SELECT platform, show_id, r.country, coalesce(r.votes, 0) AS votes, r.share
FROM c LEFT JOIN r USING (platform, show_id) WHERE len(cs) = 0
"""


_BLANKS = " \t\n\r"
_MONTH_FIRST = r"^[A-Z][a-z]+ [0-9]{1,2}, [0-9]{4}\z"


def _trimmed(c: str) -> Column:
    return F.nullif(F.btrim(c, F.lit(_BLANKS)), F.lit(""))


def _clean_list(parts: Column) -> Column:
    trimmed = F.transform(parts, lambda p: F.btrim(p, F.lit(_BLANKS)))
    return F.coalesce(F.array_remove(F.array_distinct(trimmed), ""), F.array().cast("array<string>"))


def _leading_number(text: Column, unit: str) -> Column:
    return F.when(text.rlike(rf"^[0-9]+ {unit}\z"), F.substring_index(text, " ", 1).try_cast("long"))


def clean_titles(titles: DataFrame) -> DataFrame:
    """Typed titles: dates, running times and lists instead of text.

    ``unreadable`` lists the (field, value) pairs of type, date_added and duration that could not be read.
    """
    text = [f for f in titles.columns if f not in (*KEY, "release_year")]
    t = titles.select(*KEY, "release_year", *[_trimmed(f).alias(f) for f in text])
    kind = F.when(F.lower("type") == "movie", "Movie").when(F.lower("type") == "tv show", "TV Show")
    day = F.coalesce(dmy_date("date_added"),
                     F.when(F.col("date_added").rlike(_MONTH_FIRST), F.try_to_date("date_added", "MMMM d, yyyy")))
    length = F.coalesce("duration", "rating")
    minutes, seasons = _leading_number(length, "min"), _leading_number(length, "Seasons?")
    missed = lambda field, unread: F.when(F.col(field).isNotNull() & unread,
                                          F.struct(F.lit(field).alias("field"), F.col(field).alias("value")))
    comma = lambda c: _clean_list(F.split(c, ",", -1))
    return t.select(
        *KEY, kind.alias("type"), "title", comma("director").alias("directors"),
        comma("cast_members").alias("cast_members"), comma("country").alias("countries"), day.alias("date_added"),
        "release_year", F.when(_leading_number(F.col("rating"), "min").isNull(), F.col("rating")).alias("rating"),
        minutes.alias("minutes"), seasons.alias("seasons"), _clean_list(genre_label_list(sep=",")).alias("genres"),
        "description", F.array_compact(F.array(
            missed("type", kind.isNull()), missed("date_added", day.isNull()),
            missed("duration", minutes.isNull() & seasons.isNull()))).alias("unreadable"))


def clean_catalogue(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write a clean, typed table of the current titles to ``<target>/titles`` and return it.

    Values that could not be read go to ``<target>/unreadable`` as (platform, show_id, field, value).
    """
    target = target or fresh_dir(spark, "clean_catalogue")
    titles = current_titles(catalog.titles(spark, data_dir), *VERSION_FIELDS)
    clean_titles(titles).write.parquet(f"{target}/titles")
    stored = spark.read.parquet(f"{target}/titles")
    stored.select(*KEY, F.inline("unreadable")).write.parquet(f"{target}/unreadable")
    return stored.drop("unreadable")


def _clean_sql(field: str) -> str:
    return f"nullif(trim({field}, ' ' || chr(9) || chr(10) || chr(13)), '') AS {field}"


def _clean_list_sql(text: str, piece: str = "x") -> str:
    trimmed = f"trim({piece}, ' ' || chr(9) || chr(10) || chr(13))"
    return (f"(SELECT coalesce(list(v ORDER BY i), []) FROM (SELECT v, min(i) AS i FROM (SELECT {trimmed} AS v, i FROM "
            f"(SELECT unnest(string_split({text}, ',')) AS x, generate_subscripts(string_split({text}, ','), 1) AS i)) "
            f"WHERE v <> '' GROUP BY v))")


_WHOLE_GENRES_SQL = "listed_in"
for _label in presets.COMMA_LABELS:
    _WHOLE_GENRES_SQL = f"replace({_WHOLE_GENRES_SQL}, '{_label}', '{_label.replace(',', '|')}')"

CLEAN_CATALOGUE_SQL = f"""
WITH c AS (SELECT platform, show_id, release_year, {", ".join(_clean_sql(f) for f in VERSION_FIELDS if f != "release_year")}
           FROM {_current_sql(*VERSION_FIELDS)}),
l AS (SELECT *, coalesce(duration, rating) AS length FROM c)
SELECT platform, show_id, CASE lower(type) WHEN 'movie' THEN 'Movie' WHEN 'tv show' THEN 'TV Show' END AS type, title,
       {_clean_list_sql("director")} AS directors, {_clean_list_sql("cast_members")} AS cast_members,
       {_clean_list_sql("country")} AS countries,
       CAST(CASE WHEN regexp_full_match(date_added, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(date_added, '%d/%m/%Y')
                 WHEN regexp_full_match(date_added, '[A-Z][a-z]+ [0-9]{{1,2}}, [0-9]{{4}}') THEN try_strptime(date_added, '%B %d, %Y')
            END AS DATE) AS date_added,
       release_year, CASE WHEN NOT regexp_full_match(rating, '[0-9]+ min') THEN rating END AS rating,
       TRY_CAST(CASE WHEN regexp_full_match(length, '[0-9]+ min') THEN string_split(length, ' ')[1] END AS BIGINT) AS minutes,
       TRY_CAST(CASE WHEN regexp_full_match(length, '[0-9]+ Seasons?') THEN string_split(length, ' ')[1] END AS BIGINT) AS seasons,
       {_clean_list_sql(_WHOLE_GENRES_SQL, "replace(x, '|', ',')")} AS genres, description
FROM l
"""


def export_delimited_catalogue(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the stored titles as ``;``-delimited text files, one folder per platform.

    Readers split at every ``;`` and line end, so those characters become ``,`` and a blank.
    Returns (record_id, platform, line).
    """
    target = target or fresh_dir(spark, "delimited_export")
    plain = lambda f: F.coalesce(F.translate(F.col(f).cast("string"), ";\n\r", ",  "), F.lit(""))
    lines = catalog.titles(spark, data_dir).select(
        "record_id", "platform", F.concat_ws(";", *[plain(f) for f in TITLE_FIELDS]).alias("line"))
    lines.select("platform", "line").write.partitionBy("platform").text(target)
    return lines


EXPORT_DELIMITED_CATALOGUE_SQL = "SELECT record_id, platform, " + " || ';' || ".join(
    f"coalesce(translate(CAST({f} AS VARCHAR), ';' || chr(10) || chr(13), ',  '), '')" for f in TITLE_FIELDS
) + " AS line FROM catalog_titles"


def _sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Titles of all three sources in one form, and the documents and lines that hold none."""
    fields = lambda source, at, id, item, columns: [
        "platform", "show_id", F.lit(source).alias("source"), F.col(at).alias("at") if at else
        F.lit(None).cast("timestamp").alias("at"), F.col(id).alias("id"), F.col(item) if item else
        F.lit(0).alias("item_no"), *columns]
    stored = catalog.titles(spark, data_dir)
    docs = json_feed.with_items(catalog.json_docs(spark, data_dir))
    feed = (docs.select("doc_id", "platform", "received_at", F.posexplode(json_feed.PARSED).alias("item_no", "item"))
            .where("item is not null").select("doc_id", "platform", "received_at", "item_no", *json_feed.title_columns(F.col("item"))))
    lines = delimited.classify_lines(catalog.lines(spark, data_dir))
    titles = (stored.select(fields("stored", "loaded_at", "record_id", None, VERSION_FIELDS))
              .unionByName(feed.select(fields("feed", "received_at", "doc_id", "item_no", VERSION_FIELDS)))
              .unionByName(delimited.typed_titles(lines).select(fields("export", None, "line_id", None, VERSION_FIELDS))))
    bad = (json_feed.bad_documents(docs).select(F.lit("feed").alias("source"), F.col("doc_id").alias("id"), "reason")
           .unionByName(delimited.quarantined(lines).select(F.lit("export").alias("source"), F.col("line_id").alias("id"), "reason")))
    return titles, bad


def unified_catalogue(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One catalogue of the stored collection, the JSON feed and the delimited exports.

    Each title takes its newest version; export lines carry no time and count as oldest.
    Writes ``<target>/titles``, ``<target>/without_id`` (titles that lack a show_id) and
    ``<target>/quarantine`` (source, id and reason of unreadable documents and lines).
    """
    target = target or fresh_dir(spark, "unified_catalogue")
    titles, bad = _sources(spark, data_dir)
    rank = F.when(F.col("source") == "stored", 2).when(F.col("source") == "feed", 1).otherwise(0)
    newest = F.struct(F.col("at").isNotNull(), "at", rank, "id", "item_no")
    unified = (titles.where("show_id is not null").groupBy(*KEY)
               .agg(F.max_by(F.struct("source", *VERSION_FIELDS), newest).alias("title"), F.count(F.lit(1)).alias("versions"))
               .select(*KEY, "title.*", "versions"))
    tables.write_titles(unified, f"{target}/titles")
    titles.where("show_id is null").write.parquet(f"{target}/without_id")
    bad.write.parquet(f"{target}/quarantine")
    return tables.read_back(spark, f"{target}/titles", unified.schema)


UNIFIED_CATALOGUE_SQL = f"""
WITH j AS ({IMPORT_JSON_CATALOGUE_SQL}), l AS ({IMPORT_DELIMITED_CATALOGUE_SQL}),
u AS (
  SELECT platform, show_id, 'stored' AS source, 2 AS p, loaded_at AS seen, record_id AS id, 0 AS item_no, {_FIELDS} FROM catalog_titles
  UNION ALL SELECT j.platform, j.show_id, 'feed', 1, d.received_at, doc_id, item_no, {_FIELDS} FROM j JOIN catalog_json_docs d USING (doc_id)
  UNION ALL SELECT platform, show_id, 'export', 0, NULL, line_id, 0, {_FIELDS} FROM l)
SELECT platform, show_id, source, {_FIELDS}, count(*) OVER (PARTITION BY platform, show_id) AS versions
FROM u WHERE show_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY platform, show_id ORDER BY seen DESC NULLS LAST, p DESC, id DESC, item_no DESC) = 1
"""
