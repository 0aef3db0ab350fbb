"""Works that both platforms offer, found despite differences in spelling.

Two texts that differ in few characters share a piece: cut the shorter one into one piece more
than the characters that may differ, and at least one piece occurs unchanged in the longer one, near
its own place.  Titles are therefore joined on such pieces, and only pairs that share one are compared.
Many titles share a common word, so the join itself drops pairs whose letter pairs differ too much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.unicode import plain_text
from reelscope.operators.versions import current_titles
from reelscope.plans.current import clean_titles
from reelscope.schema import VERSION_FIELDS
from reelscope.session import fresh_dir, reliable_checkpoint
from reelscope.sources import catalog

_NAME_BREAK = "\x01"
#: Stand for a missing director of one side; no name holds the break.
_NONE_IN_A, _NONE_IN_B = f"{_NAME_BREAK}a", f"{_NAME_BREAK}b"


def _signed(texts: DataFrame, percent: int, place: str) -> DataFrame:
    """The text at each ``place``, for rows of text, edits and piece.

    A piece is as wide as the shortest text with that many edits allows; without edits it is the whole text.
    """
    width = f"(ceil(100 * edits / {percent}) - edits) div (edits + 1)"
    return texts.selectExpr("text", "year", "size", "marks", "edits", "piece",
                            f"if(edits = 0, text, substr(text, cast({width} * piece + {place} + 1 AS int), cast({width} AS int))) AS part")


def _pieces(texts: DataFrame, percent: int) -> DataFrame:
    """The pieces of each text, once for every number of edits that a partner of its length or more allows."""
    most = f"floor(floor(size * 100 / {100 - percent}) * {percent} / 100)"
    edits = texts.selectExpr("*", f"explode(sequence(floor(size * {percent} / 100), {most})) AS edits")
    return _signed(edits.selectExpr("*", "explode(sequence(0L, edits)) AS piece"), percent, "0")


def _places(texts: DataFrame, percent: int) -> DataFrame:
    """What each text holds where a piece of a shorter partner may lie.

    Take the first piece up to which there are no more edits than pieces before it.  It is unchanged, has moved by at most its
    number, and at most the other edits come after it.
    """
    pieces = texts.selectExpr("*", f"floor(size * {percent} / 100) AS edits").selectExpr("*", "explode(sequence(0L, edits)) AS piece")
    moved = pieces.selectExpr("*", "explode(sequence(-least(piece, edits - piece), piece)) AS moved")
    return _signed(moved, percent, "moved")


def _marks(text: str) -> F.Column:
    """One bit for each pair of neighbouring characters, of 64 by hash; an edit changes at most four bits."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text) - 1, F.lit(1))), lambda i: F.substring(text, i, F.lit(2)))
    return F.aggregate(pairs, F.lit(0).cast("long"),
                       lambda bits, pair: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(pair), F.lit(64)))))


def similar_texts(left: DataFrame, right: DataFrame, percent: int = 15, years: int = 1) -> DataFrame:
    """All pairs of (text, year) rows of two tables with at most ``percent`` edits per 100 characters.

    Edits are inserted, deleted or replaced characters, measured against the longer text; the years differ by
    at most ``years``.  Returns text_a, year_a, text_b, year_b and edits.
    """
    sized = [t.select("text", F.col("year").cast("long").alias("year")).distinct()
             .select("*", F.char_length("text").cast("long").alias("size"), _marks("text").alias("marks")) for t in (left, right)]
    on, found = ["edits", "piece", "part", "year"], []
    for short, long, x, y in ((*sized, "a", "b"), (*sized[::-1], "b", "a")):
        named = lambda t, s: [F.col(c).alias(f"{c}_{s}") for c in ("text", "year", "size", "marks")]
        near = F.explode(F.sequence(F.col("year") - years, F.col("year") + years))
        pieces = _pieces(short, percent).select(*on[:-1], *named(short, x), near.alias("year"))
        places = _places(long, percent).select(*on, *named(long, y))
        allowed = F.floor(F.col(f"size_{y}") * percent / 100)
        may_match = ((F.col(f"size_{x}") <= F.col(f"size_{y}")) & (F.col(f"size_{y}") - F.col(f"size_{x}") <= allowed)
                     & (F.bit_count(F.col("marks_a").bitwiseXOR(F.col("marks_b"))) <= 4 * allowed))
        # The planner can't foresee how many places there are, so it may not send them to every task.
        found.append(pieces.join(places.hint("merge"), on).where(may_match)
                     .select("text_a", "year_a", "text_b", "year_b", F.call_function("levenshtein", F.col("text_a"), F.col("text_b"), allowed.cast("int")).alias("edits"))
                     .where("edits >= 0"))
    return found[0].union(found[1]).distinct()


def _only_best(pairs: DataFrame, side: str, other: str) -> DataFrame:
    """The best partner of each group of equal titles on one side, if no second title is as good."""
    return (pairs.groupBy(side, "similarity", "apart").agg(F.sum(f"n_{other}").alias("n"), F.min(other).alias(other))
            .groupBy(side).agg(F.max_by(F.struct("n", other), F.struct("similarity", -F.col("apart"))).alias("best"))
            .where("best.n = 1").select(side, f"best.{other}"))


def link_shared_titles(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the links between titles of both platforms that are the same work, one row per link.

    Titles are compared without case, accents and repeated blanks.  Two may be linked if at most 15 in 100 characters
    differ, they are at most a year apart, no type or director speaks against it, and each is the other's only best
    partner.  Titles that agree in all of this are compared as one, so a frequent title costs no more than a rare one.
    """
    titles = (clean_titles(current_titles(catalog.titles(spark, data_dir), *VERSION_FIELDS))
              .where("title is not null and release_year is not null and platform in ('aurora', 'borealis')"))
    names = F.transform(F.split(plain_text(F.array_join("directors", _NAME_BREAK)), _NAME_BREAK), F.trim)
    rows = titles.select("platform", "show_id", "title", plain_text(F.col("title")).alias("text"), F.col("release_year").cast("long").alias("year"),
                         "type", F.array_sort(F.array_distinct(F.filter(names, lambda d: d != ""))).alias("directors"))
    groups = reliable_checkpoint(
        rows.where("text != ''").groupBy("platform", "text", "year", "type", "directors")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("show_id", "title")).alias("work")))
    a, b = (groups.where(F.col("platform") == p).select(*[F.col(c).alias(f"{c}_{s}") for c in groups.columns if c != "platform"],
                                                        F.col("work.show_id").alias(s))
            for p, s in (("aurora", "a"), ("borealis", "b")))
    alike = similar_texts(*(groups.where(F.col("platform") == p) for p in ("aurora", "borealis")))
    # Two titles share an entry here exactly if they share a director or one has none, so others of a frequent title never meet.
    known = lambda side: F.size(f"directors_{side}") > 0
    a = a.withColumn("person", F.explode(F.when(known("a"), F.array_append("directors_a", F.lit(_NONE_IN_B)))
                                         .otherwise(F.array(F.lit(_NONE_IN_A), F.lit(_NONE_IN_B))))).drop("directors_a")
    b = b.withColumn("person", F.explode(F.when(known("b"), F.array_append("directors_b", F.lit(_NONE_IN_A)))
                                         .otherwise(F.array(F.lit(_NONE_IN_B))))).drop("directors_b")
    pairs = (alike.join(a, ["text_a", "year_a"]).join(b, ["text_b", "year_b", "person"])
             .where(F.coalesce(F.col("type_a") == F.col("type_b"), F.lit(True))).dropDuplicates(["a", "b"])
             .select("a", "b", "n_a", "n_b", "work_a", "work_b", F.abs(F.col("year_a") - F.col("year_b")).alias("apart"),
                     (1 - F.col("edits") / F.greatest(F.char_length("text_a"), F.char_length("text_b"))).alias("similarity")))
    pairs = reliable_checkpoint(pairs)
    target = target or fresh_dir(spark, "shared_titles")
    (pairs.join(_only_best(pairs, "a", "b"), ["a", "b"]).join(_only_best(pairs, "b", "a"), ["a", "b"])
     .select(F.col("a").alias("show_id_aurora"), F.col("b").alias("show_id_borealis"), F.col("work_a.title").alias("title_aurora"),
             F.col("work_b.title").alias("title_borealis"), "similarity").write.parquet(target))
    return spark.read.parquet(target)
