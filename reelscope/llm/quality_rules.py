"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Every measure is an expression of built-in functions over the whole text, so the filter
runs inside the scan stage with no shuffle and no Python.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "it", "that", "for", "with", "by", "as", "are", "was", "be", "on",
              "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "dans", "pour", "par", "sur", "au",
              "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "ein", "eine", "auf", "für", "im", "des",
              "el", "los", "las", "del", "y", "en", "con", "por", "se", "es", "una", "como", "no", "su")

#: (rule, SQL expression of the measured value, least, most); None leaves a side open.  Ratios are per word or per line.
RULES = (
    ("mean_word_length", "word_chars / n_words", 2.0, 14.0),
    ("symbols_per_word", "n_symbols / n_words", None, 0.1),
    ("stop_words_per_word", "n_stop_words / n_words", 0.05, None),
    ("repeated_lines", "n_dup_lines / n_lines", None, 0.3),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered_words(hashes: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once, in O(n log n)."""
    def count(ranked: Column) -> Column:
        same = lambda entry, at: F.coalesce(F.get(ranked, at)["hash"] == entry["hash"], F.lit(False))
        repeated = F.filter(ranked, lambda entry, i: same(entry, i - 1) | same(entry, i + 1))
        places = F.sort_array(F.transform(repeated, lambda entry: entry["place"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-REPEAT_WINDOW).alias("last"))
        step = lambda done, place: F.struct(
            (done["words"] + F.least(F.lit(REPEAT_WINDOW), place - done["last"])).alias("words"), place.alias("last"))
        return F.aggregate(places, start, step, lambda done: done["words"])
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ranked, count))


def _word_measures(words: Column) -> Column:
    size = F.size(words)
    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashed: F.transform(
        F.sequence(F.lit(1), size - (REPEAT_WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashed, i, REPEAT_WINDOW))))
    return F.struct(
        size.cast("long").alias("n_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        F.when(size > REPEAT_WINDOW, _let(windows, _covered_words)).otherwise(0).cast("long").alias("n_repeat_words"))


def measure_quality(docs: DataFrame) -> DataFrame:
    """Measures, failed rules and verdict for every document.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_lines, n_stop_words, failed_rules) per input row.  ``base_failed``
    marks texts of fewer than 20 words and those where windows of eight words found more
    than once cover over 30 % of the words.  A null or blank text has no words and fails.
    Other input columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    long_size = lambda c: F.size(c).cast("long")
    measured = docs.select(
        "doc_id", _let(words, _word_measures).alias("w"),
        _let(lines, lambda x: F.struct(long_size(x).alias("n_lines"), (long_size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
        F.char_length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    flat = measured.select("doc_id", "w.*", "l.*", "word_chars", "n_symbols")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    passes = {name: reduce(and_, [F.expr(value) >= F.lit(least)] * (least is not None) + [F.expr(value) <= F.lit(most)] * (most is not None))
              for name, value, least, most in RULES}
    has_words = F.col("n_words") > 0
    failed = F.when(has_words, F.filter(F.array(*[F.when(~ok, F.lit(name)) for name, ok in passes.items()]),
                                        lambda name: name.isNotNull())).otherwise(F.array(F.lit("no_words")))
    return (flat.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        base_failed.alias("base_failed"), "n_lines", "n_stop_words", failed.alias("failed_rules"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
                    "n_lines", "n_stop_words", "failed_rules"))
