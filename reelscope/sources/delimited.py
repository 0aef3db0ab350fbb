"""``;``-delimited export lines: the raw line splitter and the typed import.

Lines are split at every ``;`` with no quote handling, the way the exports
were produced.  Two views exist:

* :func:`scan_lines` -- every non-blank line as twelve text fields, headers
  and short lines included (what a plain line splitter sees);
* :func:`import_lines` -- the typed titles table, with blank, header and short
  lines quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.text import digits_to_int, strip_one_cr
from reelscope.schema import DELIMITED_HEADER, TITLE_FIELDS
from reelscope.sources import tables

N_FIELDS = len(TITLE_FIELDS)

IMPORTED_COLUMNS = ["line_id", "platform", "file_name", "line_no"] + TITLE_FIELDS

IMPORTED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("platform", T.StringType()),
     T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(f, T.IntegerType() if f == "release_year" else T.StringType())
       for f in TITLE_FIELDS])

QUARANTINE_COLUMNS = ["line_id", "platform", "file_name", "line_no", "reason", "line"]


def _split(lines: DataFrame) -> DataFrame:
    clean = strip_one_cr("line")
    return lines.withColumn("_text", clean).withColumn("_parts", F.split(F.col("_text"), ";", -1))


def _field(i: int):
    part = F.get(F.col("_parts"), i)
    return F.when(part != "", part)


def scan_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line as twelve nullable text fields (short lines padded)."""
    split = _split(lines).where(F.col("_text") != "")
    return split.select("line_id", "platform",
                        *[_field(i).alias(f) for i, f in enumerate(TITLE_FIELDS)])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``: null for a title line, else blank, header or short."""
    split = _split(lines)
    reason = (F.when(F.trim(F.col("_text")) == "", "blank")
              .when(F.col("_text") == DELIMITED_HEADER, "header")
              .when(F.size("_parts") < N_FIELDS, "short"))
    return split.withColumn("reason", reason)


def _typed_fields() -> list[Column]:
    return [(digits_to_int(_field(i)) if f == "release_year" else _field(i)).alias(f) for i, f in enumerate(TITLE_FIELDS)]


def typed_titles(classified: DataFrame) -> DataFrame:
    """Typed title rows of the lines that passed classification."""
    return (classified.where(F.col("reason").isNull())
            .select("line_id", "platform", "file_name", "line_no", *_typed_fields()))


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def import_lines(lines: DataFrame, path: str, append: bool = False) -> None:
    """Load export lines into one table partitioned by kind (title or bad) and platform.

    Titles and quarantined lines are written together, so each line is read and split once.
    """
    classified = classify_lines(lines)
    bad = F.col("reason").isNotNull()
    rows = classified.select("line_id", "platform", "file_name", "line_no", *_typed_fields(), "reason",
                             F.when(bad, F.col("line")).alias("line"), F.when(bad, "bad").otherwise("title").alias("kind"))
    tables.write_titles(rows, path, append, ["kind", "platform"])


_STORED_SCHEMA = T.StructType(
    IMPORTED_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in ("reason", "line", "kind")])


def read_imported(spark: SparkSession, path: str) -> DataFrame:
    """The titles of an import."""
    return tables.read_back(spark, path, _STORED_SCHEMA).where("kind = 'title'").select(*IMPORTED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The blank, header and short lines of an import, with the reason."""
    return tables.read_back(spark, path, _STORED_SCHEMA).where("kind = 'bad'").select(*QUARANTINE_COLUMNS)


def year_text(lines: DataFrame) -> DataFrame:
    """The production-year piece (position 7) of every non-empty line, raw and as an integer."""
    split = _split(lines).where(F.col("_text") != "")
    text = F.get(F.col("_parts"), 7)
    return split.select("line_id", text.alias("year_text"), digits_to_int(text).alias("release_year"))
