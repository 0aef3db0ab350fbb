"""JSON feed documents: parsing, quarantine and the JSON import job.

A feed document body is one title object, an array of title objects (possibly
empty) or, when truncated, invalid JSON.  Bodies are parsed with
``from_json`` against a declared all-text schema wrapped in an array: Spark
reads a single object as a one-element array, an array of objects element by
element, and returns null for anything else.  The elements of a mixed array
are therefore read one by one.  Reading every value as
text lets one digits-only rule turn numbers (``2019``) and strings
(``" 2019"``) into a year while ``2019.0`` stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions.text import digits_to_int
from reelscope.schema import JSON_TITLE_SCHEMA, TITLE_FIELDS
from reelscope.sources import tables

PARSED = "_items"

IMPORTED_COLUMNS = ["doc_id", "item_no", "platform"] + TITLE_FIELDS

IMPORTED_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("item_no", T.IntegerType()),
     T.StructField("platform", T.StringType())]
    + [T.StructField(f, T.IntegerType() if f == "release_year" else T.StringType())
       for f in TITLE_FIELDS])

QUARANTINE_COLUMNS = ["doc_id", "platform", "file_name", "received_at", "reason"]


def _mixed_titles(body: Column, options: dict[str, str]) -> Column:
    """Title structs of an array that also holds other values; those are null."""
    elements = F.from_json(body, T.ArrayType(T.StringType()), options)
    kinds = F.transform(F.try_parse_json(body).try_cast("array<variant>"), F.schema_of_variant)
    # An array with a key twice in one object has no kinds; its elements are told apart by their text.
    is_object = lambda text, i: F.coalesce(F.get(kinds, i).startswith("OBJECT"), text.startswith("{"))
    return F.transform(elements, lambda text, i: F.when(is_object(text, i), F.from_json(text, JSON_TITLE_SCHEMA, options)))


def parse_items(body: str | Column) -> Column:
    """Array of title structs, null when the body is not one valid JSON value.

    Array elements keep their places: one that is not an object is null.  Spark's reader
    stops after the first complete value, so text behind it is found by reading the body as
    the first of two elements.  Valid values that are neither an object nor an array, such as
    ``null`` or ``5``, give an empty array.
    """
    col = F.col(body) if isinstance(body, str) else body
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), col, F.lit(',"end"]')), T.ArrayType(T.StringType()), strict)
    valid = (F.size(pair) == 2) & (F.get(pair, F.lit(1)) == "end")
    titles = F.from_json(col, T.ArrayType(JSON_TITLE_SCHEMA), strict)
    return F.when(valid, F.coalesce(titles, _mixed_titles(col, strict), F.array().cast(T.ArrayType(JSON_TITLE_SCHEMA))))


def with_items(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed items column to feed documents."""
    return docs.withColumn(PARSED, parse_items(body))


def title_columns(item: Column) -> list[Column]:
    """Typed title columns from a parsed item struct."""
    out = []
    for f in TITLE_FIELDS:
        key = "cast" if f == "cast_members" else f
        value = item.getField(key)
        out.append((digits_to_int(value) if f == "release_year" else value).alias(f))
    return out


def explode_titles(parsed: DataFrame) -> DataFrame:
    """One row per title object of each valid body, keyed by (doc_id, item_no)."""
    exploded = parsed.select("doc_id", "platform",
                             F.posexplode(F.col(PARSED)).alias("item_no", "_item")).where("_item is not null")
    return exploded.select("doc_id", F.col("item_no").cast("int").alias("item_no"),
                           "platform", *title_columns(F.col("_item")))


def bad_documents(parsed: DataFrame) -> DataFrame:
    """Documents whose body is not valid JSON, with the reason."""
    return (parsed.where(F.col(PARSED).isNull())
            .select("doc_id", "platform", "file_name", "received_at",
                    F.lit("invalid_json").alias("reason")))


def titles_from_docs(docs: DataFrame) -> DataFrame:
    """Typed titles of feed documents (no quarantine output)."""
    return explode_titles(with_items(docs))


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("platform", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType())])


def count_items(items: Column) -> Column:
    """Number of title objects of a parsed body; 0 for an invalid one."""
    return F.coalesce(F.size(F.array_compact(items)), F.lit(0))


def titles_and_bad(docs: DataFrame) -> DataFrame:
    """Titles and quarantined documents as one table with a ``kind`` column.

    One generator handles both: a valid body yields one row per title object
    (none for ``[]``), an invalid body yields a single ``bad`` row.  Every
    body is parsed once and both outputs are written together; readers
    select ``kind = 'title'`` or ``kind = 'bad'``.
    """
    parsed = with_items(docs)
    bad = F.col(PARSED).isNull()
    entries = F.when(bad, F.array(F.lit(None).cast(JSON_TITLE_SCHEMA))).otherwise(F.col(PARSED))
    rows = parsed.select("doc_id", "platform", "file_name", "received_at", bad.alias("_bad"),
                         F.posexplode(entries).alias("item_no", "_item")).where("_bad or _item is not null")
    is_bad = F.col("_bad")
    return rows.select(
        "doc_id", F.when(~is_bad, F.col("item_no")).cast("int").alias("item_no"), "platform",
        *title_columns(F.col("_item")),
        F.when(is_bad, F.col("file_name")).alias("file_name"),
        F.when(is_bad, F.col("received_at")).alias("received_at"),
        F.when(is_bad, F.lit("invalid_json")).alias("reason"),
        F.when(is_bad, "bad").otherwise("title").alias("kind"))


COMBINED_SCHEMA = T.StructType(
    IMPORTED_SCHEMA.fields
    + [T.StructField("file_name", T.StringType()), T.StructField("received_at", T.TimestampType()),
       T.StructField("reason", T.StringType()), T.StructField("kind", T.StringType())])


def import_json_documents(docs: DataFrame, path: str, append: bool = False) -> None:
    """Load feed documents into one table partitioned by kind (title or bad) and platform.

    Titles and quarantined documents are written together, so each body is read and parsed
    once.  Nothing is deduplicated: re-sent copies are loaded again.
    """
    tables.write_titles(titles_and_bad(docs), path, append, ["kind", "platform"])


def read_imported(spark: SparkSession, path: str) -> DataFrame:
    """The titles of an import."""
    return tables.read_back(spark, path, COMBINED_SCHEMA).where("kind = 'title'").select(*IMPORTED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The documents of an import whose body is not valid JSON."""
    return tables.read_back(spark, path, COMBINED_SCHEMA).where("kind = 'bad'").select(*QUARANTINE_COLUMNS)
