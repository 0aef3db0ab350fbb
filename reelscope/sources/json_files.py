"""JSON catalogue files: a file holds an array of title objects or one title object.

``spark.read.json`` with ``multiLine`` reads both shapes (an array file
gives one row per element).  Every value is read as text against a declared
schema, then typed with the same rules as the feed import.  A multi-line
JSON file cannot be split, so each file is one task: keep files moderate in
size (or use JSON Lines) and convert to Parquet once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.text import digits_to_int
from reelscope.schema import JSON_TITLE_SCHEMA, TITLE_FIELDS


def read_json_files(spark: SparkSession, path: str, platform: str | None = None) -> DataFrame:
    """Typed title rows of the JSON files at ``path`` (a file, folder or glob)."""
    raw = spark.read.schema(JSON_TITLE_SCHEMA).option("multiLine", "true").json(path)
    cols = []
    for f in TITLE_FIELDS:
        value = F.col("cast" if f == "cast_members" else f)
        cols.append((digits_to_int(value) if f == "release_year" else value).alias(f))
    out = raw.select(*cols)
    return out.withColumn("platform", F.lit(platform)) if platform is not None else out
