"""Column lists and schemas of the title data model.

A title (film or series) is one row.  Every text field is nullable; the
production year is an integer.  ``cast`` is renamed ``cast_members`` because
``cast`` is an SQL keyword.
"""

from pyspark.sql import types as T

# The twelve fields of a title, in export-file order.
TITLE_FIELDS = ["show_id", "type", "title", "director", "cast_members", "country",
                "date_added", "release_year", "rating", "duration", "listed_in",
                "description"]

# The eleven descriptive fields (type through description) that make up a
# version of a stored title.
VERSION_FIELDS = TITLE_FIELDS[1:]

# Fields checked for completeness, in report order.
COMPLETENESS_FIELDS = VERSION_FIELDS

# Keys of a JSON title object as the feed writes them.
JSON_KEYS = ["show_id", "type", "title", "director", "cast", "country", "date_added",
             "release_year", "rating", "duration", "listed_in", "description"]

# Header line of a delimited export file.
DELIMITED_HEADER = ("show_id;type;title;director;cast;country;date_added;release_year;"
                    "rating;duration;listed_in;description")

# Every JSON value is read as text first, so that numbers and strings holding a
# year can both be checked by the same digits-only rule.
JSON_TITLE_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in JSON_KEYS])

# Output schema of an imported titles table (before source-specific keys).
IMPORTED_TITLE_SCHEMA = T.StructType(
    [T.StructField(f, T.IntegerType() if f == "release_year" else T.StringType(), True)
     for f in TITLE_FIELDS])

JSON_DOC_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType(), False),
    T.StructField("platform", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])
