"""Loading jobs: the JSON feed and delimited imports, the resumable import and a
materialised result table.

Each job writes under the work root (``spark.checkpoint.dir``), in a new
folder per run unless a target is given, and returns the written table as
read back from storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import aggregates as agg
from reelscope.schema import DELIMITED_HEADER, TITLE_FIELDS
from reelscope.session import fresh_dir, named_dir
from reelscope.sources import catalog, delimited, json_feed, resumable, tables


def import_json_catalogue(spark: SparkSession, data_dir: str, target: str | None = None,
                          append: bool = False) -> DataFrame:
    """Load the JSON feed documents into a titles table, bad documents quarantined.

    Both are stored in ``<target>``, which ``json_feed.read_imported`` and
    ``json_feed.read_quarantine`` read; fails if it exists unless ``append`` is set.
    """
    target = target or fresh_dir(spark, "json_import")
    json_feed.import_json_documents(catalog.json_docs(spark, data_dir), target, append=append)
    return json_feed.read_imported(spark, target)


_JSON_FIELDS = []
for _f in TITLE_FIELDS:
    _key = "cast" if _f == "cast_members" else _f
    if _f == "release_year":
        _JSON_FIELDS.append(
            f"CASE WHEN regexp_full_match(trim(json_extract_string(o, '$.{_key}')), '[0-9]+') "
            f"THEN TRY_CAST(trim(json_extract_string(o, '$.{_key}')) AS INTEGER) END AS release_year")
    else:
        _JSON_FIELDS.append(f"json_extract_string(o, '$.{_key}') AS {_f}")

IMPORT_JSON_CATALOGUE_SQL = f"""
WITH d AS (SELECT doc_id, platform, body FROM catalog_json_docs WHERE json_valid(body)),
items AS (
  SELECT doc_id, platform, 0 AS item_no, CAST(body AS JSON) AS o FROM d WHERE json_type(body) = 'OBJECT'
  UNION ALL
  SELECT doc_id, platform, CAST(i AS INTEGER) AS item_no, json_extract(body, '$[' || i || ']') AS o
  FROM d, range(0, CAST(json_array_length(body) AS BIGINT)) r(i)
  WHERE json_type(body) = 'ARRAY' AND json_type(body, '$[' || i || ']') = 'OBJECT')
SELECT doc_id, CAST(item_no AS INTEGER) AS item_no, platform, {", ".join(_JSON_FIELDS)} FROM items
"""


def import_delimited_catalogue(spark: SparkSession, data_dir: str, target: str | None = None,
                               append: bool = False) -> DataFrame:
    """Load the delimited export lines into a titles table, quarantining blank,
    header and short lines with their reason."""
    target = target or fresh_dir(spark, "delimited_import")
    delimited.import_lines(catalog.lines(spark, data_dir), target, append=append)
    return delimited.read_imported(spark, target)


_DELIM_FIELDS = []
for _i, _f in enumerate(TITLE_FIELDS):
    if _f == "release_year":
        _DELIM_FIELDS.append(
            f"CASE WHEN regexp_full_match(trim(p[{_i + 1}]), '[0-9]+') "
            f"THEN TRY_CAST(trim(p[{_i + 1}]) AS INTEGER) END AS release_year")
    else:
        _DELIM_FIELDS.append(f"nullif(p[{_i + 1}], '') AS {_f}")

IMPORT_DELIMITED_CATALOGUE_SQL = f"""
WITH l AS (
  SELECT line_id, platform, file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM catalog_lines),
s AS (SELECT *, string_split(t, ';') AS p FROM l)
SELECT line_id, platform, file_name, line_no, {", ".join(_DELIM_FIELDS)}
FROM s WHERE trim(t) <> '' AND t <> '{DELIMITED_HEADER}' AND len(p) >= 12
"""


def resume_json_import(spark: SparkSession, data_dir: str, target: str | None = None,
                       unit: str = "4weeks", max_batches: int | None = None) -> DataFrame:
    """Resumable JSON import: run (or resume) the batches and return the committed titles.

    Calling it again with the same ``target`` continues after the last
    committed batch; the result equals :func:`import_json_catalogue`.
    """
    target = target or fresh_dir(spark, "json_import_resumable")
    resumable.run_import(catalog.json_docs(spark, data_dir), target, unit, max_batches)
    return resumable.read_titles(spark, target)


def director_credit_materialize(spark: SparkSession, data_dir: str,
                                name: str | None = None) -> DataFrame:
    """Titles per whole director credit, stored under ``name`` (replacing earlier
    contents) and read back from the stored table.

    The default name is derived from ``data_dir``, so rerunning on the same
    catalogue replaces its result while other catalogues keep theirs.
    """
    if name is None:
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        name = f"director_credits_{digest}"
    counts = agg.count_by(catalog.titles(spark, data_dir), ["director"])
    return tables.materialize(counts, named_dir(spark, "results", name), name)


DIRECTOR_CREDIT_MATERIALIZE_SQL = """
SELECT platform, director, count(*) AS n FROM catalog_titles GROUP BY platform, director
"""

