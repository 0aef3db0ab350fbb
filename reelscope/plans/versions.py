"""Jobs over the stored versions of titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators import history
from reelscope.operators import versions as ver
from reelscope.schema import VERSION_FIELDS
from reelscope.session import fresh_dir
from reelscope.sources import catalog

_FIELDS = ", ".join(VERSION_FIELDS)


def catalogue_current_state(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert every stored row into a current-state table and return the table.

    ``table`` defaults to a new folder under the work root; pass an existing
    table to merge into it (rows merged before are skipped).
    """
    table = table or fresh_dir(spark, "current_state")
    ver.upsert_current_state(catalog.titles(spark, data_dir), table)
    return ver.read_current_state(spark, table)


CATALOGUE_CURRENT_STATE_SQL = f"""
SELECT platform, show_id, record_id, loaded_at, {_FIELDS}, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY platform, show_id ORDER BY loaded_at DESC, record_id DESC) AS rn,
         count(*) OVER (PARTITION BY platform, show_id) AS versions
  FROM catalog_titles)
WHERE rn = 1
"""


def repeated_show_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ver.repeated_records(catalog.titles(spark, data_dir))


REPEATED_SHOW_RECORDS_SQL = f"""
SELECT platform, show_id, count(*) AS n_records, count(DISTINCT ({_FIELDS})) AS n_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM catalog_titles GROUP BY platform, show_id HAVING count(*) > 1
"""


def snapshot_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ver.snapshot_changes(catalog.titles(spark, data_dir))


SNAPSHOT_CHANGE_SUMMARY_SQL = f"""
WITH o AS (
  SELECT platform, CAST(loaded_at AS DATE) AS load_day,
         row_number() OVER w AS rn, ({_FIELDS}) AS v, lag(({_FIELDS})) OVER w AS pv
  FROM catalog_titles
  WINDOW w AS (PARTITION BY platform, show_id ORDER BY loaded_at, record_id))
SELECT platform, load_day,
       CASE WHEN rn = 1 THEN 'new' WHEN v IS NOT DISTINCT FROM pv THEN 'same' ELSE 'changed' END AS status,
       count(*) AS n
FROM o GROUP BY ALL
"""


def title_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every version of each title with the time it was valid, from a history table that takes later loads.

    ``table`` defaults to a new folder under the work root; pass an existing one to add to it.
    """
    table = table or fresh_dir(spark, "title_history")
    history.update_history(catalog.titles(spark, data_dir), table)
    return history.read_history(spark, table)


_CHANGED = ", ".join(f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER w THEN '{f}' END" for f in VERSION_FIELDS)

TITLE_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM catalog_titles
           QUALIFY row_number() OVER (PARTITION BY platform, show_id, loaded_at ORDER BY record_id DESC) = 1),
c AS (SELECT *, row_number() OVER w AS i, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
      FROM r WINDOW w AS (PARTITION BY platform, show_id ORDER BY loaded_at)),
v AS (SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to FROM c WHERE i = 1 OR len(changed) > 0
      WINDOW w AS (PARTITION BY platform, show_id ORDER BY loaded_at))
SELECT platform, show_id, version, loaded_at AS valid_from, valid_to,
       CASE WHEN version = 1 THEN [] ELSE changed END AS changed_fields, {_FIELDS}
FROM v
"""
