"""History of titles: every version with the time it was valid.

A version can only be placed among rows that came earlier or later, also unchanged ones: if
a title was loaded twice in the same form and an edited version between the two arrives
late, the old form holds again afterwards.  The table therefore keeps all loaded rows and
rebuilds the versions of the titles that a load touches.  Loads may come in any order and
may be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.operators.versions import KEY
from reelscope.schema import VERSION_FIELDS
from reelscope.sources import commits

ROW_COLUMNS = [*KEY, "loaded_at", "record_id", *VERSION_FIELDS]
HISTORY_COLUMNS = [*KEY, "version", "valid_from", "valid_to", "changed_fields", *VERSION_FIELDS]
_COMMITS = "version long, attempt string"


def versions_of(rows: DataFrame) -> DataFrame:
    """The versions of each title in loading order; of rows loaded at one time the last record counts."""
    fields = F.struct(*VERSION_FIELDS)
    loads = rows.groupBy(*KEY, "loaded_at").agg(F.max_by(fields, "record_id").alias("now"))
    order = Window.partitionBy(*KEY).orderBy("loaded_at")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"now.{f}").eqNullSafe(F.col(f"before.{f}")), f) for f in VERSION_FIELDS]))
    starts = (loads.withColumn("before", F.lag("now").over(order)).withColumn("first", F.col("before").isNull())
              .withColumn("changed", changed).where(F.col("first") | (F.size("changed") > 0)))
    return starts.select(
        *KEY, F.row_number().over(order).cast("long").alias("version"), F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(order).alias("valid_to"),
        F.when(F.col("first"), F.array().cast("array<string>")).otherwise(F.col("changed")).alias("changed_fields"), "now.*")


def _parts(spark: SparkSession, table: str) -> list[str]:
    """The ``v=.../attempt=...`` folders of the committed loads, oldest first."""
    done = commits.first_attempts(commits.records(spark, f"{table}/_commits", _COMMITS), "version")
    return [f"v={v}/attempt={done[v]}" for v in sorted(done)]


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The versions after the latest committed load."""
    return spark.read.parquet(f"{table}/history/{_parts(spark, table)[-1]}").select(*HISTORY_COLUMNS)


def update_history(rows: DataFrame, table: str) -> None:
    """Add stored rows to the history at ``table``, each at its time.

    The rows and the new history go to a new attempt folder, which is then recorded; an
    interrupted load leaves the earlier history in place.
    """
    spark = rows.sparkSession
    parts = _parts(spark, table)
    target = f"v={len(parts) + 1}/attempt={commits.new_attempt()}"
    rows.select(*ROW_COLUMNS).write.mode("errorifexists").parquet(f"{table}/rows/{target}")
    added = spark.read.parquet(f"{table}/rows/{target}").select(*ROW_COLUMNS)
    touched = added.select(*KEY).distinct()
    history = versions_of(added)
    if parts:
        earlier = spark.read.parquet(*[f"{table}/rows/{p}" for p in parts]).select(*ROW_COLUMNS)
        history = (versions_of(earlier.join(touched, KEY, "left_semi").unionByName(added))
                   .unionByName(read_history(spark, table).join(touched, KEY, "left_anti")))
    history.write.mode("errorifexists").parquet(f"{table}/history/{target}")
    commits.record(spark, f"{table}/_commits", (len(parts) + 1, target.rpartition("=")[2]), _COMMITS)
