"""Stored versions of titles: current state, repeated records, snapshot changes.

A title is keyed by (platform, show_id); it can be stored several times,
as identical re-imports or as edited versions from later snapshots.

:func:`upsert_current_state` maintains a current-state table: one row per
key holding the latest version (by ``loaded_at``, then ``record_id``) and the
number of stored versions.  The merge is idempotent and independent of
batch order: a ledger of merged ``record_id`` values makes rows that were
already merged a no-op, and combining two partial states (greater version,
summed counts) is associative and commutative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.schema import VERSION_FIELDS
from reelscope.session import reliable_checkpoint
from reelscope.sources import commits

KEY = ["platform", "show_id"]
STATE_COLUMNS = KEY + ["record_id", "loaded_at"] + VERSION_FIELDS + ["versions"]


def _order_key(prefix: str = "") -> F.Column:
    return F.struct(F.col(prefix + "loaded_at"), F.col(prefix + "record_id"))


def collapse_versions(rows: DataFrame, fields: Sequence[str] = VERSION_FIELDS) -> DataFrame:
    """One row per key: ``fields`` of the latest version and the number of rows.

    ``max_by`` and ``count`` have partial aggregation, so a key holding a
    large share of the rows is reduced per task before the shuffle.
    """
    latest = F.max_by(F.struct("record_id", "loaded_at", *fields), _order_key())
    return (rows.groupBy(*KEY).agg(latest.alias("_cur"), F.count(F.lit(1)).alias("versions"))
            .select(*KEY, "_cur.*", "versions"))


def current_state(rows: DataFrame) -> DataFrame:
    """The current state of a set of stored rows, computed in one aggregate."""
    return collapse_versions(rows).select(*STATE_COLUMNS)


def current_titles(rows: DataFrame, *fields: str) -> DataFrame:
    """The current version of each title, reading and shuffling only ``fields``."""
    return collapse_versions(rows, fields).select(*KEY, *fields)


def _combine(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two states: the later version wins, version counts add up."""
    o = old.select(*KEY, F.struct(*[c for c in STATE_COLUMNS if c not in KEY]).alias("o"))
    n = new.select(*KEY, F.struct(*[c for c in STATE_COLUMNS if c not in KEY]).alias("n"))
    j = o.join(n, KEY, "full_outer")
    newer = F.col("o").isNull() | (
        F.col("n").isNotNull()
        & (F.struct(F.col("n.loaded_at"), F.col("n.record_id"))
           > F.struct(F.col("o.loaded_at"), F.col("o.record_id"))))
    pick = F.when(newer, F.col("n")).otherwise(F.col("o"))
    versions = F.coalesce(F.col("o.versions"), F.lit(0)) + F.coalesce(F.col("n.versions"), F.lit(0))
    return (j.select(*KEY, pick.alias("_cur"), versions.alias("_versions"))
            .select(*KEY, *[F.col(f"_cur.{c}").alias(c) for c in STATE_COLUMNS[2:-1]],
                    F.col("_versions").cast("long").alias("versions")))


_COMMITS = "version long, attempt string"


def _committed(spark: SparkSession, table: str) -> dict[int, str]:
    return commits.first_attempts(commits.records(spark, f"{table}/_commits", _COMMITS), "version")


def read_current_state(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest committed state of a current-state table, or None if it has none."""
    done = _committed(spark, table)
    if not done:
        return None
    v = max(done)
    return spark.read.parquet(f"{table}/state/v={v}/attempt={done[v]}").select(*STATE_COLUMNS)


def upsert_current_state(rows: DataFrame, table: str) -> int:
    """Merge stored rows into the current-state table at ``table``; return its version.

    A ``record_id`` must not occur twice in ``rows``.
    Rows whose ``record_id`` was merged before are skipped, so rerunning a
    merge on the same input leaves the table unchanged (no new version).
    Each merge writes the new state and its ledger entries into a new attempt
    folder and then appends a commit record; only committed versions are
    read, so a merge interrupted part-way leaves the previous version in
    place and nothing is overwritten.
    """
    spark = rows.sparkSession
    done = _committed(spark, table)
    version = max(done, default=0)
    if version:
        keys = [f"{v}/{a}" for v, a in done.items()]
        ledger = (spark.read.schema("record_id long, platform string, show_id string, "
                                    "v long, attempt string").parquet(f"{table}/ledger")
                  .where(F.concat_ws("/", F.col("v").cast("string"), F.col("attempt")).isin(keys)))
        fresh = rows.join(ledger.select("record_id"), "record_id", "left_anti")
    else:
        fresh = rows
    if fresh.isEmpty():
        return version
    state = current_state(fresh)
    if version:
        state = _combine(read_current_state(spark, table), state)
    nxt = version + 1
    attempt = commits.new_attempt()
    state.write.mode("errorifexists").parquet(f"{table}/state/v={nxt}/attempt={attempt}")
    (fresh.select("record_id", *KEY).write.mode("errorifexists")
     .parquet(f"{table}/ledger/v={nxt}/attempt={attempt}"))
    commits.record(spark, f"{table}/_commits", (nxt, attempt), _COMMITS)
    return nxt


def repeated_records(rows: DataFrame) -> DataFrame:
    """Keys stored more than once: rows, distinct versions and the load times spanned.

    Distinct versions compare the eleven fields with null equal to null;
    Spark plans the distinct count as a two-level aggregate keyed by
    (key, version), which spreads a hot key over many tasks.
    """
    version = F.struct(*VERSION_FIELDS)
    return (rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct(version).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
        .where(F.col("n_records") > 1))


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def snapshot_changes(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per platform and load day: rows that are new, unchanged re-imports or changed versions.

    Each row is compared with the previous row of its key in
    (loaded_at, record_id) order.  A window partitioned by the key would put
    a key holding a large share of the rows into one task, so the rows are
    range-partitioned on the full order (key, loaded_at, record_id) instead:
    a hot key is spread over several partitions.  Within a partition the
    previous row comes from a window over the partition; the first row of a
    partition takes the last row of the nearest non-empty earlier partition,
    found in a table with one row per partition.  Range bounds are sampled anew each
    time a plan runs, so the partitioned rows are checkpointed before they are used twice;
    a digest stands for the compared fields.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in KEY + ["loaded_at", "record_id"]]
    version = F.sha2(F.to_json(F.struct(*VERSION_FIELDS), {"ignoreNullFields": "false"}), 256)
    item = F.struct(F.struct(*KEY).alias("key"), version.alias("version"))
    ranged = reliable_checkpoint(rows.select(*KEY, "loaded_at", "record_id", item.alias("item"))
              .repartitionByRange(n, *order)
              .withColumn("part", F.spark_partition_id())
              .select("part", "platform", "loaded_at", "record_id", "item"))
    w = Window.partitionBy("part").orderBy(F.col("item.key"), F.col("loaded_at"), F.col("record_id"))
    within = ranged.select("part", "platform", "loaded_at", "record_id", "item",
                           F.lag("item").over(w).alias("prev"),
                           (F.row_number().over(w) == 1).alias("first"))
    lasts = (ranged.groupBy("part")
             .agg(F.max_by("item", F.struct(F.col("item.key"), F.col("loaded_at"), F.col("record_id")))
                  .alias("last")))
    carried = lasts.select("part", F.lag("last").over(Window.orderBy("part")).alias("carried"))
    resolved = (within.join(carried, "part", "left")
                .select("platform", "loaded_at", "item",
                        F.when(F.col("first"), F.col("carried")).otherwise(F.col("prev")).alias("before")))
    same_key = F.col("before").isNotNull() & (F.col("before.key") == F.col("item.key"))
    status = (F.when(~same_key, "new")
              .when(F.col("item.version").eqNullSafe(F.col("before.version")), "same")
              .otherwise("changed"))
    return (resolved.select("platform", utc_day("loaded_at").alias("load_day"), status.alias("status"))
            .groupBy("platform", "load_day", "status").agg(F.count(F.lit(1)).alias("n")))
