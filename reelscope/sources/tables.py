"""Writing titles tables and named results.

Tables are Parquet folders.  A titles table is partitioned by ``platform`` so
per-platform questions read only their platform's files (partition pruning).
Loading refuses to write into an existing table unless ``append`` is asked
for, because a second import would otherwise double every title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.sources import commits


def write_titles(df: DataFrame, path: str, append: bool = False,
                 partition_by: str | list[str] | None = "platform") -> None:
    """Write a titles table; fail if it exists unless ``append`` is set."""
    writer = df.write.mode("append" if append else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType,
              columns: list[str] | None = None) -> DataFrame:
    """Read a written table with its declared schema, columns in ``columns`` order.

    Declaring the schema keeps partition columns as text (no type inference
    from folder names).
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def materialize(df: DataFrame, folder: str, name: str, partition_by: str | None = None) -> DataFrame:
    """Store a result under a name, replacing earlier contents, and read it back.

    The catalogue view ``name`` always shows the latest result alone, so it is read with
    ``spark.table(name)``.  Each run writes a new version folder and then records it as the current
    one; readers of the name see only the latest recorded version, so the
    result is replaced without deleting anything and an interrupted run
    leaves the previous result in place.  The returned DataFrame reads the
    stored table, so the lineage of the computation is cut.
    """
    spark = df.sparkSession
    attempt = commits.new_attempt()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{folder}/v={attempt}")
    seq = 1 + max((r["seq"] for r in commits.records(spark, f"{folder}/_versions", _VERSIONS)),
                  default=0)
    commits.record(spark, f"{folder}/_versions", (seq, attempt), _VERSIONS)
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM parquet.`{folder}/v={attempt}`")
    return spark.table(f"`{name}`")


_VERSIONS = "seq long, attempt string"


def read_materialized(spark: SparkSession, folder: str, schema: T.StructType,
                      columns: list[str] | None = None) -> DataFrame:
    """The current version of a materialised result."""
    versions = commits.records(spark, f"{folder}/_versions", _VERSIONS)
    if not versions:
        raise ValueError(f"no result has been stored at {folder}")
    latest = max(versions, key=lambda r: (r["seq"], r["attempt"]))
    return read_back(spark, f"{folder}/v={latest['attempt']}", schema, columns)


def scan_titles(spark: SparkSession, path: str, schema: T.StructType,
                platform: str | None = None) -> DataFrame:
    """Open a stored, platform-partitioned titles table, optionally one platform only.

    The platform filter is a partition filter: only that platform's folders
    are listed and read.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.where(F.col("platform") == platform) if platform is not None else df
