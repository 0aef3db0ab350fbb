"""Session helpers: a tuned session builder and the shared work folder.

Jobs that write tables (imports, materialised results, streaming sinks and
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage (HDFS, object
store) on a cluster; only a local-mode session without the setting gets a
private temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "reelscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for catalogue jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    runtime; skew-join splitting protects the hot keys a catalogue has (the
    blank director, the largest country).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # iterative jobs checkpoint every few rounds; drop the files of
               # checkpoints that are no longer referenced
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints this library writes.

    Read from ``spark.checkpoint.dir``.  When it is unset, a local-mode
    session gets a fresh temporary folder (and the setting is filled in);
    any other session must be configured, because a machine-local folder is
    invisible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="reelscope-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared work folder, setting it up if needed.

    A reliable checkpoint writes the rows to ``spark.checkpoint.dir`` and cuts
    the lineage, so a lost executor does not force recomputation from the
    source (a local checkpoint would be lost with the executor).
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/reelscope/checkpoints")
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under the work root and read back.

    For large intermediate tables: compressed, read by column and in parts of bounded size, which a checkpoint is not.
    """
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/reelscope/{purpose}/{uuid.uuid4().hex}"


def named_dir(spark: SparkSession, purpose: str, name: str) -> str:
    """A stable folder path under the work root, reused by later runs.

    The name must be a plain folder name, so a job that replaces a named
    result can only ever touch its own folder under the work root.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"result name {name!r} must be letters, digits, '_', '.' or '-'")
    return f"{work_root(spark)}/reelscope/{purpose}/{name}"
