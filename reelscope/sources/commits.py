"""Append-only commit records for jobs that write in attempts.

A job that may be interrupted writes each unit of work (an import batch, a
streaming micro-batch, a table version) into a new attempt folder and only
then appends one small record naming that attempt.  Readers use recorded
attempts only, so the partial output of an interrupted attempt is never
read, and nothing written earlier has to be deleted or overwritten.  The
records are bounded by the number of units (batches, micro-batches,
versions), so reading them on the driver is cheap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Row, SparkSession
from pyspark.sql.utils import AnalysisException


def new_attempt() -> str:
    """A fresh attempt id, unique across runs and machines."""
    return uuid.uuid4().hex


def record(spark: SparkSession, log: str, values: tuple, ddl: str) -> None:
    """Append one commit record (written after the attempt's data is complete)."""
    spark.createDataFrame([values], ddl).write.mode("append").json(log)


def records(spark: SparkSession, log: str, ddl: str) -> list[Row]:
    """All commit records of a log; empty when nothing was committed yet."""
    try:
        return spark.read.schema(ddl).json(log).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def first_attempts(rows: list[Row], unit: str) -> dict:
    """One committed attempt per unit (the least id when a unit was committed twice,
    which happens only when a replayed unit wrote the same rows again)."""
    chosen: dict = {}
    for r in rows:
        key = r[unit]
        if key not in chosen or r["attempt"] < chosen[key]:
            chosen[key] = r["attempt"]
    return chosen
