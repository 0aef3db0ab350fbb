"""Readers for the stored catalogue tables.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet``.  Readers are
lazy: Catalyst prunes the columns a job does not use and pushes its filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open a stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded collection: one row per stored title document."""
    return read_table(spark, data_dir, "catalog_titles")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the ``;``-delimited export files."""
    return read_table(spark, data_dir, "catalog_lines")


def json_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON feed documents."""
    return read_table(spark, data_dir, "catalog_json_docs")


def timing_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged run times of catalogue queries."""
    return read_table(spark, data_dir, "timing_samples")


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The social-issue topic dictionary."""
    return read_table(spark, data_dir, "topic_terms")
