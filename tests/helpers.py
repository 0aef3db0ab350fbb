"""Builders of small made-up tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

TITLE_SCHEMA = ("record_id long, platform string, show_id string, type string, title string, "
                "director string, cast_members string, country string, date_added string, "
                "release_year int, rating string, duration string, listed_in string, "
                "description string, loaded_at timestamp, source_file string")

_FIELDS = [f.split()[0] for f in TITLE_SCHEMA.split(", ")]

BASE_TIME = dt.datetime(2026, 1, 15, 12, 0, 0)


def title_rows(specs: list[dict]) -> list[tuple]:
    """Fill made-up title rows: every field not given gets a plain default."""
    rows = []
    for i, spec in enumerate(specs, start=1):
        row = {"record_id": i, "platform": "aurora", "show_id": f"s{i}", "type": "Movie",
               "title": f"Title {i}", "director": None, "cast_members": None, "country": None,
               "date_added": None, "release_year": 2020, "rating": "PG", "duration": "90 min",
               "listed_in": None, "description": None,
               "loaded_at": BASE_TIME + dt.timedelta(minutes=i), "source_file": "f.json"}
        row.update(spec)
        rows.append(tuple(row[f] for f in _FIELDS))
    return rows


def write_titles(spark: SparkSession, folder: str, specs: list[dict]) -> str:
    spark.createDataFrame(title_rows(specs), TITLE_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/catalog_titles.parquet")
    return folder


def write_table(spark: SparkSession, folder: str, name: str, rows: list[tuple], schema: str) -> str:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
