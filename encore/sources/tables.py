"""Parquet tables of a play-log dataset.

A dataset folder holds one parquet file (or folder) per table, named
``<table>.parquet``. Columns are selected by the callers so that only the
needed ones are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAY_COLUMNS = ["user_id", "ts", "artist_id", "artist_name", "track_id", "track_name"]
PLAY_SCHEMA = ("user_id string, ts timestamp, artist_id string, artist_name string, "
               "track_id string, track_name string")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the dataset folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play log: user_id, ts, artist_id, artist_name, track_id, track_name."""
    return read_table(spark, tables_dir, "listens").select(*PLAY_COLUMNS)


def listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listener profiles: user_id, gender, age, country, registered."""
    return read_table(spark, tables_dir, "listeners")


def scrobble_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of plays: delivery_id, received_at and the six play columns."""
    return read_table(spark, tables_dir, "scrobble_feed")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw play-log lines: file_name, line_no, line."""
    return read_table(spark, tables_dir, "log_lines")
