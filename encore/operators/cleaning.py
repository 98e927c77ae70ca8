"""Cleaning steps applied to a play log before sessions are built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.plays import is_valid_play, rebuilt_track_id


def infer_track_ids(log: DataFrame) -> DataFrame:
    """Fill a null ``track_id`` from the track name, artist id and artist name.

    Only a null id changes; every row and every other column is kept. Rebuilt
    ids can collide for different songs and are never linked to a real id.
    """
    return log.withColumn("track_id", F.coalesce(F.col("track_id"), rebuilt_track_id()))


def drop_incomplete_plays(log: DataFrame, user: str = "user_id", ts: str = "ts",
                          track: str = "track_id") -> DataFrame:
    """Keep rows with a user, a time and a track id; repeated rows all stay."""
    return log.where(is_valid_play(user, ts, track))


def select_plays(log: DataFrame, user: str = "user_id", ts: str = "ts",
                 track: str = "track_id") -> DataFrame:
    """Project any event table onto the three play columns ``user_id, ts, track_id``."""
    return log.select(F.col(user).alias("user_id"), F.col(ts).alias("ts"),
                      F.col(track).alias("track_id"))


def valid_plays(log: DataFrame, infer_ids: bool = False) -> DataFrame:
    """The plays the session jobs count, optionally after rebuilding missing ids."""
    if infer_ids:
        log = infer_track_ids(log)
    return drop_incomplete_plays(log)
