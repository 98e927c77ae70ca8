"""Tracks without a catalog id, looked up by the names other plays of the same song carry."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NAMES = ["track_name", "artist_id", "artist_name"]


@F.pandas_udf(StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """A name without outer white space, in upper case and composed form; blank ones become null."""
    plain = names.map(lambda n: n and unicodedata.normalize("NFC", n.strip().upper()), na_action="ignore")
    return plain.where(plain != "", None)


def _lookup_keys() -> tuple[Column, Column]:
    """How a song is looked up: by its artist's id where there is one, else by the artist's name."""
    by_id = F.col("artist_id").isNotNull()
    return by_id.alias("by_id"), F.when(by_id, F.col("artist_id")).otherwise(F.col("artist")).alias("artist_key")


def _comparable(names: DataFrame) -> DataFrame:
    """``track`` and ``artist``: the comparable forms of distinct (track_name, artist_id, artist_name)."""
    return names.withColumns({"track": comparable_name("track_name"), "artist": comparable_name("artist_name")})


def resolve_track_ids(log: DataFrame) -> DataFrame:
    """Give plays without a ``track_id`` the one id that the same song carries elsewhere in ``log``.

    Songs are the same if their names compare equal and so does the artist: by
    ``artist_id``, or by name for plays without one. A play keeps its null id
    if no id or several ids are found, or if a name it needs is blank. Ids
    found here never help to find others. Every row is kept.

    Names are made comparable once for each distinct spelling. Only plays
    without an id are joined, to the distinct names that were resolved.
    """
    songs = _comparable(log.where(F.col("track_id").isNotNull()).groupBy(*NAMES).agg(
        F.min("track_id").alias("first_id"), F.max("track_id").alias("last_id")))
    ways = F.explode(F.array(F.struct(F.lit(True).alias("by_id"), F.col("artist_id").alias("artist_key")),
                             F.struct(F.lit(False).alias("by_id"), F.col("artist").alias("artist_key")))).alias("way")
    ids = (songs.select("track", "first_id", "last_id", ways).where("track IS NOT NULL AND way.artist_key IS NOT NULL")
           .groupBy("track", "way.by_id", "way.artist_key").agg(F.min("first_id").alias("found_id"), F.max("last_id").alias("last_id"))
           .where(F.col("found_id") == F.col("last_id")).drop("last_id"))
    unnamed = log.where(F.col("track_id").isNull())
    asked = _comparable(unnamed.select(*NAMES).distinct()).select(*NAMES, "track", *_lookup_keys())
    found = asked.join(ids, ["track", "by_id", "artist_key"]).select(*[F.col(c).alias(f"_{c}") for c in NAMES], "found_id")
    same = F.lit(True)
    for c in NAMES:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    resolved = unnamed.join(found, same, "left").withColumn("track_id", F.col("found_id")).select(*log.columns)
    return log.where(F.col("track_id").isNotNull()).unionByName(resolved)
