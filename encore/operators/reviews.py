"""Summaries that dashboards and yearly reviews read as they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.plays import utc_date, utc_month
from encore.operators.sessions import DEFAULT_GAP_MS, session_summary


def listening_cube(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Plays and distinct listeners by month, country and artist, with every subtotal.

    ``by_month``, ``by_country`` and ``by_artist`` say which columns a row is
    broken down by; the others are null in it. Countries are trimmed and
    lower-cased.

    Plays are summed per listener first, once for each choice of month and
    artist. A listener then is one row of every total, so listeners are counted
    without keeping sets of them.
    """
    country = F.lower(F.trim("country"))
    homes = profiles.select("user_id", F.when(country != "", country).alias("country_key"))
    counted = (plays.groupBy("user_id", utc_month().alias("month"), "artist_id").agg(F.count(F.lit(1)).alias("plays"))
               .join(homes, "user_id", "left"))
    by = {"by_month": "month", "by_country": "country_key", "by_artist": "artist_id"}
    totals = []
    for chosen in (["month", "artist_id"], ["month"], ["artist_id"], []):
        of_listener = counted.groupBy("user_id", "country_key", *chosen).agg(F.sum("plays").alias("plays"))
        for columns in (chosen, [*chosen, "country_key"]):
            flags = [F.lit(c in columns).alias(name) for name, c in by.items()]
            values = [F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in by.values()]
            totals.append(of_listener.select(*flags, *values, "plays").groupBy(*by, *by.values())
                          .agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners")))
    return reduce(DataFrame.unionByName, totals)


def yearly_listener_review(plays: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Each listener's year: plays, tracks, favourites, artists heard for the first time and the longest session.

    Favourites are the most played; ties go to the smallest id. A session
    belongs to the year of its first play.
    """
    of_year = F.year(utc_date()).alias("year")

    def favourites(kind: str) -> DataFrame:
        item = f"{kind}_id"
        return (plays.where(F.col(item).isNotNull()).groupBy("user_id", of_year, item)
                .agg(F.count(F.lit(1)).alias("n"), F.min(f"{kind}_name").alias("name")))

    def top(kind: str) -> F.Column:
        return F.min(F.struct((-F.col("n")).alias("n"), F.col(f"{kind}_id").alias("id"), "name")).alias(kind)

    tracks = favourites("track").groupBy("user_id", "year").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("tracks"), top("track"))
    first_year = F.min("year").over(Window.partitionBy("user_id", "artist_id"))
    artists = favourites("artist").withColumn("is_new", F.col("year") == first_year).groupBy("user_id", "year").agg(
        F.count_if("is_new").alias("new_artists"), top("artist"))
    longest = session_summary(plays, gap_ms).groupBy("user_id", F.year(utc_date("session_start")).alias("year")).agg(
        F.max("plays").alias("longest"))
    return tracks.join(artists, ["user_id", "year"], "left").join(longest, ["user_id", "year"], "left").select(
        "user_id", "year", "plays", "tracks", F.col("track.id").alias("top_track_id"), F.col("track.name").alias("top_track_name"),
        F.col("artist.id").alias("top_artist_id"), F.col("artist.name").alias("top_artist_name"),
        F.coalesce("new_artists", F.lit(0)).alias("new_artists"), F.coalesce("longest", F.lit(0)).alias("longest_session_plays"))
