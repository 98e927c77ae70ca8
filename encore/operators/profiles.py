"""Listener profiles: tidying and joining them to plays and sessions.

Plays are aggregated per listener before they meet the profiles, so the join
sees one row per listener (or per listener and track) however much a single
listener plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import top_k_per_group

# Age bands for session statistics: (label, lowest age, highest age).
AGE_BANDS = [("13-17", 13, 17), ("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
             ("45-54", 45, 54), ("55+", 55, 100)]


def _strip(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def listeners_cleanup(listeners: DataFrame) -> DataFrame:
    """Comparable profile values, with impossible ones set to null and flagged.

    gender: trimmed, lower-cased, kept if 'm' or 'f'. age: kept from 13 to 100.
    country: trimmed with inner white-space runs made one space, case kept;
    country_key: its lower-case form. suspect: a given value was set to null.
    """
    gender_in = F.lower(_strip("gender"))
    gender = F.when(gender_in.isin("m", "f"), gender_in)
    age = F.when(F.col("age").between(13, 100), F.col("age"))
    country_in = F.regexp_replace(_strip("country"), r"\s+", " ")
    country = F.when(country_in != "", country_in)
    given = {
        "gender": F.col("gender").isNotNull() & (_strip("gender") != ""),
        "age": F.col("age").isNotNull(),
        "country": F.col("country").isNotNull() & (_strip("country") != ""),
    }
    suspect = ((given["gender"] & gender.isNull()) | (given["age"] & age.isNull())
               | (given["country"] & country.isNull()))
    return listeners.select("user_id", gender.alias("gender"), age.cast("int").alias("age"),
                            country.alias("country"), F.lower(country).alias("country_key"),
                            "registered", suspect.alias("suspect"))


def country_key() -> F.Column:
    key = F.lower(_strip("country"))
    return F.when(key != "", key)


def top_tracks_by_country(plays: DataFrame, listeners: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks among the listeners of each country."""
    per_user = plays.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n"))
    countries = listeners.select("user_id", country_key().alias("country_key")).where(
        F.col("country_key").isNotNull())
    per_country = (per_user.join(countries, "user_id")
                   .groupBy("country_key", "track_id").agg(F.sum("n").alias("plays")))
    ranked = top_k_per_group(per_country, ["country_key"], k, [F.desc("plays"), F.asc("track_id")])
    return ranked.select("country_key", "rank", "track_id", "plays")


def age_band() -> F.Column:
    band = F.lit("unknown")
    for label, lo, hi in reversed(AGE_BANDS):
        band = F.when(F.col("age").between(lo, hi), F.lit(label)).otherwise(band)
    return band


def session_size_by_age_band(summary: DataFrame, listeners: DataFrame) -> DataFrame:
    """Listeners, sessions, plays and mean session size per age band."""
    per_user = summary.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"),
                                              F.sum("plays").alias("plays"))
    ages = listeners.select("user_id", "age")
    return (per_user.join(ages, "user_id", "left")
            .groupBy(age_band().alias("band"))
            .agg(F.count(F.lit(1)).alias("listeners"), F.sum("sessions").alias("sessions"),
                 F.sum("plays").alias("plays"))
            .withColumn("mean_session_plays", F.col("plays") / F.col("sessions")))


def plays_without_profile(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Listeners with valid plays but no profile row of exactly that id."""
    per_user = plays.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    return per_user.join(listeners.select("user_id"), "user_id", "left_anti")
