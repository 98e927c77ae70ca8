"""Jobs that look for what the play log says about artists, tracks and listeners over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import monthly, names, reviews, sequences, similarity, tastes, trends
from encore.operators.cleaning import select_plays, valid_plays
from encore.operators.sessions import DEFAULT_GAP_MS, sessionize
from encore.plans.flagship import DEFAULT_SESSIONS, DEFAULT_TRACKS
from encore.sources import tables


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_plays(valid_plays(tables.listens(spark, tables_dir)))


def similar_artists(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every artist, the ``k`` artists whose listeners overlap most with its own."""
    heard = tables.listens(spark, tables_dir).where(F.col("ts").isNotNull()).select("artist_id", "user_id")
    return similarity.similar_items(heard, k).select(
        "artist_id", "rank", F.col("similar").alias("similar_artist_id"), F.col("common").alias("common_listeners"), "similarity")


def resolve_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play log, with missing track ids filled in where the same song carries one id elsewhere."""
    return names.resolve_track_ids(tables.listens(spark, tables_dir))


def recommendation_backtest(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SESSIONS, k: int = DEFAULT_TRACKS,
                            gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Whether tracks from a month's longest sessions reach next month's listeners better than its most played ones."""
    return monthly.recommendation_backtest(_plays(spark, tables_dir), n, k, gap_ms)


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listeners keep playing in the months after their first play, by month of first play."""
    return monthly.listener_retention(_plays(spark, tables_dir))


def trending_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a track was played far more than usual."""
    return trends.trending_tracks(_plays(spark, tables_dir))


def session_gap_from_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The idle gap that best parts pauses within a session from breaks between sessions."""
    return trends.session_gap_from_data(spark, _plays(spark, tables_dir))


def listening_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct listeners by month, country and artist, with every subtotal."""
    return reviews.listening_cube(valid_plays(tables.listens(spark, tables_dir)), tables.listeners(spark, tables_dir))


def yearly_listener_review(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Each listener's year in review: how much they played, their favourites, discoveries and longest session."""
    return reviews.yearly_listener_review(valid_plays(tables.listens(spark, tables_dir)), gap_ms)


def taste_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each listener's taste in artists stayed the same."""
    plays = tables.listens(spark, tables_dir).select("user_id", "ts", "artist_id")
    return tastes.taste_changes(plays.where("user_id IS NOT NULL AND ts IS NOT NULL AND artist_id IS NOT NULL"))


def frequent_track_sequences(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Tracks that at least 5 listeners, and 5 % of all, play in the same order within a session."""
    plays = _plays(spark, tables_dir)
    return sequences.frequent_sequences(sessionize(plays, gap_ms), log=plays)
