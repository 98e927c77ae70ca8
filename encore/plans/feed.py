"""Batch jobs over the ``scrobble_feed`` delivery table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import deliveries
from encore.operators.sessions import DEFAULT_GAP_MS
from encore.sources import tables


def feed_resent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays sent more than once under different delivery ids."""
    return deliveries.feed_resent_plays(tables.scrobble_feed(spark, tables_dir))


def late_scrobbles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that arrived over an hour after the play, or before it."""
    return deliveries.late_scrobbles(tables.scrobble_feed(spark, tables_dir))


def late_delivery_session_impact(spark: SparkSession, tables_dir: str,
                                 gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Sessions that change when late deliveries are taken in rather than dropped."""
    return deliveries.late_delivery_session_impact(tables.scrobble_feed(spark, tables_dir), gap_ms)
