"""Batch analyses of the delivery feed: resent plays, late deliveries and their effect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.plays import is_valid_play
from encore.operators.sessions import DEFAULT_GAP_MS, session_summary
from encore.sources.tables import PLAY_COLUMNS

LATE_AFTER_MS = 24 * 60 * 60 * 1000
LATE_REPORT_MS = 60 * 60 * 1000


def unique_deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery_id (repeated deliveries are identical rows)."""
    return feed.dropDuplicates(["delivery_id"])


def delay_ms() -> F.Column:
    """received_at minus ts in whole milliseconds, rounded toward negative infinity."""
    micros = F.unix_micros("received_at") - F.unix_micros("ts")
    return F.floor(micros / F.lit(1000)).cast("long")


def feed_resent_plays(feed: DataFrame) -> DataFrame:
    """Plays delivered under two or more delivery ids, with first and last arrival."""
    return (unique_deliveries(feed).groupBy(*PLAY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("deliveries") >= 2))


def late_scrobbles(feed: DataFrame, late_ms: int = LATE_REPORT_MS) -> DataFrame:
    """Deliveries more than ``late_ms`` after the play ('late') or before it ('ahead')."""
    d = unique_deliveries(feed).where(F.col("ts").isNotNull()).withColumn("delay_ms", delay_ms())
    kind = F.when(F.col("delay_ms") > late_ms, "late").when(F.col("delay_ms") < 0, "ahead")
    return (d.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("delivery_id", "user_id", "ts", "received_at", "delay_ms", "kind"))


def late_delivery_session_impact(feed: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                                 late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Sessions built with late deliveries that do not exist when late ones are dropped.

    Both builds share one dedup; each session of the full build carries its
    number of late deliveries.
    """
    micros = F.unix_micros("received_at") - F.unix_micros("ts")
    plays = (unique_deliveries(feed).where(is_valid_play())
             .select("user_id", "ts", (micros > F.lit(late_after_ms * 1000)).alias("late")))
    with_late = session_summary(plays, gap_ms, {"late_plays": F.col("late")})
    without = session_summary(plays.where(~F.col("late")), gap_ms).select(
        "user_id", "session_start", "session_end", "plays")
    return (with_late.join(without, ["user_id", "session_start", "session_end", "plays"], "left_anti")
            .select("user_id", "session_start", "session_end", "plays", "late_plays"))
