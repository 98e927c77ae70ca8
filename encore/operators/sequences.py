"""Sequences of tracks that many listeners play in the same order within a session."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.plays import epoch_millis
from encore.operators.numbering import numbered, sent_whole, with_values
from encore.session import checkpoint_dir

SESSION = ["user_id", "session_no"]


def _busiest(spans: DataFrame, most: int) -> tuple[DataFrame, int]:
    """At most ``most`` listeners whose sessions hold the most pairs of tracks, and their number.

    Listeners are counted by the power of two of their pairs; only these few counts reach the driver.
    """
    tracks = spans.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("tracks"))
    sizes = tracks.groupBy("user_id").agg(F.floor(F.log2(F.sum(F.col("tracks") * F.col("tracks")))).alias("size"))
    number, least = 0, 64
    for size, listeners in sizes.groupBy("size").count().orderBy(F.desc("size")).collect():
        if number + listeners > most:
            break
        number, least = number + listeners, size
    return sizes.where(F.col("size") >= least).select("user_id"), number


def _pairs(spans: DataFrame) -> DataFrame:
    """Pairs of tracks that a session has in this order: the session, ``track``, ``next_track`` and ``ms``, the first time of ``track``.

    All pairs of a listener are made in one task, so it takes listeners whose sessions end.
    """
    sessions = (spans.repartition("user_id").groupBy(*SESSION)
                .agg(F.collect_list(F.struct("track_id", "first_ms", "last_ms")).alias("heard")))
    return (sessions.select(*SESSION, "heard", F.explode("heard").alias("a")).select(*SESSION, "a", F.explode("heard").alias("b"))
            .where("a.first_ms < b.last_ms")
            .select(*SESSION, F.col("a.track_id").alias("track"), F.col("b.track_id").alias("next_track"), F.col("a.first_ms").alias("ms")))


def _first_round(spans: DataFrame, need: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of tracks that may have ``need`` listeners, asked of the sessions that may hold them, as ``_continued`` takes them.

    The few listeners with the longest sessions are left out when pairs are
    counted: a pair with ``need`` listeners has the rest of them among the
    others. So the pairs of a session that never ends are not listed; it is
    asked for the pairs found among the others. Each task counts the
    listeners of a pair before it is shuffled.
    """
    busiest, number = _busiest(spans, need // 2)
    busiest = busiest.checkpoint()
    pairs = _pairs(spans.join(F.broadcast(busiest), "user_id", "left_anti"))
    found = (pairs.select("user_id", "track", "next_track").distinct().groupBy("track", "next_track")
             .agg(F.count(F.lit(1)).alias("listeners")).where(F.col("listeners") >= need - number)
             .select("track", "next_track").checkpoint())
    found = sent_whole(found)
    long = (spans.join(F.broadcast(busiest), "user_id", "left_semi")
            .select(*SESSION, F.col("track_id").alias("track"), F.col("first_ms").alias("ms")).join(found, "track"))
    short = pairs.join(found, ["track", "next_track"])
    return long.unionByName(short).select(*SESSION, F.col("next_track").alias("track_id"), "ms", F.array("track").alias("tracks"))


def _continued(asked: DataFrame, heard: DataFrame) -> DataFrame:
    """Sessions that go on from the sequence ``tracks``, complete at ``ms``, with ``track_id``, and the earliest time they do."""
    plays = heard.select(*SESSION, "track_id", "ms", F.lit(None).cast("array<int>").alias("tracks"))
    later = (Window.partitionBy(*SESSION, "track_id").orderBy(-F.col("ms"))
             .rangeBetween(Window.unboundedPreceding, -1))
    next_ms = F.min(F.when(F.col("tracks").isNull(), F.col("ms"))).over(later)
    return (plays.unionByName(asked).withColumn("next_ms", next_ms)
            .where(F.col("tracks").isNotNull() & F.col("next_ms").isNotNull())
            .select(*SESSION, F.array_append("tracks", F.col("track_id")).alias("tracks"), F.col("next_ms").alias("ms")))


def frequent_sequences(plays: DataFrame, least_listeners: int = 5, least_percent: int = 5, log: DataFrame | None = None) -> DataFrame:
    """Sequences of two or more tracks that enough listeners play in this order within a session: tracks, listeners.

    ``plays`` has user_id, session_no, ts and track_id. Each track comes at a
    later millisecond than the one before; others may lie between. Enough are
    ``least_listeners`` and ``least_percent`` of all listeners. ``log`` may
    give the same plays without their sessions, which are quicker to count.

    Sequences grow by one track a round. A session keeps one row for each
    frequent sequence it holds, with the earliest time it is complete, and a
    sequence is tried with a next track only in sessions that hold a frequent
    one of the same length, made of all but its first track and the next one. The rounds end with the longest frequent sequence.
    Tracks go by short numbers until then.
    """
    checkpoint_dir(plays.sparkSession)
    log = plays if log is None else log
    listeners = log.agg(F.countDistinct("user_id")).first()[0]
    need = max(least_listeners, -(-listeners * least_percent // 100), 1)
    common = log.groupBy("track_id").agg(F.countDistinct("user_id").alias("n")).where(F.col("n") >= need)
    numbers = numbered(common, "track_id").checkpoint()
    heard = (plays.join(sent_whole(numbers), "track_id")
             .select(*SESSION, F.col("number").alias("track_id"), epoch_millis("ts").alias("ms")).distinct().checkpoint())
    spans = heard.groupBy(*SESSION, "track_id").agg(F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"))
    asked, found = _first_round(spans, need), []
    while True:
        longer = _continued(asked, heard).checkpoint()
        frequent = (longer.select("user_id", "tracks").distinct().groupBy("tracks").agg(F.count(F.lit(1)).alias("listeners"))
                    .where(F.col("listeners") >= need).checkpoint())
        found.append(frequent)
        if frequent.isEmpty():
            return with_values(reduce(DataFrame.unionByName, found), "tracks", numbers, "track_id")
        size = len(found)
        held = longer.join(sent_whole(frequent), "tracks", "left_semi")
        ends = held.select(*SESSION, F.slice("tracks", 1, size).alias("shared"), F.element_at("tracks", -1).alias("track_id"))
        asked = (held.select(*SESSION, "ms", "tracks", F.slice("tracks", 2, size).alias("shared")).join(ends, [*SESSION, "shared"])
                 .select(*SESSION, "track_id", "ms", "tracks"))
