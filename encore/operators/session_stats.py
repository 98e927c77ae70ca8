"""Analyses over sessions: sizes, durations, per-listener views and rankings.

The functions take plays (``user_id, ts, track_id``) or the session summary
built from them (``sessions.session_summary``). Per-listener and per-session picks use
``max`` over a struct, which combines before the shuffle, instead of a window
over all of a listener's sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.plays import utc_date
from encore.session import checkpoint_dir
from encore.operators.ranking import longest_sessions, top_k, top_k_per_group, with_rank
from encore.operators.sessions import (DEFAULT_GAP_MS, WINDOW_SLICE_MS, consecutive_plays, play_slices, plays_in_sessions,
                                       session_summary, slice_sessions, slice_start)


def duration_ms() -> F.Column:
    return F.col("session_end_ms") - F.col("session_start_ms")


def session_durations(summary: DataFrame) -> DataFrame:
    """Every session with its elapsed milliseconds from first to last play."""
    return summary.select("user_id", "session_start", "session_end", "plays",
                          duration_ms().alias("duration_ms"))


def longest_sessions_by_duration(summary: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` sessions that lasted longest; ties by plays, user, start."""
    order = [F.desc("duration_ms"), F.desc("plays"), F.asc("user_id"), F.asc("session_start_ms")]
    top = top_k(summary.withColumn("duration_ms", duration_ms()), n, order)
    return with_rank(top, order).select("rank", "user_id", "session_start", "duration_ms", "plays")


def ranked_longest_sessions(summary: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` sessions with most plays, numbered from 1."""
    order = [F.desc("plays"), F.asc("user_id"), F.asc("session_start_ms")]
    return with_rank(longest_sessions(summary, n), order).select(
        "rank", "user_id", "session_start", "plays")


def user_session_stats(summary: DataFrame) -> DataFrame:
    """Per listener: sessions, plays, largest session and mean session size."""
    return (summary.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("plays").alias("plays"),
                 F.max("plays").alias("longest_session_plays"))
            .withColumn("mean_session_plays", F.col("plays") / F.col("sessions")))


def session_size_histogram(summary: DataFrame) -> DataFrame:
    """How many sessions have each number of plays."""
    return summary.groupBy("plays").agg(F.count(F.lit(1)).alias("sessions"))


def user_longest_session(summary: DataFrame) -> DataFrame:
    """Each listener's session with most plays, ties by the earliest start."""
    best = F.max(F.struct(F.col("plays"), (-F.col("session_start_ms")).alias("neg_start"),
                          F.col("session_start"), F.col("session_end"),
                          F.col("session_start_ms")))
    return (summary.groupBy("user_id").agg(best.alias("b"))
            .select("user_id", F.col("b.session_start_ms").alias("session_start_ms"),
                    F.col("b.session_start").alias("session_start"),
                    F.col("b.session_end").alias("session_end"),
                    F.col("b.plays").alias("plays")))


def top_tracks_in_user_longest_session(plays: DataFrame, k: int = 10, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Per listener, the ``k`` tracks played most in that listener's longest session."""
    chosen = user_longest_session(session_summary(plays, gap_ms))
    per_track = (plays_in_sessions(plays, chosen, gap_ms=gap_ms)
                 .groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("plays")))
    ranked = top_k_per_group(per_track, ["user_id"], k, [F.desc("plays"), F.asc("track_id")])
    return ranked.select("user_id", "rank", "track_id", "plays")


def hot_listeners(summary: DataFrame, min_session_plays: int = 200) -> DataFrame:
    """Listeners with a session of at least ``min_session_plays`` plays."""
    return (summary.groupBy("user_id")
            .agg(F.max("plays").alias("longest_session_plays"),
                 F.count(F.when(F.col("plays") >= min_session_plays, 1)).alias("long_sessions"),
                 F.sum("plays").alias("plays"))
            .where(F.col("long_sessions") > 0))


def suspected_hot_listeners(summary: DataFrame, min_session_plays: int = 200) -> DataFrame:
    """Hot listeners with their share of all valid plays."""
    total = summary.select(F.sum("plays")).scalar()
    return (hot_listeners(summary, min_session_plays)
            .withColumn("share", F.col("plays") / total)
            .select("user_id", "longest_session_plays", "long_sessions", "plays", "share"))


# Upper bounds (ms) of the idle-gap histogram buckets; gaps above the last go to 'more'.
IDLE_GAP_BOUNDS = [0, 1000, 60000, 300000, 1200000, 3600000, 86400000, 604800000]


def idle_gap_histogram(plays: DataFrame) -> DataFrame:
    """Count the idle times between consecutive plays: the first bound not exceeded, else 'more'."""
    label = F.lit("more")
    for bound in reversed(IDLE_GAP_BOUNDS):
        label = F.when(F.col("idle_ms") <= bound, F.lit(str(bound))).otherwise(label)
    counted = consecutive_plays(plays).groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("gaps"))
    spark = plays.sparkSession
    buckets = spark.createDataFrame([(str(b), i) for i, b in enumerate(IDLE_GAP_BOUNDS + ["more"])],
                                    "bucket string, ord int")
    return (F.broadcast(buckets).join(counted, "bucket", "left")
            .select("bucket", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "ord")
            .orderBy("ord").drop("ord"))


def session_size_quantiles(summary: DataFrame, probabilities: list[float],
                           accuracy: int = 10000) -> DataFrame:
    """Approximate session sizes at the given probabilities (Greenwald–Khanna sketch)."""
    q = F.percentile_approx("plays", probabilities, accuracy)
    spark = summary.sparkSession
    probs = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probabilities)], "i int, p double")
    values = summary.agg(q.alias("qs")).select(F.posexplode("qs").alias("i", "plays"))
    return (values.join(F.broadcast(probs), "i")
            .select("p", F.col("plays").cast("long").alias("plays")).orderBy("p"))


def sessions_by_gap(plays: DataFrame, gaps_ms: list[int]) -> DataFrame:
    """For each gap: sessions, largest session and single-play sessions.

    At gap 0 a time slice is a session. Other gaps under a minute start from
    the slices of the plays, and so does the first wider one. From there on, each
    level merges the sessions of the one before it, as sessions at a wider gap are
    unions of consecutive sessions at a narrower one. These levels are checkpointed
    to the shared checkpoint folder, each smaller than the last.
    """
    parts, wider = [], None
    for gap in sorted(set(gaps_ms)):
        level = play_slices(plays, gap) if wider is None else wider
        if gap > 0:
            level = (slice_sessions(level, gap).groupBy("user_id", F.col("session_start_ms").alias("start_ms"))
                     .agg(F.max("end_ms").alias("end_ms"), F.sum("plays").alias("plays")))
        if gap + 1 >= WINDOW_SLICE_MS:
            # a level is read twice, by its count and by the next one
            checkpoint_dir(level.sparkSession)
            level = wider = level.checkpoint(eager=True)
        parts.append(level.agg(F.count(F.lit(1)).alias("sessions"),
                               F.max("plays").alias("largest_session_plays"),
                               F.count(F.when(F.col("plays") == 1, 1)).alias("single_play_sessions"))
                     .select(F.lit(gap).cast("long").alias("gap_ms"), "sessions",
                             "largest_session_plays", "single_play_sessions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_listening(plays: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Per UTC day: plays, distinct listeners and sessions started that day."""
    days = (plays.groupBy(utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")))
    started = (session_summary(plays, gap_ms).groupBy(utc_date("session_start").alias("day"))
               .agg(F.count(F.lit(1)).alias("sessions_started")))
    return (days.join(started, "day", "left")
            .select("day", "plays", "listeners",
                    F.coalesce("sessions_started", F.lit(0)).cast("long").alias("sessions_started")))


def track_transitions(plays: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """How often each track directly follows another within a session."""
    return (consecutive_plays(plays).where(F.col("idle_ms") <= gap_ms)
            .groupBy(F.col("previous_track_id").alias("from_track_id"), F.col("track_id").alias("to_track_id"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def repeat_plays(plays: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Per track: immediate replays and the sessions holding at least one."""
    repeats = consecutive_plays(plays).where(
        (F.col("idle_ms") <= gap_ms) & (F.col("previous_track_id") == F.col("track_id")))
    sessions = slice_sessions(play_slices(plays, gap_ms), gap_ms).select("user_id", "slice_ms", "session_start_ms")
    per_session = (repeats.groupBy("track_id", "user_id", slice_start("ts", gap_ms + 1).alias("slice_ms"))
                   .agg(F.count(F.lit(1)).alias("n")).join(sessions, ["user_id", "slice_ms"])
                   .groupBy("track_id", "user_id", "session_start_ms").agg(F.sum("n").alias("n")))
    return (per_session.groupBy("track_id")
            .agg(F.sum("n").alias("repeats"), F.count(F.lit(1)).alias("sessions_with_repeat")))
