"""Listening sessions: split each listener's plays at idle gaps.

A session is a run of one listener's plays, ordered by time cut to whole
milliseconds, in which no play comes more than ``gap_ms`` after the previous
one. Plays exactly one gap apart share a session, and plays at equal times
always do.

How the work is spread
----------------------
A window over all of a listener's plays would send them to one task, and one
listener (a player that never stops) can hold a large share of the log.
Instead time is cut into slices of ``gap_ms + 1`` milliseconds. Two plays in
one slice are never more than the gap apart, so a slice never splits, and all
that sessions need of it is its first time, last time and number of plays:

1. ``play_slices`` aggregates the plays per listener and slice. Spark combines
   them before the shuffle, so a hot listener costs one row per slice and task.
2. ``slice_sessions`` joins neighbouring slices into sessions.
3. ``session_summary`` sums the slices of each session. Plays are never
   shuffled on this way.

Steps that need single plays look their slice up (``sessionize``), or compare
neighbouring plays (``consecutive_plays``), and shuffle the plays once.
``assign_sessions`` handles intervals of any length (stored sessions plus new
plays, as the incremental and streaming jobs need).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.plays import epoch_millis

DEFAULT_GAP_MS = 20 * 60 * 1000
DEFAULT_BUCKET_MS = 60 * 60 * 1000
# A listener has few slices of at least this width for one window; narrower
# ones can be as many as the plays and take the way of ``assign_sessions``.
WINDOW_SLICE_MS = 60 * 1000
# Chosen sessions up to this number are broadcast to the plays.
BROADCAST_SESSIONS = 1000

_B = "time_bucket"


def _check_gap(gap_ms: int) -> None:
    if gap_ms < 0:
        raise ValueError(f"gap_ms must not be negative, got {gap_ms}")


def assign_sessions(items: DataFrame, gap_ms: int = DEFAULT_GAP_MS, key: str = "user_id",
                    start: str = "start_ms", end: str = "end_ms",
                    bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Group time intervals ``[start, end]`` (epoch ms) of each ``key`` into sessions.

    An item opens a session when it starts more than ``gap_ms`` after the
    latest end of all the key's earlier items. Adds ``session_start_ms`` (the
    start of the session's first item) and ``session_no`` (1 for the key's
    first session). ``key`` and ``start`` must not be null.
    """
    _check_gap(gap_ms)
    if bucket_ms <= 0:
        raise ValueError("bucket_ms must be positive")
    x = items.withColumn(_B, F.floor(F.col(start) / F.lit(bucket_ms)).cast("long"))
    by_key = Window.partitionBy(key).orderBy(_B)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)

    # 1. latest end reached in the key's earlier slices
    carried_end = (x.groupBy(key, _B).agg(F.max(end).alias("_slice_end"))
                   .withColumn("_carry_end", F.max("_slice_end").over(earlier))
                   .select(key, _B, "_carry_end"))
    y = x.join(carried_end, [key, _B])

    # 2. flag session starts inside each slice
    in_slice = Window.partitionBy(key, _B).orderBy(start, end)
    prev_end = F.greatest(F.max(end).over(in_slice.rowsBetween(Window.unboundedPreceding, -1)),
                          F.col("_carry_end"))
    y = (y.withColumn("_prev_end", prev_end)
          .withColumn("_opens", F.col("_prev_end").isNull()
                      | ((F.col(start) - F.col("_prev_end")) > F.lit(gap_ms))))
    upto = in_slice.rowsBetween(Window.unboundedPreceding, 0)
    y = (y.withColumn("_run_start", F.max(F.when(F.col("_opens"), F.col(start))).over(upto))
          .withColumn("_run_no", F.sum(F.col("_opens").cast("long")).over(upto)))

    # 3. carry the open session's start and the session count across slices
    carried = (y.groupBy(key, _B)
               .agg(F.max(F.when(F.col("_opens"), F.col(start))).alias("_last_start"),
                    F.sum(F.col("_opens").cast("long")).alias("_n_opened"))
               .withColumn("_carry_start", F.last("_last_start", ignorenulls=True).over(earlier))
               .withColumn("_opened_before", F.coalesce(F.sum("_n_opened").over(earlier), F.lit(0)))
               .select(key, _B, "_carry_start", "_opened_before"))
    z = y.join(carried, [key, _B])
    return (z.withColumn("session_start_ms", F.coalesce(F.col("_run_start"), F.col("_carry_start")))
             .withColumn("session_no", F.col("_opened_before") + F.col("_run_no"))
             .drop(_B, "_carry_end", "_prev_end", "_opens", "_run_start", "_run_no", "_carry_start",
                   "_opened_before"))


def slice_start(ts: str | Column, width_ms: int) -> Column:
    """The start (epoch ms) of the time slice of ``width_ms`` that an instant falls in."""
    ms = epoch_millis(ts)
    return ms - F.pmod(ms, F.lit(width_ms).cast("long"))


def play_slices(plays: DataFrame, gap_ms: int = DEFAULT_GAP_MS, counts: dict[str, Column] | None = None) -> DataFrame:
    """One row per listener and slice of ``gap_ms + 1`` milliseconds, from plays with a user and a time.

    Columns: user_id, slice_ms, first_ts, last_ts, start_ms, end_ms, plays, and
    for each of ``counts`` the number of plays that meet its condition.
    """
    _check_gap(gap_ms)
    extra = [F.count(F.when(condition, 1)).alias(name) for name, condition in (counts or {}).items()]
    return (plays.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("user_id", slice_start("ts", gap_ms + 1).alias("slice_ms"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("plays"), *extra)
            .withColumn("start_ms", epoch_millis("first_ts"))
            .withColumn("end_ms", epoch_millis("last_ts")))


def slice_sessions(slices: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Add ``session_start_ms`` and ``session_no`` (1 for a listener's first session) to ``play_slices``.

    Sessions can stand in for slices, also where they overlap: all it reads is ``user_id, start_ms, end_ms``.
    """
    if gap_ms + 1 < WINDOW_SLICE_MS:
        return assign_sessions(slices, gap_ms)
    by_user = Window.partitionBy("user_id").orderBy("start_ms")
    upto = by_user.rowsBetween(Window.unboundedPreceding, 0)
    previous_end = F.max("end_ms").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    opens = previous_end.isNull() | ((F.col("start_ms") - previous_end) > F.lit(gap_ms))
    return (slices.withColumn("_opens", opens)
            .withColumn("session_start_ms", F.max(F.when(F.col("_opens"), F.col("start_ms"))).over(upto))
            .withColumn("session_no", F.sum(F.col("_opens").cast("long")).over(upto))
            .drop("_opens"))


def session_summary(plays: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                    counts: dict[str, Column] | None = None) -> DataFrame:
    """One row per session, without play lists.

    Columns: user_id, session_start_ms, session_no, session_start, session_end,
    session_end_ms, plays, and the ``counts`` of ``play_slices``.
    """
    return (slice_sessions(play_slices(plays, gap_ms, counts), gap_ms)
            .groupBy("user_id", "session_start_ms")
            .agg(F.min("session_no").alias("session_no"),
                 F.min("first_ts").alias("session_start"),
                 F.max("last_ts").alias("session_end"),
                 F.max("end_ms").alias("session_end_ms"),
                 F.sum("plays").alias("plays"),
                 *[F.sum(name).alias(name) for name in counts or {}]))


def sessionize(plays: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Mark every play with its session.

    Adds ``session_start_ms`` and ``session_no`` to plays with a user and a
    time; all other columns pass through. Each play looks up its time slice.
    """
    slices = slice_sessions(play_slices(plays, gap_ms), gap_ms).select(
        "user_id", "slice_ms", "session_start_ms", "session_no")
    return (plays.withColumn("slice_ms", slice_start("ts", gap_ms + 1))
            .join(slices, ["user_id", "slice_ms"]).drop("slice_ms"))


def build_sessions(plays: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """One row per session: user_id, session_start, session_end, plays, tracks.

    ``tracks`` holds one track id per play as an unordered bag; this is the
    only session output that materialises a session's plays in one row.
    """
    return (sessionize(plays, gap_ms).groupBy("user_id", "session_start_ms")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("plays"), F.collect_list("track_id").alias("tracks"))
            .select("user_id", "session_start", "session_end", "plays", "tracks"))


def plays_in_sessions(plays: DataFrame, chosen: DataFrame, max_sessions: int | None = None,
                      gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """The plays of the chosen sessions (user_id, session_start, session_end), with ``session_start`` added.

    Up to ``BROADCAST_SESSIONS`` sessions go to every task as they are, and
    the plays are filtered where they are read. More sessions, or an unknown
    number, are joined by listener and time slice.
    """
    chosen = chosen.select(F.col("user_id").alias("_user"), "session_start", F.col("session_end").alias("_end"))
    inside = (F.col("user_id") == F.col("_user")) & F.col("ts").between(F.col("session_start"), F.col("_end"))
    if max_sessions is not None and max_sessions <= BROADCAST_SESSIONS:
        return plays.join(F.broadcast(chosen), inside).drop("_user", "_end")
    width = gap_ms + 1
    every_slice = F.sequence(slice_start("session_start", width), slice_start("_end", width),
                             F.lit(width).cast("long"))
    return (plays.withColumn("_slice", slice_start("ts", width))
            .join(chosen.withColumn("_of", F.explode(every_slice)), inside & (F.col("_slice") == F.col("_of")))
            .drop("_user", "_end", "_slice", "_of"))


def user_history(plays: DataFrame) -> DataFrame:
    """Each listener's plays as one list of (ts, track_id), sorted by time then track.

    The list holds every play of the listener, so this view is meant for
    inspection of single listeners; the session jobs never build it.
    """
    return (plays.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("ts", "track_id"))).alias("plays")))


def consecutive_plays(plays: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Every play that has an earlier one of its listener, beside that one.

    Plays are ordered by time, equal times by track id. Columns: user_id, ts,
    track_id, previous_track_id and idle_ms, the time between the two plays;
    both stand in one session when ``idle_ms`` is at most the session gap.
    Pairs inside an hour come from a window over the listener's hour, pairs
    across hours from the first and last play of each hour.
    """
    play = F.struct("ts", "track_id")
    x = plays.select("user_id", play.alias("_play"), slice_start("ts", bucket_ms).alias(_B))
    inside = x.select("user_id", "_play", F.lag("_play").over(
        Window.partitionBy("user_id", _B).orderBy("_play")).alias("_previous"))
    across = (x.groupBy("user_id", _B).agg(F.min("_play").alias("_play"), F.max("_play").alias("_last"))
              .select("user_id", "_play", F.lag("_last").over(
                  Window.partitionBy("user_id").orderBy(_B)).alias("_previous")))
    return (inside.unionByName(across).where(F.col("_previous").isNotNull())
            .select("user_id", "_play.ts", "_play.track_id",
                    F.col("_previous.track_id").alias("previous_track_id"),
                    (epoch_millis("_play.ts") - epoch_millis("_previous.ts")).alias("idle_ms")))
