"""Counting and top-k rankings of tracks and sessions.

Top-k steps sort and limit in one place, so Spark plans them as a per-task
top-k followed by a merge of at most ``k`` rows per task. A ranked result with
a known row bound is broadcast to the join that uses it; past
``BROADCAST_MAX_ROWS`` the join is left to the planner (adaptive execution
still turns it into a broadcast when the measured size is small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is known to be small."""
    if max_rows is not None and max_rows <= BROADCAST_MAX_ROWS:
        return F.broadcast(df)
    return df


def _check_limit(name: str, value: int) -> None:
    if value < 0:
        raise ValueError(f"{name} must not be negative, got {value}")


def count_track_plays(plays: DataFrame, track: str = "track_id") -> DataFrame:
    """Plays per track, repeats and identical rows included: track_id, count."""
    return plays.groupBy(track).agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order, so the result is deterministic)."""
    _check_limit("k", k)
    return df.orderBy(*order).limit(k)


def top_tracks(counts: DataFrame, k: int = 10, with_rank: bool = False) -> DataFrame:
    """The ``k`` tracks with most plays, ties by track id as text."""
    top = top_k(counts, k, [F.desc("count"), F.asc("track_id")])
    if with_rank:
        rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("track_id")))
        top = top.select(rank.cast("int").alias("rank"), "track_id", "count")
    return top


def longest_sessions(summary: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` sessions with most plays; ties by user id, then session start."""
    return top_k(summary, n, [F.desc("plays"), F.asc("user_id"), F.asc("session_start_ms")])


def with_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of a small, already limited result from 1."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered in ``rank``.

    Callers pass pre-aggregated rows (one per group and item), so a group's
    size is its number of distinct items, never its raw rows.
    """
    _check_limit("k", k)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
