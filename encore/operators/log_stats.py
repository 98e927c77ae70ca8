"""Analyses over plays that need no sessions: counts, calendars, quality checks, estimates."""

from __future__ import annotations

import math
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.plays import rebuilt_track_id, utc_date, utc_hour, utc_month, utc_weekday
from encore.operators.ranking import top_k_per_group
from encore.sources.tables import PLAY_COLUMNS

# Rows of the log that one task compares with each other.
ROWS_PER_TASK = 100_000


def top_tracks_per_group(plays: DataFrame, group: list[str], k: int, count_name: str = "plays") -> DataFrame:
    """The ``k`` most played tracks of every group, ties by track id.

    Plays are counted per (group, track) first, so the ranking window sees one
    row per distinct track of the group.
    """
    counted = plays.groupBy(*group, "track_id").agg(F.count(F.lit(1)).alias(count_name))
    return top_k_per_group(counted, group, k, [F.desc(count_name), F.asc("track_id")])


def monthly_top_tracks(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks of every UTC month."""
    ranked = top_tracks_per_group(plays.withColumn("month", utc_month("ts")), ["month"], k)
    return ranked.select("month", "rank", "track_id", "plays")


def top_tracks_per_user(plays: DataFrame, k: int = 10) -> DataFrame:
    """Each listener's ``k`` most played tracks."""
    return top_tracks_per_group(plays, ["user_id"], k).select("user_id", "rank", "track_id", "plays")


def hourly_play_profile(plays: DataFrame) -> DataFrame:
    """Plays and distinct listeners for each of the 168 weekday-hour cells (Monday = 1)."""
    cells = (plays.groupBy(utc_weekday("ts").alias("weekday"), utc_hour("ts").alias("hour"))
             .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")))
    spark = plays.sparkSession
    grid = spark.range(7 * 24).select((F.col("id") / 24 + 1).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    return (F.broadcast(grid).join(cells, ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
                    F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"))
            .orderBy("weekday", "hour"))


def artist_play_counts(log: DataFrame) -> DataFrame:
    """Per artist id: plays, distinct listeners and distinct non-null tracks.

    Counts rows with a user, a time and an artist id, whether or not the track
    id is known; names are ignored.
    """
    rows = log.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                     & F.col("artist_id").isNotNull())
    return rows.groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays"),
                                         F.countDistinct("user_id").alias("listeners"),
                                         F.countDistinct("track_id").alias("tracks"))


def first_and_last_play_per_user(plays: DataFrame) -> DataFrame:
    """Each listener's first and last play, plays, active UTC days and distinct tracks."""
    return plays.groupBy("user_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                        F.count(F.lit(1)).alias("plays"),
                                        F.countDistinct(utc_date("ts")).alias("active_days"),
                                        F.countDistinct("track_id").alias("tracks"))


def _copies(log: DataFrame, name: str) -> DataFrame:
    """Every different row of the log (nulls equal) with the number of its copies.

    Nearly all rows differ, so combining them before the shuffle would only
    fill the memory of the reading tasks. They are dealt out first, to as many
    tasks as keep each one's share the same on any log.
    """
    tasks = log.count() // ROWS_PER_TASK + log.sparkSession.sparkContext.defaultParallelism
    return log.select(*PLAY_COLUMNS).repartition(tasks, *PLAY_COLUMNS).groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias(name))


def exact_duplicate_plays(log: DataFrame) -> DataFrame:
    """Rows occurring more than once in all six columns (nulls equal), with their copies."""
    return _copies(log, "copies").where(F.col("copies") > 1)


def track_spelling_variants(valid_log: DataFrame) -> DataFrame:
    """Track ids seen with two or more (track_name, artist_id, artist_name) tuples."""
    tuples = (valid_log.groupBy("track_id", "track_name", "artist_id", "artist_name")
              .agg(F.count(F.lit(1)).alias("n")))
    return (tuples.groupBy("track_id")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("plays"))
            .where(F.col("spellings") >= 2))


def artist_name_variants(log: DataFrame) -> DataFrame:
    """Artist ids sent with two or more distinct names, the names sorted by code point."""
    named = log.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    per_name = named.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy("artist_id")
            .agg(F.sort_array(F.collect_list("artist_name")).alias("names"), F.sum("n").alias("rows"))
            .where(F.size("names") >= 2))


def inferred_id_collisions(log: DataFrame) -> DataFrame:
    """Rebuilt track ids reached from two or more distinct name tuples.

    Looks at rows lacking a track id but having a user and a time; a null part
    and an empty part count as the same.
    """
    rows = (log.where(F.col("track_id").isNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("inferred_id", rebuilt_track_id())
            .where(F.col("inferred_id").isNotNull()))
    parts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("track_name", "artist_id", "artist_name")]
    per_tuple = rows.groupBy("inferred_id", *parts).agg(F.count(F.lit(1)).alias("n"))
    return (per_tuple.groupBy("inferred_id")
            .agg(F.count(F.lit(1)).alias("tuples"), F.sum("n").alias("plays"))
            .where(F.col("tuples") >= 2))


QUALITY_CHECKS = ["null_user_id", "null_ts", "null_track_id", "null_artist_id", "null_artist_name",
                  "null_track_name", "blank_name", "incomplete", "extra_copy", "total"]


def play_log_quality_summary(log: DataFrame) -> DataFrame:
    """One row per defect check with the number of rows it flags.

    One grouping by all six columns gives both the copies and, weighted by
    the group sizes, every per-row check.
    """
    groups = _copies(log, "n")

    def weighted(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    def blank(c):
        return F.col(c).isNotNull() & (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") == "")

    checks = {
        "null_user_id": weighted(F.col("user_id").isNull()),
        "null_ts": weighted(F.col("ts").isNull()),
        "null_track_id": weighted(F.col("track_id").isNull()),
        "null_artist_id": weighted(F.col("artist_id").isNull()),
        "null_artist_name": weighted(F.col("artist_name").isNull()),
        "null_track_name": weighted(F.col("track_name").isNull()),
        "blank_name": weighted(blank("artist_name") | blank("track_name")),
        "incomplete": weighted(F.col("user_id").isNull() | F.col("ts").isNull() | F.col("track_id").isNull()),
        "extra_copy": F.sum(F.col("n") - 1),
        "total": F.sum("n"),
    }
    wide = groups.agg(*[F.coalesce(v, F.lit(0)).cast("long").alias(k) for k, v in checks.items()])
    stacked = ", ".join(f"'{k}', `{k}`" for k in QUALITY_CHECKS)
    return wide.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stacked}) as (check, rows)")


def enforce_quality(summary: DataFrame, max_shares: dict[str, float], fail: bool = True) -> dict[str, int]:
    """Stop (or warn) when a check flags more than its allowed share of all rows.

    ``summary`` is the ten-row result of ``play_log_quality_summary``; only
    those ten numbers reach the driver. Returns them as a dict.
    """
    counts = {r["check"]: int(r["rows"]) for r in summary.collect()}
    total = max(counts.get("total", 0), 1)
    breaches = [f"{c}: {counts[c]} of {counts['total']} rows"
                for c, share in max_shares.items() if counts.get(c, 0) > share * total]
    if breaches:
        message = "play log quality limits exceeded: " + "; ".join(breaches)
        if fail:
            raise ValueError(message)
        warnings.warn(message, stacklevel=2)
    return counts


def approx_distinct_per_group(plays: DataFrame, group: str, counted: str, name: str,
                              rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``counted`` values per ``group``.

    A relative standard deviation of 2 % keeps about 3 KB of registers per
    group and combines partially before the shuffle.
    """
    return plays.groupBy(group).agg(F.approx_count_distinct(counted, rsd).alias(name))


def _misra_gries(counters: int):
    """Per-partition Misra–Gries summary over Arrow batches of ``track_id``.

    Keeps at most ``counters`` counts (plus one batch's distinct ids while a
    batch is folded in); each reduction subtracts the (counters+1)-th largest
    count from all and drops those that reach zero.
    """
    import pandas as pd

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            counts = counts.add(pdf["track_id"].value_counts(), fill_value=0)
            if len(counts) > counters:
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"track_id": counts.index.astype(str), "c": counts.to_numpy(dtype="int64")})

    return summarize


def heavy_hitter_tracks(plays: DataFrame, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Tracks above ``share`` of all plays, found with mergeable Misra–Gries summaries.

    Every partition summarises its plays with at most ``ceil(1/error)``
    counters, so memory does not grow with the number of tracks; the
    summaries are added up and reduced once more the same way (Agarwal et al.,
    "Mergeable Summaries", 2012). Each estimate undercounts its track by at
    most ``error`` times the number of plays P, so reporting estimates above
    ``(share - error)·P`` returns every track above ``share·P`` and none below
    ``(share - error)·P``.
    """
    counters = int(math.ceil(1.0 / error))
    total = plays.select(F.count(F.lit(1))).scalar()
    partial = plays.select("track_id").mapInPandas(_misra_gries(counters), "track_id string, c long")
    summed = partial.groupBy("track_id").agg(F.sum("c").alias("c"))
    cut = summed.orderBy(F.desc("c")).limit(counters + 1).select(
        F.when(F.count(F.lit(1)) > counters, F.min("c")).otherwise(F.lit(0))).scalar()
    estimates = summed.select("track_id", (F.col("c") - cut).alias("est_count"))
    return estimates.where(F.col("est_count") > total * F.lit(share - error))
