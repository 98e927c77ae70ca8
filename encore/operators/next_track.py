"""The next track of a session, predicted from the tracks heard just before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.plays import epoch_millis
from encore.operators.ranking import top_k_per_group
from encore.operators.sessions import DEFAULT_GAP_MS
from encore.session import checkpoint_dir

DEPTH = 2
SLICE_GAPS = 18
# Weights tried for the shorter run, from "follow the longer run" to "hardly ever".
WEIGHTS = tuple(4.0 ** i for i in range(-1, 11))


def recent_tracks(plays: DataFrame, gap_ms: int = DEFAULT_GAP_MS, depth: int = DEPTH) -> DataFrame:
    """Every play with up to ``depth`` tracks heard before it in its session: user_id, ts, track_id, recent.

    ``recent`` has the latest track last. Plays at one time are ordered by
    track id. Time is cut into slices of many gaps; the plays at the end of a
    slice are seen from the next one too, so no task gets all plays of a
    listener who never stops.
    """
    width = max(SLICE_GAPS, depth + 1) * (gap_ms + 1)
    ms = epoch_millis("ts")
    own = F.floor(ms / F.lit(width))
    follows = F.pmod(ms, F.lit(width)) >= width - depth * (gap_ms + 1)
    seen = (plays.select("user_id", "ts", "track_id", own.alias("own"),
                         F.explode(F.when(follows, F.array(own, own + 1)).otherwise(F.array(own))).alias("slice")))
    order = Window.partitionBy("user_id", "slice").orderBy("ts", "track_id")
    near, recent = F.lit(True), F.array().cast(f"array<{dict(plays.dtypes)['track_id']}>")
    later = F.col("ts")
    for back in range(1, depth + 1):
        seen = seen.withColumn(f"ts_{back}", F.lag("ts", back).over(order)).withColumn(f"track_{back}", F.lag("track_id", back).over(order))
        near = near & F.coalesce(epoch_millis(later) - epoch_millis(f"ts_{back}") <= gap_ms, F.lit(False))
        recent = F.when(near, F.array_prepend(recent, F.col(f"track_{back}"))).otherwise(recent)
        later = F.col(f"ts_{back}")
    return seen.withColumn("recent", recent).where("slice = own").select("user_id", "ts", "track_id", "recent")


def _last(tracks: str, n: int) -> Column:
    """The last ``n`` of an array of tracks."""
    return F.slice(tracks, -n, n) if n else F.slice(tracks, 1, 0)


def _best_weight(known: DataFrame, weights: tuple[float, ...]) -> float:
    """The weight of the shorter runs under which each play is likeliest, judged by all plays but itself."""
    if len(weights) == 1:
        return weights[0]
    fits = [F.sum(F.col("n") * F.ln((F.col("n") - 1 + w * F.col("kinds") * F.col("p")) / (F.col("times") - 1 + w * F.col("kinds"))))
            for w in weights]
    found = known.agg(*fits).first()
    return max(zip(found, weights))[1] if found[0] is not None else weights[0]


def next_track_model(steps: DataFrame, k: int = 10, depth: int = DEPTH, least: int = 3,
                     weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The ``k`` likeliest next tracks after each run of up to ``depth`` tracks: recent, rank, next_track_id, probability.

    ``steps`` comes from ``recent_tracks``. A longer run's probabilities are
    mixed with those of the run without its first track. These weigh as much
    as the run has had different next tracks, since little is known after a run
    that was always followed by something new, times the one of ``weights``
    that suits the plays best: where the order of tracks means nothing, the
    model comes down to overall popularity. The empty run stands for any track
    within a session. Longer runs heard fewer than ``least`` times are left to
    the shorter ones.
    """
    checkpoint_dir(steps.sparkSession)
    # the plays are counted once; shorter runs are summed from these counts
    steps = (steps.where(F.size("recent") > 0).groupBy("recent", "track_id")
             .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    lists, shorter, best = [], None, None
    for size in range(depth + 1):
        counts = (steps.where(F.size("recent") >= size).groupBy(_last("recent", size).alias("recent"), "track_id")
                  .agg(F.sum("n").alias("n")))
        runs = counts.groupBy("recent").agg(F.sum("n").alias("times"), F.count(F.lit(1)).alias("kinds"))
        if size:
            runs = runs.where(F.col("times") >= least).checkpoint()
            tail = _last("recent", size - 1)
            known = counts.join(runs, "recent").withColumn("tail", tail)
            known = known.join(shorter, ["tail", "track_id"]).checkpoint()
            weight = F.col("kinds") * _best_weight(known, weights)
            known = known.select("recent", "track_id", ((F.col("n") + weight * F.col("p")) / (F.col("times") + weight)).alias("p"))
            # a track not heard after this run yet can only be one of the shorter run's best
            new = runs.withColumn("tail", tail).join(F.broadcast(best) if size == 1 else best, "tail").select(
                "recent", "track_id", (weight * F.col("p") / (F.col("times") + weight)).alias("p"))
            ranked = known.unionByName(new).groupBy("recent", "track_id").agg(F.max("p").alias("p"))
        else:
            ranked = known = counts.join(F.broadcast(runs), "recent").select("recent", "track_id", (F.col("n") / F.col("times")).alias("p"))
        top = top_k_per_group(ranked, ["recent"], k, [F.desc("p"), F.asc("track_id")]).checkpoint()
        lists.append(top)
        shorter, best = (rows.select(F.col("recent").alias("tail"), "track_id", "p") for rows in (known, top))
    model = lists[0]
    for more in lists[1:]:
        model = model.unionByName(more)
    return model.select("recent", "rank", F.col("track_id").alias("next_track_id"), F.col("p").alias("probability"))


def predict_next(steps: DataFrame, model: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Add ``predicted``, the model's next tracks in order, by the longest run it knows at the end of ``recent``."""
    lists = model.groupBy("recent").agg(F.sort_array(F.collect_list(F.struct("rank", "next_track_id"))).alias("best"))
    for size in range(depth + 1):
        known = lists.where(F.size("recent") == size).select(F.col("recent").alias("run"), F.col("best.next_track_id").alias(f"best_{size}"))
        matches = (F.size("recent") >= size) & (_last("recent", size) == F.col("run")) if size else F.lit(True)
        steps = steps.join(known if size else F.broadcast(known), matches, "left").drop("run")
    found = [f"best_{size}" for size in range(depth, -1, -1)]
    return steps.withColumn("predicted", F.coalesce(*found)).drop(*found)
