"""What the play log says about its own rhythm: bursts of a track, and the idle gap that parts sessions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from encore.functions.plays import MICROS_PER_DAY
from encore.operators.sessions import DEFAULT_GAP_MS, consecutive_plays

BURSTS = ArrayType(StructType([StructField("first", IntegerType()), StructField("last", IntegerType())]))
GAP_COLUMNS = "gap_ms double, pause_ms double, pause_sd double, break_ms double, break_sd double, break_share double"
# Gaps whose logarithms agree to this width are counted together: at most a few hundred thousand groups.
LOG_GAP_WIDTH = 1e-4
SETTLED, MOST_ROUNDS = 1e-12, 100_000


def best_bursts(days: list[int], plays: list[int], expected: list[float], before: list[float], price: float) -> list[tuple[int, int]]:
    """The runs of days with the highest total of ``plays * ln 2 - expected``, each run costing ``price``.

    ``expected`` holds the plays expected on each listed day, ``before`` those
    on the days between it and the one before. Two values are carried from day
    to day: the best total so far, and the best one whose last run is still
    open. Equal totals go to fewer days.
    """
    closed = (0.0, 0, ())
    open_ = None
    for i, day in enumerate(days):
        gain = plays[i] * math.log(2) - expected[i]
        begun = (closed[0] - price + gain, closed[1] - 1, (closed[2], (day, day)))
        if open_ is None:
            open_ = begun
        else:
            score, fewer, (earlier, (first, last)) = open_
            longer = (score - before[i] + gain, fewer - (day - last), (earlier, (first, day)))
            open_ = max(longer, begun, key=lambda way: way[:2])
        if open_[:2] > closed[:2]:
            closed = open_
    runs, chain = [], closed[2]
    while chain:
        chain, run = chain
        runs.append(run)
    return runs[::-1]


def trending_tracks(plays: DataFrame) -> DataFrame:
    """The days on which a track was played far more than its usual share of all plays.

    Columns: track_id, first_day, last_day, plays, expected_plays, listeners,
    score. A track expects its plays to spread over the days as all plays do;
    a burst's score is its plays times ln 2, less the expected ones, less twice
    the log of the number of days in the log. One row per track and day goes
    into the search, so a very popular track gives as many rows as there are days.
    """
    day = F.floor(F.unix_micros("ts") / MICROS_PER_DAY).cast("int")
    daily = plays.groupBy("track_id", day.alias("day")).agg(F.count(F.lit(1)).alias("plays"))
    # one row per calendar day of the log
    shares = daily.groupBy("day").agg(F.sum("plays").alias("of_day"))
    total, first, last = shares.agg(F.sum("of_day"), F.min("day"), F.max("day")).first()
    if not total:
        return plays.sparkSession.createDataFrame([], "track_id string, first_day date, last_day date, plays bigint, "
                                                      "expected_plays double, listeners bigint, score double")
    price = 2 * math.log(last - first + 1)
    upto = (F.sum("of_day").over(Window.orderBy("day")) / total).alias("upto")
    shares = shares.select("day", (F.col("of_day") / total).alias("share"), upto)
    rows = (daily.join(shares, "day").groupBy("track_id")
            .agg(F.sum("plays").alias("all_plays"), F.sort_array(F.collect_list(F.struct("day", "plays", "share", "upto"))).alias("days")))

    @F.pandas_udf(BURSTS)
    def search(all_plays: pd.Series, days: pd.Series) -> pd.Series:
        found = []
        for n, track in zip(all_plays, days):
            day, count, share, upto = zip(*[(d["day"], d["plays"], d["share"], d["upto"]) for d in track])
            between = [0.0, *[b - s - a for a, b, s in zip(upto, upto[1:], share[1:])]]
            found.append([{"first": a, "last": b} for a, b in best_bursts(day, count, [n * s for s in share], [n * b for b in between], price)])
        return pd.Series(found)

    bursts = rows.select("track_id", "all_plays", "days", F.explode(search("all_plays", "days")).alias("burst"))
    inside = F.filter("days", lambda d: d["day"].between(F.col("burst.first"), F.col("burst.last")))
    share = F.element_at("inside", -1)["upto"] - F.col("inside")[0]["upto"] + F.col("inside")[0]["share"]
    bursts = bursts.withColumn("inside", inside).select(
        "track_id", F.col("burst.first").alias("first"), F.col("burst.last").alias("last"),
        F.aggregate("inside", F.lit(0).cast("bigint"), lambda n, d: n + d["plays"]).alias("plays"),
        (F.col("all_plays") * share).alias("expected_plays"))
    heard = plays.select("track_id", day.alias("day"), "user_id").distinct()
    keys = ["track_id", "first", "last", "plays", "expected_plays"]
    return (heard.join(bursts, "track_id").where(F.col("day").between(F.col("first"), F.col("last")))
            .groupBy(*keys).agg(F.countDistinct("user_id").alias("listeners"))
            .select("track_id", F.date_from_unix_date("first").alias("first_day"), F.date_from_unix_date("last").alias("last_day"),
                    "plays", "expected_plays", "listeners",
                    (F.col("plays") * math.log(2) - F.col("expected_plays") - price).alias("score")))


def part_gaps(x: np.ndarray, squares: np.ndarray, n: np.ndarray, breaks: np.ndarray) -> tuple[float | None, ...] | None:
    """Fit pauses and breaks to log gaps: the parting gap, then mean and deviation of each, and the share of breaks.

    ``x`` and ``squares`` are the mean and mean square of each group of ``n``
    equal gaps, ``breaks`` the groups that count as breaks at the start.
    """
    share, old = breaks.astype(float), None
    for _ in range(MOST_ROUNDS):
        parts = []
        for weight in (1 - share, share):
            whole = (weight * n).sum()
            mean = (weight * n * x).sum() / whole
            parts.append((whole / n.sum(), mean, math.sqrt((weight * n * squares).sum() / whole - mean * mean)))
        new = np.array(parts)
        if old is not None and np.abs(new - old).max() < SETTLED:
            break
        old = new
        log_dense = [math.log(w) - math.log(sd) - (x - mean) ** 2 / (2 * sd * sd) for w, mean, sd in parts]
        share = 1 / (1 + np.exp(np.clip(log_dense[0] - log_dense[1], -700, 700)))
    else:
        raise RuntimeError(f"the two groups of gaps did not settle in {MOST_ROUNDS} rounds")
    (w0, m0, s0), (w1, m1, s1) = parts
    # equal density: a quadratic in the log gap
    roots = np.roots([1 / (2 * s1 * s1) - 1 / (2 * s0 * s0), m0 / (s0 * s0) - m1 / (s1 * s1),
                      m1 * m1 / (2 * s1 * s1) - m0 * m0 / (2 * s0 * s0) + math.log(w0 / s0) - math.log(w1 / s1)])
    between = [r.real for r in roots if abs(r.imag) < 1e-12 and min(m0, m1) <= r.real <= max(m0, m1)]
    return (math.exp(between[0]) if between else None), math.exp(m0), s0, math.exp(m1), s1, w1


def session_gap_from_data(spark: SparkSession, plays: DataFrame, start_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """The idle gap that best parts pauses within a session from breaks between sessions: at most one row.

    Log gaps are taken as a mixture of two normal distributions, fitted by
    expectation-maximisation from gaps up to and beyond ``start_ms``. Gaps are
    counted by Spark in very narrow groups first; only these reach the driver,
    as many for any size of log. There is no row if either side has fewer than
    two different gaps at the start.
    """
    gaps = consecutive_plays(plays).where("idle_ms > 0").select("idle_ms", F.ln("idle_ms").alias("x"))
    groups = (gaps.groupBy((F.col("idle_ms") > start_ms).alias("is_break"), F.floor(F.col("x") / LOG_GAP_WIDTH).alias("at"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("x"), F.avg(F.col("x") * F.col("x")).alias("squares"),
                   F.min("idle_ms").alias("least"), F.max("idle_ms").alias("most")).orderBy("is_break", "at").toPandas())
    sides = [groups[groups["is_break"] == side] for side in (False, True)]
    if any(side.empty or side["least"].min() == side["most"].max() for side in sides):
        return spark.createDataFrame([], GAP_COLUMNS)
    found = part_gaps(*[groups[c].to_numpy() for c in ("x", "squares", "n", "is_break")])
    return spark.createDataFrame([tuple(None if v is None else float(v) for v in found)], GAP_COLUMNS)
