"""Month-by-month questions: do listeners stay, and does a month's ranking reach the next month's listeners?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.plays import utc_date
from encore.operators.ranking import top_k_per_group
from encore.operators.sessions import DEFAULT_GAP_MS, plays_in_sessions, session_summary


def month_number(ts: str | Column = "ts") -> Column:
    """Whole UTC calendar months since the year 0, so that neighbouring months differ by 1."""
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def month_name(number: str) -> Column:
    """``YYYY-MM`` of a ``month_number``."""
    n = F.col(number)
    return F.date_format(F.make_date(F.floor(n / 12).cast("int"), (F.pmod(n, F.lit(12)) + 1).cast("int"), F.lit(1)), "yyyy-MM")


def listener_retention(plays: DataFrame) -> DataFrame:
    """How many listeners who first played in a month play again so many months later.

    Columns: cohort, months_after, cohort_listeners, active_listeners,
    retention. Each listener is reduced to the set of months with plays, one
    entry for each calendar month at most.
    """
    months = plays.groupBy("user_id").agg(F.collect_set(month_number()).alias("months"))
    each = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    active = each.groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_listeners"))
    cohorts = active.where("months_after = 0").select("first", F.col("active_listeners").alias("cohort_listeners"))
    return active.join(cohorts, "first").select(
        month_name("first").alias("cohort"), "months_after", "cohort_listeners", "active_listeners",
        (F.col("active_listeners") / F.col("cohort_listeners")).alias("retention"))


def monthly_track_lists(plays: DataFrame, n: int, k: int, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Two lists of ``k`` tracks for each month, from that month's plays alone: month, list, track_id.

    ``longest_sessions`` holds the tracks played most within the month's ``n``
    sessions with most plays, ``most_played`` those played most in the month.
    """
    # sessions of different months stay apart because the month is part of the listener's key
    monthly = plays.select(F.struct(month_number().alias("month"), "user_id").alias("user_id"), "ts", "track_id")
    sessions = session_summary(monthly, gap_ms).withColumn("month", F.col("user_id.month"))
    longest = top_k_per_group(sessions, ["month"], n, [F.desc("plays"), F.asc("user_id"), F.asc("session_start_ms")])
    lists = {"longest_sessions": plays_in_sessions(monthly, longest, gap_ms=gap_ms), "most_played": monthly}
    ranked = None
    for name, counted in lists.items():
        counts = counted.groupBy(F.col("user_id.month").alias("month"), "track_id").agg(F.count(F.lit(1)).alias("count"))
        top = top_k_per_group(counts, ["month"], k, [F.desc("count"), F.asc("track_id")]).select("month", F.lit(name).alias("list"), "track_id")
        ranked = top if ranked is None else ranked.unionByName(top)
    return ranked


def recommendation_backtest(plays: DataFrame, n: int, k: int, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Test each month's track lists on the listeners of the next calendar month: month, list, listeners, hits.

    ``hits`` counts the listeners who played a listed track. Months without
    plays, and months after such a month, are not tested.
    """
    lists = monthly_track_lists(plays, n, k, gap_ms).withColumn("month", F.col("month") + 1)
    heard = plays.select(month_number().alias("month"), "user_id", "track_id").distinct()
    listeners = heard.groupBy("month").agg(F.countDistinct("user_id").alias("listeners"))
    hits = heard.join(lists, ["month", "track_id"]).groupBy("month", "list").agg(F.countDistinct("user_id").alias("hits"))
    return (lists.select("month", "list").distinct().join(listeners, "month").join(hits, ["month", "list"], "left")
            .select(month_name("month").alias("month"), "list", "listeners", F.coalesce("hits", F.lit(0)).alias("hits")))
