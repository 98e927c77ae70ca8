"""Plan shape: pushdown, pruning, no Python in the hot path, bounded broadcasts, top-k."""

import pytest
from pyspark.sql import functions as F

from encore.operators import log_stats
from encore.plans import flagship, insights, listening
from encore.sources import tables


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf0001):
    plan = executed_plan(flagship.top_tracks_in_longest_sessions(spark, sf0001))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(ts), IsNotNull(track_id)]" in plan
    assert "ReadSchema: struct<user_id:string,ts:timestamp,track_id:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_enrichment_only_shuffles_kept_tracks(spark, sf0001):
    plan = executed_plan(flagship.enriched_top_tracks(spark, sf0001))
    # the catalog is semi-joined to the kept ids before it is deduplicated
    assert "LeftSemi" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = executed_plan(listening.top_tracks_per_user(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_cube_counts_listeners_without_multiplying_rows(spark, sf0001):
    plan = executed_plan(insights.listening_cube(spark, sf0001))
    assert "Expand" not in plan and "distinct" not in plan


def play_shuffles(plan: str) -> int:
    """Shuffles of rows that come straight from the log, with nothing combined before."""
    lines = [line.lstrip(" :+-") for line in plan.split("== Initial Plan ==")[-1].splitlines()]
    found = 0
    for i, line in enumerate(lines):
        if line.startswith("Exchange hashpartitioning"):
            below = next(x for x in lines[i + 1:] if x.split()[0] not in ("Project", "Filter", "Sort"))
            found += below.startswith("FileScan")
    return found


SESSION_JOBS = {
    "longest_sessions": 0, "session_tracks": 0, "user_session_stats": 0, "session_size_histogram": 0,
    "session_durations": 0, "longest_sessions_by_duration": 0, "user_longest_session": 0,
    "longest_sessions_one_per_user": 0, "top_artists_in_longest_sessions": 0, "suspected_hot_listeners": 0,
    "enrich_tracks": 0, "approx_session_size_quantiles": 0, "daily_listening": 0, "inference_effect": 0,
    "idle_gap_histogram": 1, "track_transitions": 1, "repeat_plays_in_sessions": 1, "sessionize": 1,
}


@pytest.mark.parametrize("job", SESSION_JOBS)
def test_single_plays_are_shuffled_at_most_once(spark, sf0001, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(getattr(listening, job)(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert play_shuffles(plan) == SESSION_JOBS[job], plan


def test_copies_are_not_combined_by_the_reading_tasks(spark, sf0001):
    for job in (log_stats.exact_duplicate_plays, log_stats.play_log_quality_summary):
        plan = executed_plan(job(tables.listens(spark, sf0001)))
        lines = [line.lstrip(" :+-") for line in plan.split("== Initial Plan ==")[-1].splitlines()]
        dealt = next(i for i, line in enumerate(lines) if line.startswith("Exchange hashpartitioning(user_id"))
        assert not any("Aggregate" in line for line in lines[dealt:])


def test_few_rows_of_the_log_are_compared_in_one_task(spark):
    log = spark.range(900_000).select(*[F.col("id").cast("string").alias(c) for c in tables.PLAY_COLUMNS])
    assert log_stats._copies(log, "n").rdd.getNumPartitions() > 900_000 // 100_000
