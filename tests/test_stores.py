import os
import tempfile
from datetime import datetime, timedelta

import pytest

from encore.operators.session_store import (merge_plays_into_sessions, read_merged_sessions,
                                            read_snapshot, write_snapshot)
from encore.operators.sessions import build_sessions, session_summary

T0 = datetime(2009, 1, 31, 23, 50)
SCHEMA = "user_id string, ts timestamp, track_id string"


def made_up_plays(spark):
    minutes = [0, 5, 15, 40, 41, 70, 71, 95, 1500, 1510]
    rows = [("u1", T0 + timedelta(minutes=m), "t") for m in minutes]
    rows += [("u2", T0 + timedelta(minutes=m), "t") for m in (3, 30, 30, 2000)]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted((r.user_id, r.session_start, r.session_end, r.plays) for r in df.collect())


def test_merged_batches_equal_one_build_and_reruns_change_nothing(spark):
    plays = made_up_plays(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="merge-test-"), "sessions")
    cuts = [T0 + timedelta(minutes=m) for m in (20, 71, 1000)]
    bounds = [datetime(2000, 1, 1), *cuts, datetime(2100, 1, 1)]
    for i in range(len(bounds) - 1):
        batch = plays.where((plays.ts >= bounds[i]) & (plays.ts < bounds[i + 1]))
        assert merge_plays_into_sessions(spark, path, f"b{i}", batch) == "applied"
    assert merge_plays_into_sessions(spark, path, "b1", plays) == "already applied"
    want = _rows(session_summary(plays).select("user_id", "session_start", "session_end", "plays"))
    assert _rows(read_merged_sessions(spark, path)) == want


def test_stopped_batch_can_be_rerun(spark):
    plays = made_up_plays(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="merge-test-"), "sessions")
    first = plays.where(plays.ts < T0 + timedelta(minutes=41))
    rest = plays.where(plays.ts >= T0 + timedelta(minutes=41))
    merge_plays_into_sessions(spark, path, "b0", first)
    merge_plays_into_sessions(spark, path, "b1", rest)
    # forget that b1 was applied, as if the job stopped before writing its marker
    before = _rows(session_summary(first).select("user_id", "session_start", "session_end", "plays"))
    os.rename(os.path.join(path, "_batches", "b1"), os.path.join(path, "stopped-b1"))
    assert _rows(read_merged_sessions(spark, path)) == before  # readers don't see half a batch
    assert merge_plays_into_sessions(spark, path, "b1", rest) == "applied"
    want = _rows(session_summary(plays).select("user_id", "session_start", "session_end", "plays"))
    assert _rows(read_merged_sessions(spark, path)) == want


def test_covered_batches_are_not_applied_again_and_late_ones_are_refused(spark):
    plays = made_up_plays(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="merge-test-"), "sessions")
    assert merge_plays_into_sessions(spark, path, "d5", plays, covers=["d1", "d2", "d5"]) == "applied"
    want = _rows(read_merged_sessions(spark, path))
    assert merge_plays_into_sessions(spark, path, "d1", plays) == "already applied"
    with pytest.raises(ValueError):
        merge_plays_into_sessions(spark, path, "d3", plays)
    assert _rows(read_merged_sessions(spark, path)) == want


def test_snapshot_rewrite_replaces_rows(spark):
    plays = made_up_plays(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="snapshot-test-"), "table")
    schema = "user_id string, session_start timestamp, session_end timestamp, plays bigint, tracks array<string>"
    write_snapshot(build_sessions(plays), path)
    write_snapshot(build_sessions(plays), path)
    back = read_snapshot(spark, path, schema)
    assert back.count() == build_sessions(plays).count()
    months = {r.month for r in back.select("month").distinct().collect()}
    assert months == {"2009-01", "2009-02"}


def test_merged_month_is_written_as_few_files(spark):
    plays = spark.range(2_000).selectExpr("concat('u', id % 500) AS user_id", "timestamp_seconds(1235900000 + id * 40) AS ts")
    path = os.path.join(tempfile.mkdtemp(prefix="merge-test-"), "sessions")
    for batch, part in (("b0", plays.where("ts < timestamp_seconds(1235940000)")), ("b1", plays.where("ts >= timestamp_seconds(1235940000)"))):
        merge_plays_into_sessions(spark, path, batch, part)
    files = [f for f in os.listdir(os.path.join(path, "month=2009-03", "v=b1")) if f.endswith(".parquet")]
    assert len(files) == 1
    want = _rows(session_summary(plays).select("user_id", "session_start", "session_end", "plays"))
    assert _rows(read_merged_sessions(spark, path)) == want


def test_a_small_batch_is_merged_in_few_tasks(spark):
    context, path = spark.sparkContext, os.path.join(tempfile.mkdtemp(prefix="merge-test-"), "sessions")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "61")
    context.setJobGroup("small-merge", "merge of a few plays")
    try:
        merge_plays_into_sessions(spark, path, "b0", made_up_plays(spark))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("small-merge") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < 61
