from datetime import datetime

import pytest

from encore.operators.cleaning import drop_incomplete_plays, infer_track_ids, select_plays
from encore.operators.log_stats import inferred_id_collisions, play_log_quality_summary
from encore.plans import listening
from encore.plans.flagship import top_tracks_from_plays

SCHEMA = "user_id string, ts timestamp, artist_id string, artist_name string, track_id string, track_name string"
T = datetime(2009, 1, 1)


@pytest.mark.parametrize("track_id,track_name,artist_id,artist_name,expected", [
    ("x", "Song", "a1", "Band", "x"),
    (None, "Song", "a1", "Band", "Song-a1-Band"),
    (None, "Song", None, "Band", "Song--Band"),
    (None, None, None, "Band", "--Band"),
    (None, None, None, None, None),
    (None, "", "", "", None),
    ("", "Song", "a1", "Band", ""),
    (None, "a-b", "c", "d", "a-b-c-d"),
    (None, "a", "b-c", "d", "a-b-c-d"),
    (None, " ", None, None, " --"),
])
def test_rebuilt_ids(spark, track_id, track_name, artist_id, artist_name, expected):
    df = spark.createDataFrame([("u", T, artist_id, artist_name, track_id, track_name)], SCHEMA)
    assert infer_track_ids(df).first().track_id == expected


def test_drop_and_select_keep_repeats_and_spaces(spark):
    rows = [("u", T, None, None, "t", None), ("u", T, None, None, "t", None),
            (" ", T, None, None, " ", None), (None, T, None, None, "t", None), ("u", None, None, None, "t", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert drop_incomplete_plays(df).count() == 3
    assert select_plays(df).columns == ["user_id", "ts", "track_id"]
    assert select_plays(df).count() == 5


def test_rebuilt_id_bridges_a_gap(spark):
    # plays at 0, 15 and 30 minutes; the middle one has a name but no id
    rows = [("u", datetime(2009, 1, 1, 0, 0), "a", "B", "t1", "S"),
            ("u", datetime(2009, 1, 1, 0, 15), "a", "B", None, "Song"),
            ("u", datetime(2009, 1, 1, 0, 30), "a", "B", "t2", "S")]
    log = spark.createDataFrame(rows, SCHEMA)

    def counts(df):
        valid = drop_incomplete_plays(df)
        return sorted((r.track_id, r["count"]) for r in top_tracks_from_plays(select_plays(valid), 1, 5).collect())

    assert counts(log) == [("t1", 1)]
    assert counts(infer_track_ids(log)) == [("Song-a-B", 1), ("t1", 1), ("t2", 1)]


def test_collisions_and_quality_checks(spark):
    rows = [("u", T, "c", "d", None, "a-b"), ("u", T, "b-c", "d", None, "a"),
            ("u", T, None, "  ", "t", None), ("u", T, None, "  ", "t", None), (None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = inferred_id_collisions(df).collect()
    assert [(r.inferred_id, r.tuples, r.plays) for r in got] == [("a-b-c-d", 2, 2)]
    q = {r.check: r.rows for r in play_log_quality_summary(df).collect()}
    assert q["total"] == 5 and q["extra_copy"] == 1 and q["blank_name"] == 2
    assert q["incomplete"] == 3 and q["null_user_id"] == 1 and q["null_track_name"] == 3


def test_quality_limits_stop_or_warn(spark):
    from encore.operators.log_stats import enforce_quality
    rows = [("u", T, None, None, "t", None), (None, T, None, None, "t", None)]
    summary = play_log_quality_summary(spark.createDataFrame(rows, SCHEMA))
    with pytest.raises(ValueError):
        enforce_quality(summary, {"null_user_id": 0.25})
    with pytest.warns(UserWarning):
        counts = enforce_quality(summary, {"null_user_id": 0.25}, fail=False)
    assert counts["null_user_id"] == 1 and counts["total"] == 2
    assert enforce_quality(summary, {"null_user_id": 0.5})["total"] == 2


def test_quality_job_warns_or_fails_over_a_limit(spark, sf0001):
    with pytest.warns(UserWarning, match="incomplete"):
        summary = listening.play_log_quality_summary(spark, sf0001, {"incomplete": 0.0})
    assert summary.count() == 10
    with pytest.raises(ValueError):
        listening.play_log_quality_summary(spark, sf0001, {"incomplete": 0.0}, fail=True)
