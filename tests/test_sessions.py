from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.operators.sessions import (assign_sessions, build_sessions, consecutive_plays, plays_in_sessions,
                                       session_summary, sessionize)
from encore.operators.session_stats import idle_gap_histogram, repeat_plays, track_transitions
from encore.functions.plays import epoch_millis

T0 = datetime(2008, 4, 25, 12, 0, 0)
SCHEMA = "user_id string, ts timestamp, track_id string"


def plays(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def sizes(spark, offsets, gap_ms):
    rows = [("u1", T0 + off, f"t{i}") for i, off in enumerate(offsets)]
    out = build_sessions(plays(spark, rows), gap_ms).collect()
    return sorted(r.plays for r in out)


M = timedelta(minutes=1)
MS = timedelta(milliseconds=1)
US = timedelta(microseconds=1)


@pytest.mark.parametrize("offsets,gap,expected", [
    ([0 * M, 20 * M], 1_200_000, [2]),
    ([0 * M, 20 * M + MS], 1_200_000, [1, 1]),
    ([0 * M, 20 * M + 500 * US], 1_200_000, [2]),
    ([0 * M, 15 * M, 30 * M, 45 * M], 1_200_000, [4]),
    ([30 * M, 0 * M, 15 * M], 1_200_000, [3]),
    ([0 * M, 0 * M, 30 * M, 30 * M], 1_200_000, [2, 2]),
    ([0 * M, 0 * M, 400 * US, 1 * MS], 0, [1, 3]),
])
def test_session_boundaries(spark, offsets, gap, expected):
    assert sizes(spark, offsets, gap) == expected


def test_empty_input_gives_no_sessions(spark):
    assert build_sessions(plays(spark, []), 1_200_000).count() == 0


def test_negative_gap_is_refused(spark):
    with pytest.raises(ValueError):
        sessionize(plays(spark, []), -1)


def millis(ts):
    return (ts - datetime(2009, 1, 1)) // MS


def python_sessions(rows, gap_ms):
    """Plain model: per user, sort by ms and cut where the gap to the previous play exceeds gap_ms."""
    out = {}
    by_user = {}
    for user, ms in rows:
        by_user.setdefault(user, []).append(ms)
    for user, times in by_user.items():
        times.sort()
        no, prev = 0, None
        for t in times:
            if prev is None or t - prev > gap_ms:
                no += 1
            out.setdefault((user, no), []).append(t)
            prev = t
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 400_000)), max_size=60),
       st.sampled_from([0, 1_000, 20_000, 60_000, 90_000]))
def test_matches_plain_model(spark, rows, gap_ms):
    data = [(u, datetime(2009, 1, 1) + timedelta(milliseconds=ms), "t") for u, ms in rows]
    got = sessionize(plays(spark, data), gap_ms).collect()
    want = python_sessions(rows, gap_ms)
    got_map = {}
    for r in got:
        got_map.setdefault((r.user_id, r.session_no), []).append(millis(r.ts))
    assert {k: sorted(v) for k, v in got_map.items()} == {k: sorted(v) for k, v in want.items()}
    # every play keeps the start of its session
    for r in got:
        assert r.session_start_ms - 1_230_768_000_000 == min(want[(r.user_id, r.session_no)])


def test_wider_gap_never_adds_sessions_and_sizes_sum_to_plays(spark, sf0001):
    from encore.operators.cleaning import valid_plays
    from encore.sources import tables
    p = valid_plays(tables.listens(spark, sf0001)).select("user_id", "ts", "track_id")
    total = p.count()
    counts = []
    for gap in [0, 60_000, 1_200_000, 86_400_000]:
        s = build_sessions(p, gap)
        assert s.groupBy().sum("plays").first()[0] == total
        counts.append(s.count())
    assert counts == sorted(counts, reverse=True)


def test_intervals_merge_like_points(spark):
    # stored sessions as intervals plus new single plays give the sessions of all plays at once
    rows = [("u", 0), ("u", 10), ("u", 50), ("u", 200), ("u", 230), ("v", 5), ("v", 500)]
    gap = 30
    stored = spark.createDataFrame([("u", 0, 10), ("u", 200, 200), ("v", 5, 5)],
                                   "user_id string, start_ms long, end_ms long")
    new = spark.createDataFrame([("u", 50, 50), ("u", 230, 230), ("v", 500, 500)],
                                "user_id string, start_ms long, end_ms long")
    got = assign_sessions(stored.unionByName(new), gap, bucket_ms=40).groupBy(
        "user_id", "session_start_ms").count().collect()
    want = python_sessions(rows, gap)
    assert sorted((r.user_id, r.session_start_ms) for r in got) == sorted(
        (u, min(v)) for (u, _), v in want.items())


def test_long_interval_covers_later_slices(spark):
    # a stored session spanning many slices absorbs a play inside its span
    items = spark.createDataFrame([("u", 0, 10_000), ("u", 5_000, 5_000), ("u", 10_050, 10_050)],
                                  "user_id string, start_ms long, end_ms long")
    got = assign_sessions(items, 100, bucket_ms=1_000).select("session_start_ms").distinct().collect()
    assert [r.session_start_ms for r in got] == [0]


def test_idle_gap_histogram_sums_to_plays_minus_users(spark):
    rows = [("u1", T0, "a"), ("u1", T0, "b"), ("u1", T0 + 2 * M, "c"), ("u2", T0, "a"),
            ("u2", T0 + timedelta(days=30), "a")]
    hist = {r.bucket: r.gaps for r in idle_gap_histogram(plays(spark, rows)).collect()}
    assert hist["0"] == 1 and hist["300000"] == 1 and hist["more"] == 1
    assert sum(hist.values()) == len(rows) - 2


def test_epoch_millis_rounds_down(spark):
    df = spark.sql("select timestamp'1969-12-31 23:59:59.9995' as t")
    assert df.select(epoch_millis("t")).first()[0] == -1


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 300_000), st.sampled_from(["x", "y", "z"])),
                max_size=50))
def test_consecutive_plays_match_plain_model(spark, rows):
    data = [(u, datetime(2009, 1, 1) + timedelta(milliseconds=ms), t) for u, ms, t in rows]
    got = sorted((r.user_id, millis(r.ts), r.previous_track_id, r.track_id, r.idle_ms)
                 for r in consecutive_plays(plays(spark, data), bucket_ms=9_000).collect())
    want = []
    for user in {u for u, _, _ in rows}:
        mine = sorted((ms, t) for u, ms, t in rows if u == user)
        want += [(user, ms1, t0, t1, ms1 - ms0) for (ms0, t0), (ms1, t1) in zip(mine, mine[1:])]
    assert got == sorted(want)


def test_transitions_and_repeats_stay_within_sessions(spark):
    # a session a-a-b-a-a over several time slices, then a second one with a single replay
    rows = [("u", T0 + at * M, t) for at, t in [(0, "a"), (19, "a"), (38, "b"), (57, "a"), (77, "a"),
                                                (98, "a"), (99, "a")]]
    got = {(r.from_track_id, r.to_track_id): r.transitions for r in track_transitions(plays(spark, rows)).collect()}
    assert got == {("a", "a"): 3, ("a", "b"): 1, ("b", "a"): 1}
    assert [tuple(r) for r in repeat_plays(plays(spark, rows)).collect()] == [("a", 3, 2)]


@pytest.mark.parametrize("max_sessions", [2, None])
def test_plays_of_chosen_sessions(spark, max_sessions):
    rows = [("u", T0 + at * M, str(at)) for at in (0, 15, 33, 60, 61, 100)] + [("v", T0, "other")]
    p = plays(spark, rows)
    chosen = session_summary(p).where("plays > 1")
    got = plays_in_sessions(p, chosen, max_sessions).collect()
    assert sorted((r.track_id, (r.session_start - T0) // M) for r in got) == [
        ("0", 0), ("15", 0), ("33", 0), ("60", 60), ("61", 60)]
