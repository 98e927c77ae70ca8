"""Taste periods, track sequences and the merged play history against plain Python."""

import itertools
import math
import os
import random
import tempfile
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np

from encore.operators.play_history import merge_plays
from encore.operators.sequences import frequent_sequences
from encore.operators.tastes import best_changes, taste_changes
from encore.plans.log_files import merged_play_history
from encore.sources.tables import PLAY_SCHEMA

T0 = datetime(2008, 1, 7)  # a Monday


def best_by_trying_all(plays):
    weeks, artists = plays.shape
    ways = []
    for size in range(weeks):
        for changes in itertools.combinations(range(1, weeks), size):
            edges, value = [0, *changes, weeks], -size * artists / 2 * math.log(plays.sum())
            for a, b in zip(edges, edges[1:]):
                n = plays[a:b].sum(axis=0)
                value += sum(x * math.log(x / n.sum()) for x in n.tolist() if x)
            ways.append((-round(value, 8), size, changes))
    return min(ways)[2]


def test_taste_periods_equal_the_best_of_all_divisions():
    rng = np.random.default_rng(3)
    found = Counter()
    for _ in range(150):
        weeks, artists = rng.integers(1, 8), rng.integers(1, 4)
        plays = rng.choice([0, 1, 2, 12], (weeks, artists))
        plays[plays.sum(axis=1) == 0, 0] = 1
        plays = plays[:, plays.sum(axis=0) > 0]
        found[len(best_changes(plays))] += 1
        assert best_changes(plays) == best_by_trying_all(plays)
    assert len(found) > 2
    assert best_changes(np.array([[9, 0], [5, 5], [0, 9]])) == best_by_trying_all(np.array([[9, 0], [5, 5], [0, 9]]))


def test_a_new_taste_begins_a_period(spark):
    """Made-up plays: u1 changes artist in the fifth week and pauses in the second; u2 always plays the same mix."""
    rows = [("u1", T0 + timedelta(weeks=w, hours=i), "a" if w < 4 else "b") for w in (0, 2, 3, 4, 5) for i in range(20)]
    rows += [("u2", T0 + timedelta(weeks=w, days=6, hours=23, minutes=m), a) for w in range(6) for m, a in enumerate("ccdd")]
    got = taste_changes(spark.createDataFrame(rows, "user_id string, ts timestamp, artist_id string")).collect()
    week = [date(2008, 1, 7) + timedelta(weeks=w) for w in range(6)]
    assert sorted(map(tuple, got)) == [("u1", 1, week[0], week[3], 60, "a"), ("u1", 2, week[4], week[5], 40, "b"),
                                       ("u2", 1, week[0], week[5], 24, "c")]


def sequences_by_growing(rows, need):
    sessions = defaultdict(list)
    for user, session, at, track in rows:
        sessions[user, session].append((at, track))

    def holds(plays, tracks):
        after = datetime.min
        for track in tracks:
            after = min((at for at, t in plays if t == track and at > after), default=None)
            if after is None:
                return False
        return True

    names, out, last = sorted({r[3] for r in rows}), {}, [()]
    while last:
        grown = {}
        for tracks in (s + (t,) for s in last for t in names):
            n = len({user for (user, _), plays in sessions.items() if holds(plays, tracks)})
            if n >= need:
                grown[tracks] = n
        out.update({s: n for s, n in grown.items() if len(s) > 1})
        last = list(grown)
    return out


def test_frequent_sequences_equal_brute_force(spark):
    """Made-up sessions: some tracks at one time, some repeated, and one listener with a very long session."""
    rng = random.Random(8)
    rows = [(f"u{u}", s, T0 + timedelta(seconds=rng.randrange(12)), rng.choice("aabbcdef"))
            for u in range(24) for s in (1, 2) for _ in range(rng.randrange(1, 8))]
    rows += [("u99", 1, T0 + timedelta(seconds=i), rng.choice("abcdefgh")) for i in range(200)]
    plays = spark.createDataFrame(rows + rows[:5], "user_id string, session_no long, ts timestamp, track_id string")
    for least, percent in ((4, 5), (2, 40)):
        need = max(least, math.ceil(25 * percent / 100))
        got = [(tuple(r.tracks), r.listeners) for r in frequent_sequences(plays, least, percent).collect()]
        want = sequences_by_growing(rows, need)
        assert len(got) == len(want) and dict(got) == want and want
    assert frequent_sequences(plays.limit(0)).collect() == []


def test_a_play_from_several_sources_is_stored_once(spark):
    """Made-up plays: equal to the millisecond or not, with and without names."""
    def play(user, micros, track, name):
        return (user, T0 + timedelta(microseconds=micros), "a1", "A", track, name)

    log = [play("u", 1000, "t", None), play("u", 1999, "t", "T"), play("u", 2000, "t", "T"), play(None, 0, "t", "T")]
    feed = [play("u", 1500, "t", "S"), play("u", 0, None, "T"), play("U", 1000, "t", "T")]
    frames = {name: spark.createDataFrame(rows, PLAY_SCHEMA) for name, rows in (("in_log", log), ("in_feed", feed))}
    got = sorted((r.user_id, r.ts, r.track_name, r.in_log, r.in_feed) for r in merge_plays(frames).collect())
    at = [T0 + timedelta(milliseconds=n) for n in (1, 2)]
    assert got == [("U", at[0], "T", 0, 1), ("u", at[0], "T", 2, 1), ("u", at[1], "T", 1, 0)]


def test_a_rerun_replaces_the_play_history(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="history-test-"), "plays")
    first = merged_play_history(spark, sf0001, path)
    rows = first.count()
    again = merged_play_history(spark, sf0001, path)
    valid = spark.read.parquet(f"{sf0001}/listens.parquet").where("user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL")
    assert again.count() == rows == again.select("user_id", "ts", "track_id").distinct().count()
    assert again.selectExpr("sum(in_log)").first()[0] == valid.count()
