"""Next-track prediction against plain Python, and on listeners it has not seen."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from encore.operators.next_track import next_track_model, predict_next, recent_tracks

PLAYS = "user_id string, ts timestamp, track_id string"
GAP = 1_200_000


def made_up_plays(seed):
    rng, rows = random.Random(seed), []
    for user in range(6):
        at = datetime(2008, 1, 1)
        for _ in range(150):
            at += timedelta(milliseconds=rng.choice([0, 200_000, 900_000, GAP, GAP + 1, 9_000_000]))
            rows.append((f"u{user}", at, rng.choice("aaabbcde")))
    return rows


def steps_of(rows, depth=2):
    out, before = [], {}
    for user, at, track in sorted(rows):
        last, recent = before.get(user, (at, ()))
        recent = recent if at - last <= timedelta(milliseconds=GAP) else ()
        out.append((user, at, track, recent))
        before[user] = (at, (*recent, track)[-depth:])
    return out


def test_recent_tracks_equal_a_walk_through_the_sessions(spark):
    rows = made_up_plays(1)
    got = [(r.user_id, r.ts, r.track_id, tuple(r.recent)) for r in recent_tracks(spark.createDataFrame(rows, PLAYS)).collect()]
    assert sorted(got) == sorted(steps_of(rows))


def test_probabilities_equal_plain_python(spark):
    rows, k = made_up_plays(2), 3
    follow = defaultdict(Counter)
    for *_, track, recent in steps_of(rows):
        for size in range(len(recent) + 1) if recent else ():
            follow[recent[len(recent) - size:]][track] += 1

    def chance(recent, track):
        n, times, kinds = follow[recent][track], follow[recent].total(), len(follow[recent])
        return (n + kinds * chance(recent[1:], track)) / (times + kinds) if recent else n / times

    want = {}
    for recent in [r for r in follow if not r or follow[r].total() >= 3]:
        best = sorted((-chance(recent, t), t) for t in follow[()])[:k]
        want.update({(recent, i): (t, pytest.approx(-p)) for i, (p, t) in enumerate(best, 1)})
    model = next_track_model(recent_tracks(spark.createDataFrame(rows, PLAYS)), k, weights=(1.0,)).collect()
    assert {(tuple(r.recent), r.rank): (r.next_track_id, r.probability) for r in model} == want
    assert next_track_model(recent_tracks(spark.createDataFrame([], PLAYS))).collect() == []


def test_the_track_before_the_last_one_counts(spark):
    """Made-up sessions: after b comes c if a was before it, and d if x was."""
    rows = [(f"u{i}", datetime(2008, 1, 1) + timedelta(minutes=m), t) for i in range(20) for m, t in enumerate("abc" if i % 2 else "xbd")]
    steps = recent_tracks(spark.createDataFrame(rows, PLAYS))
    found = predict_next(steps.where(F.size("recent") == 2), next_track_model(steps))
    assert {(r.recent[0], r.predicted[0]) for r in found.collect()} == {("a", "c"), ("x", "d")}


def hits(spark, steps):
    """Share of the plays of unseen listeners among ten predictions, by recent tracks and by popularity alone."""
    held = F.pmod(F.crc32("user_id"), F.lit(5)) == 0
    model = next_track_model(steps.where(~held)).persist()
    hit = F.avg(F.array_contains("predicted", F.col("track_id")).cast("int"))
    out = [predict_next(steps.where(held), m).agg(hit).first()[0] for m in (model, model.where(F.size("recent") == 0))]
    model.unpersist()
    return out
