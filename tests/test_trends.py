"""Bursts against every choice of runs, and the session gap recovered from made-up logs."""

import itertools
import math
import random
from datetime import date, datetime, timedelta

import numpy as np

from encore.operators.trends import best_bursts, session_gap_from_data, trending_tracks

PLAYS = "user_id string, ts timestamp, track_id string"
T0 = datetime(2008, 1, 1)


def best_by_trying_all(gains, price):
    runs = [(a, b) for a in range(len(gains)) for b in range(a, len(gains))]
    best = (0.0, 0, [])
    for r in range(1, 4):
        for chosen in itertools.combinations(runs, r):
            if all(x[1] + 1 < y[0] for x, y in zip(chosen, chosen[1:])):
                score = sum(sum(gains[a:b + 1]) - price for a, b in chosen)
                days = sum(b - a + 1 for a, b in chosen)
                if (round(score, 9), -days) > (round(best[0], 9), -best[1]):
                    best = (score, days, list(chosen))
    return best


def test_bursts_equal_the_best_of_all_choices():
    rng = random.Random(5)
    for _ in range(60):
        plays = [rng.choice([0, 0, 1, 2, 9]) for _ in range(8)]
        expected = [rng.uniform(0.2, 3) for _ in plays]
        days = [i for i, n in enumerate(plays) if n]
        between = [sum(expected[a + 1:b]) for a, b in zip([-1, *days], days)]
        got = best_bursts(days, [plays[d] for d in days], [expected[d] for d in days], between, 2.0)
        gains = [n * math.log(2) - e for n, e in zip(plays, expected)]
        score, _, want = best_by_trying_all(gains, 2.0)
        assert math.isclose(sum(sum(gains[a:b + 1]) - 2 for a, b in got), score, abs_tol=1e-9)
        assert got == want


def test_planted_burst_is_found_and_steady_tracks_are_left_alone(spark):
    steady = [(f"u{i % 7}", T0 + timedelta(days=d, minutes=i), t) for d in range(60) for t in ("a", "b") for i in range(10)]
    burst = [(f"u{i}", T0 + timedelta(days=d, hours=5), "hit") for d in (30, 31) for i in range(40)] + [("u1", T0, "hit")]
    got = trending_tracks(spark.createDataFrame(steady + burst, PLAYS)).collect()
    assert [(r.track_id, r.first_day, r.last_day, r.plays, r.listeners) for r in got] == [("hit", date(2008, 1, 31), date(2008, 2, 1), 80, 40)]
    days = (2 * (20 + 40)) / (60 * 20 + 81)
    assert math.isclose(got[0].expected_plays, 81 * days) and math.isclose(got[0].score, 80 * math.log(2) - 81 * days - 2 * math.log(60))
    assert trending_tracks(spark.createDataFrame(steady, PLAYS)).collect() == []
    assert trending_tracks(spark.createDataFrame([], PLAYS)).collect() == []


def test_session_gap_is_recovered(spark):
    rng = np.random.default_rng(2)
    pauses, breaks = np.exp(rng.normal(math.log(240_000), 0.3, 6000)), np.exp(rng.normal(math.log(40_000_000), 0.8, 2000))
    rows = []
    for user in range(20):
        gaps = np.concatenate([pauses[user::20], breaks[user::20]])
        times = np.cumsum(rng.permutation(gaps).round())
        rows += [(f"u{user}", T0 + timedelta(milliseconds=float(t)), "t") for t in times]
    got = session_gap_from_data(spark, spark.createDataFrame(rows, PLAYS)).first()
    assert abs(math.log(got.pause_ms / 240_000)) < 0.03 and abs(math.log(got.break_ms / 40_000_000)) < 0.1
    assert abs(got.break_share - 0.25) < 0.02 and abs(got.pause_sd - 0.3) < 0.02 and abs(got.break_sd - 0.8) < 0.05
    dense = [w / sd * math.exp(-(math.log(got.gap_ms / m)) ** 2 / (2 * sd * sd)) for w, m, sd in (
        (1 - got.break_share, got.pause_ms, got.pause_sd), (got.break_share, got.break_ms, got.break_sd))]
    assert math.isclose(*dense, rel_tol=1e-6) and got.pause_ms < got.gap_ms < got.break_ms
    assert session_gap_from_data(spark, spark.createDataFrame(rows[:2], PLAYS)).collect() == []
