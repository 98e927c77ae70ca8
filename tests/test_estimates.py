from encore.operators.cleaning import valid_plays
from encore.operators.log_stats import approx_distinct_per_group, heavy_hitter_tracks
from encore.operators.session_stats import session_size_quantiles
from encore.operators.sessions import session_summary
from encore.sources import tables
from pyspark.sql import functions as F


def _plays(spark, d):
    return valid_plays(tables.listens(spark, d)).select("user_id", "ts", "track_id")


def _check_distinct(spark, d, group, counted, name):
    plays = _plays(spark, d)
    est = {r[0]: r[1] for r in approx_distinct_per_group(plays, group, counted, name).collect()}
    exact = {r[0]: r[1] for r in plays.groupBy(group).agg(F.countDistinct(counted)).collect()}
    assert est.keys() == exact.keys()
    errors = sorted(abs(est[k] - exact[k]) / exact[k] for k in exact)
    assert errors[-1] <= 0.15
    assert errors[int(0.9 * (len(errors) - 1))] <= 0.05


def test_distinct_listeners_per_track(spark, sf001):
    _check_distinct(spark, sf001, "track_id", "user_id", "listeners")


def test_distinct_tracks_per_user(spark, sf001):
    _check_distinct(spark, sf001, "user_id", "track_id", "tracks")


def test_heavy_hitters(spark, sf001):
    plays = _plays(spark, sf001)
    total = plays.count()
    got = {r.track_id: r.est_count for r in heavy_hitter_tracks(plays, 0.001).collect()}
    exact = {r.track_id: r["count"] for r in plays.groupBy("track_id").count().collect()}
    for t, c in exact.items():
        if c > 0.001 * total:
            assert t in got and abs(got[t] - c) <= 0.0001 * total
        if c < 0.0009 * total:
            assert t not in got


def test_session_size_quantiles(spark, sf001):
    summary = session_summary(_plays(spark, sf001))
    probs = [0.5, 0.9, 0.99, 0.999]
    got = [(r.p, r.plays) for r in session_size_quantiles(summary, probs).collect()]
    sizes = sorted(r.plays for r in summary.select("plays").collect())
    n = len(sizes)
    assert [p for p, _ in got] == probs
    values = [v for _, v in got]
    assert values == sorted(values)
    for p, v in got:
        below = sum(1 for s in sizes if s < v)
        upto = sum(1 for s in sizes if s <= v)
        assert below - 0.01 * n <= p * n <= upto + 0.01 * n


def test_heavy_hitters_with_few_counters(spark):
    import numpy as np
    # a made-up skewed play distribution over 300 tracks, spread over several partitions
    rng = np.random.default_rng(1)
    ids = rng.zipf(1.4, 20_000) % 300
    plays = spark.createDataFrame([(f"t{i:03d}",) for i in ids], "track_id string").repartition(6)
    total = len(ids)
    share, error = 0.02, 0.005
    got = {r.track_id: r.est_count for r in heavy_hitter_tracks(plays, share, error).collect()}
    exact = {}
    for i in ids:
        exact[f"t{i:03d}"] = exact.get(f"t{i:03d}", 0) + 1
    for t, c in exact.items():
        if c > share * total:
            assert t in got
        if c < (share - error) * total:
            assert t not in got
        if t in got:
            assert abs(got[t] - c) <= error * total
