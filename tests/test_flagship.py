from datetime import datetime, timedelta

import pytest

from encore.operators.catalog import enrich_tracks
from encore.operators.cleaning import valid_plays
from encore.plans import check_sql, flagship
from tests.helpers import assert_same_rows, duck, rows_of, spark_rows

BASE = datetime(2008, 4, 25, 12, 0, 0)

# Made-up plays (listener, minute, track). At a 20-minute gap cyd has one session of four plays, ann one of
# three (with a pause of exactly 20 minutes) and one of two, ben one of two and one of one.
SMALL_LOG = [
    ("ann", 0, "s1"), ("ann", 10, "s2"), ("ann", 30, "s1"), ("ann", 51, "s3"), ("ann", 52, "s3"),
    ("ben", 5, "s4"), ("ben", 6, "s2"), ("ben", 100, "s5"),
    ("cyd", 200, "s4"), ("cyd", 210, "s4"), ("cyd", 220, "s4"), ("cyd", 230, "s1"),
]


def small_plays(spark):
    rows = [(u, BASE + timedelta(minutes=m), t) for u, m, t in SMALL_LOG]
    return spark.createDataFrame(rows, "user_id string, ts timestamp, track_id string")


@pytest.mark.parametrize("n,k,expected", [
    (2, 5, [("s1", 3), ("s4", 3), ("s2", 1)]),
    (3, 5, [("s1", 3), ("s4", 3), ("s3", 2), ("s2", 1)]),  # ann's and ben's sessions of two plays tie for the third place
    (2, 1, [("s1", 3)]),
    (1, 5, [("s4", 3), ("s1", 1)]),
    (0, 5, []),
    (3, 0, []),
])
def test_small_log(spark, n, k, expected):
    got = flagship.top_tracks_from_plays(small_plays(spark), n, k).collect()
    assert [(r.track_id, r["count"]) for r in got] == expected


def test_negative_parameters_are_refused(spark):
    with pytest.raises(ValueError):
        flagship.top_tracks_from_plays(small_plays(spark), -1, 5)
    with pytest.raises(ValueError):
        flagship.top_tracks_from_plays(small_plays(spark), 3, 5, gap_ms=-1)


def test_input_order_and_partitioning_change_nothing(spark):
    plays = small_plays(spark)
    a = flagship.top_tracks_from_plays(plays, 3, 5).collect()
    b = flagship.top_tracks_from_plays(plays.repartition(7).orderBy("track_id"), 3, 5).collect()
    assert a == b


@pytest.mark.parametrize("name", ["top_tracks_in_longest_sessions", "custom_source_sink",
                                  "enriched_top_tracks"])
def test_matches_duckdb(spark, sf001, name):
    got = spark_rows(getattr(flagship, name)(spark, sf001))
    want = rows_of(duck(sf001, check_sql(name)))
    assert_same_rows(got, want, ordered=True)


def test_events_published_values(spark, sf0001):
    got = flagship.custom_source_sink(spark, sf0001).collect()
    assert [(r.track_id, r["count"]) for r in got][:4] == [("26", 16), ("60", 13), ("9", 13), ("90", 13)]


def test_enrichment_keeps_every_spelling(spark):
    log = spark.createDataFrame([
        ("u1", BASE, "a1", "Band", "t1", "Song"),
        ("u2", BASE, "a1", "Band", "t1", "Song"),
        ("u1", BASE, "a1", "Band", "t1", "Song (live)"),
        ("u1", BASE, None, None, "t2", "Other"),
        (None, BASE, None, None, "t2", "Typo"),
    ], "user_id string, ts timestamp, artist_id string, artist_name string, track_id string, track_name string")
    counts = spark.createDataFrame([("t1", 3), ("t2", 1)], "track_id string, count long")
    got = sorted(tuple(r) for r in enrich_tracks(counts, valid_plays(log), 2).collect())
    assert got == sorted([(3, "t1", "Song", "a1", "Band"), (3, "t1", "Song (live)", "a1", "Band"),
                          (1, "t2", "Other", None, None)])
