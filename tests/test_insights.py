"""Similar artists, resolved ids, retention and monthly lists on small made-up logs."""

import os
import random
import tempfile
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from encore.operators import similarity
from encore.operators.catalog import counted_catalog, enrich_tracks, usual_names
from encore.operators.cleaning import valid_plays
from encore.operators.monthly import listener_retention, recommendation_backtest
from encore.operators.names import resolve_track_ids
from encore.operators.ranking import count_track_plays
from encore.plans import report_job
from encore.sources.report import read_report

LOG = "user_id string, ts timestamp, artist_id string, artist_name string, track_id string, track_name string"
PLAYS = "user_id string, ts timestamp, track_id string"
T0 = datetime(2008, 1, 15)


def test_similar_items_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 4)  # members with more items are dealt in blocks
    rng = random.Random(7)
    pairs = [(f"a{rng.randrange(30)}", f"u{rng.randrange(25)}") for _ in range(300)]
    pairs += [(f"a{i}", "everything") for i in range(30)] + [("lonely", "hermit"), (None, "u1"), ("a1", None)]
    audience = defaultdict(set)
    for item, member in pairs:
        if item and member:
            audience[item].add(member)
    want = []
    for a in audience:
        scored = sorted((-len(audience[a] & audience[b]) / len(audience[a] | audience[b]), b) for b in audience if b != a and audience[a] & audience[b])
        want += [(a, rank, b, len(audience[a] & audience[b]), -s) for rank, (s, b) in enumerate(scored[:5], 1)]
    got = similarity.similar_items(spark.createDataFrame(pairs, "artist_id string, user_id string"), 5)
    assert sorted(map(tuple, got.select("artist_id", "rank", "similar", "common", "similarity").collect())) == sorted(want)


def test_spelling_changes_no_resolved_id(spark):
    def row(track, artist_id, artist, track_id):
        return ("u", T0, artist_id, artist, track_id, track)
    log = [row("Café Größe", "a1", "Émile", "t1"), row("Café Größe", "a1", "Émile", None), row("café größe", None, "émile", None),
           row("Café  Größe", "a1", "Émile", None), row("Intro", "a2", "X", "t2"), row("Intro", "a2", "X", "t3"), row("intro", "a2", "X", None),
           row(" ", "a3", "Y", "t4"), row(None, "a3", "Y", None), row(" ", "a3", "Y", None), row("Solo", None, "Émile", "t5"),
           row("Solo", "a9", "Émile", None), row("Solo", None, " ÉMILE ", None), row("Solo", None, None, None)]
    ids = [r.track_id for r in resolve_track_ids(spark.createDataFrame(log, LOG)).collect()]
    assert sorted(ids, key=str) == sorted(["t1"] * 3 + ["t2", "t3", "t4", "t5", "t5"] + [None] * 6, key=str)
    changes = [str.upper, lambda n: f" \t{n} ", lambda n: unicodedata.normalize("NFD", n)]
    for change in changes:
        spelled = [(*r[:3], r[3] and change(r[3]), r[4], r[5] and change(r[5])) for r in log]
        again = [r.track_id for r in resolve_track_ids(spark.createDataFrame(spelled, LOG)).collect()]
        assert sorted(again, key=str) == sorted(ids, key=str)


def test_retention_follows_its_laws(spark):
    rng = random.Random(3)
    rows = [(f"u{rng.randrange(40)}", T0 + timedelta(days=rng.randrange(500)), "t") for _ in range(300)]
    got = listener_retention(spark.createDataFrame(rows, PLAYS)).collect()
    assert all(r.retention == 1 for r in got if r.months_after == 0)
    assert sum(r.cohort_listeners for r in got if r.months_after == 0) == len({r[0] for r in rows})
    assert min(r.cohort for r in got) == min(f"{t:%Y-%m}" for _, t, _ in rows)
    active = {(f"{t:%Y-%m}", u) for u, t, _ in rows}
    assert sum(r.active_listeners for r in got) == len(active)


def test_backtest_skips_months_beside_an_empty_one(spark):
    def play(user, month, minute, track):
        return (user, datetime(2008, month, 3) + timedelta(minutes=minute), track)
    plays = [play("a", 1, i, "long") for i in range(3)] + [play(u, 1, 600 + 60 * i, "often") for i, u in enumerate("bcde")]
    plays += [play("a", 2, 0, "long"), play("b", 2, 0, "often"), play("c", 2, 0, "often"), play("d", 2, 0, "new")]
    plays += [play("a", 4, 0, "often")]
    got = recommendation_backtest(spark.createDataFrame(plays, PLAYS), 1, 1).collect()
    assert sorted(map(tuple, got)) == [("2008-02", "longest_sessions", 4, 1), ("2008-02", "most_played", 4, 2)]


def spelled_log(spark):
    rows = [("u", T0, "a", "A", "t1", "One"), ("u", T0, "a", "A", "t1", "One (Live)"), ("u", T0, "a", "A", "t1", "One (Live)"),
            ("v", T0, None, None, "t2", "Two"), ("v", T0, "b", None, "t2", "Two"), ("v", None, "b", None, "t3", "Three")]
    return valid_plays(spark.createDataFrame(rows, LOG))


def test_counted_catalog_equals_enriched_counts(spark):
    log = spelled_log(spark)
    want = sorted(map(tuple, enrich_tracks(count_track_plays(log), log).collect()), key=repr)
    assert sorted(map(tuple, counted_catalog(log).collect()), key=repr) == want and len(want) == 4


def test_usual_names_give_one_row_per_track(spark):
    log = spelled_log(spark)
    got = sorted(map(tuple, usual_names(count_track_plays(log), log).collect()))
    assert got == [(2, "t2", "Two", "b", None), (3, "t1", "One (Live)", "a", "A")]


def test_report_reads_its_text_once_and_keeps_quoted_plays(spark):
    folder = tempfile.mkdtemp(prefix="report-settings-")
    with open(os.path.join(folder, "plays.tsv"), "w") as f:  # made-up plays, one with a stray quote
        f.write('u1\t2009-01-01T00:00:00Z\ta\t"A\tt1\tOne\nu1\t2009-01-01T00:05:00Z\ta\tA\tt2\tTwo\n')
    report = report_job.report_from_files(spark, folder, quotes=False)
    assert "FileScan text" not in report._jdf.queryExecution().toString()
    out = os.path.join(folder, "report")
    assert report_job.run_report_job(spark, folder, out, 1, 10, 600_000, False, False, True) == "written"
    assert {(r.musicbrainz_track_id, r.artist_name) for r in read_report(spark, out).collect()} == {("t1", '"A'), ("t2", "A")}
    assert report_job.report_from_files(spark, folder).select(F.count("*")).first()[0] == 1
