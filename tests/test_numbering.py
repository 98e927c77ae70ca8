"""Short numbers for long ids, and the jobs that shuffle them instead of the ids."""

import random
from datetime import datetime, timedelta

from encore.operators import sequences
from encore.operators.numbering import numbered, with_values
from encore.operators.similarity import similar_items
from tests.test_plans import executed_plan

T0 = datetime(2008, 1, 1)


def test_numbers_sort_like_the_values_and_turn_back_into_them(spark):
    """Made-up names: repeated, empty, null and beyond ASCII."""
    names = [f"n{i * 7919 % 1000}" for i in range(1500)] + ["", None, "Ž", "é", "\U0001d11e", "\uffee"]
    numbers = numbered(spark.createDataFrame([(n,) for n in names], "name string").repartition(5), "name")
    want = sorted({n for n in names if n is not None}, key=lambda n: n.encode())
    assert sorted((r.number, r["name"]) for r in numbers.collect()) == list(enumerate(want))
    lists = spark.createDataFrame([(1, [3, 0, 3]), (2, []), (3, [5])], "id int, names array<int>")
    got = {r.id: r.names for r in with_values(lists, "names", numbers, "name").collect()}
    assert got == {1: [want[3], want[0], want[3]], 2: [], 3: [want[5]]}


def test_pairs_of_items_are_counted_by_one_number(spark):
    pairs = spark.createDataFrame([(f"a{i % 7}", f"u{i % 11}") for i in range(60)], "artist_id string, user_id string")
    plan = executed_plan(similar_items(pairs))
    assert "hashpartitioning(a#" not in plan and "hashpartitioning(_groupingexpression" in plan


def test_sessions_are_asked_only_for_pairs_they_hold(spark, monkeypatch):
    rng, rounds, whole = random.Random(5), [], sequences._continued

    def counted(asked, heard):
        longer = whole(asked, heard)
        rounds.append((asked.count(), longer.count()))
        return longer

    monkeypatch.setattr(sequences, "_continued", counted)
    rows = [(f"u{u}", s, T0 + timedelta(minutes=m), t) for u in range(15) for s in (1, 2) for m, t in enumerate(rng.sample("abcdefgh", 3))]
    plays = spark.createDataFrame(rows, "user_id string, session_no long, ts timestamp, track_id string")
    assert not sequences.frequent_sequences(plays, 1, 5).isEmpty()
    assert rounds[0] == (90, 90) and rounds[1] == (30, 30)
