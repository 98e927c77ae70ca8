import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from encore.streaming import feed, report

T0 = datetime(2009, 3, 1, 12, 0)


def made_up_feed():
    """Deliveries for the test: repeats, resends, a late and an incomplete delivery."""
    rows = []
    for i in range(12):
        ts = T0 + timedelta(minutes=7 * i)
        rows.append((i, ts + timedelta(seconds=5), f"u{i % 2}", ts, "a", "A", f"t{i % 3}", "T"))
    rows.append((3, rows[3][1], *rows[3][2:]))                                       # repeated delivery
    rows.append((100, T0 + timedelta(hours=3), "u0", T0, "a", "A", "t0", "T"))       # resent play
    rows.append((101, T0 + timedelta(days=3), "u1", T0 + timedelta(minutes=1), "a", "A", "t9", "T"))  # late
    rows.append((102, T0 + timedelta(hours=4), None, T0, "a", "A", "t1", "T"))       # incomplete
    return rows


def run_in_two_parts(spark, start, rows=None):
    rows = rows or sorted(made_up_feed(), key=lambda r: r[1])
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, out, ckpt = (os.path.join(work, n) for n in ("source", "out", "checkpoint"))
    os.makedirs(source)
    half = len(rows) // 2
    for i, part in enumerate((rows[:half], rows[half:])):
        folder = os.path.join(work, f"part{i}")
        spark.createDataFrame(part, feed.FEED_SCHEMA).coalesce(1).write.parquet(folder)
        name = [f for f in os.listdir(folder) if f.startswith("part-")][0]
        target = os.path.join(source, f"d{i}.parquet")
        os.rename(os.path.join(folder, name), target)
        os.utime(target, (1_000_000_000 + i, 1_000_000_000 + i))
        start(feed.read_feed_stream(spark, source), out, ckpt).awaitTermination()
    return out


def test_ingest_stores_each_delivery_once(spark):
    out = run_in_two_parts(spark, feed.start_feed_ingest)
    plays = feed.ingested_plays(spark, out)
    ids = sorted(r.delivery_id for r in plays.collect())
    assert ids == sorted(list(range(12)) + [100, 101])
    quarantine = feed.read_batches(spark, os.path.join(out, "quarantine"), feed.FEED_SCHEMA)
    assert [r.delivery_id for r in quarantine.collect()] == [102]


def test_running_counts_drop_late_and_count_resends(spark):
    out = run_in_two_parts(spark, lambda s, o, c: feed.start_count_job(s, [F.col("track_id")], o, c))
    got = {r.track_id: r["count"] for r in feed.current_counts(spark, out, "track_id string", ["track_id"]).collect()}
    assert got == {"t0": 5, "t1": 4, "t2": 4}


def test_sessions_from_the_stream(spark):
    out = run_in_two_parts(spark, lambda s, o, c: feed.start_session_job(s, o, c, 1_200_000))
    got = sorted((r.user_id, r.plays) for r in feed.streamed_sessions(spark, out).collect())
    # u0 plays every 14 minutes (plus a resent play at T0), u1 likewise: one session each
    assert got == [("u0", 7), ("u1", 6)]
    top = feed.top_tracks_in_streamed_sessions(spark, out, 1, 2).collect()
    assert [(r.track_id, r["count"]) for r in top] == [("t0", 3), ("t1", 2)]


def test_repeats_are_dropped_however_late(spark):
    """A delivery that comes again days later, after a restart, is stored once."""
    rows = sorted(made_up_feed(), key=lambda r: r[1])
    late = [rows[0], rows[5], *rows[1:3]]
    out = run_in_two_parts(spark, feed.start_feed_ingest, rows + late + [rows[-1]] * (len(rows) - len(late)))
    ids = sorted(r.delivery_id for r in feed.ingested_plays(spark, out).collect())
    assert ids == sorted(list(range(12)) + [100, 101])


def test_report_is_kept_current_in_any_order_of_arrival(spark):
    want = [(5, "t0", "T", "a", "A"), (4, "t1", "T", "a", "A")]
    rows = made_up_feed()
    for order in (sorted(rows, key=lambda r: r[1]), rows[::-1]):
        out = run_in_two_parts(spark, lambda s, o, c: report.start_report_job(s, o, c, 5, 2, 1_200_000), order)
        assert sorted(map(tuple, report.current_report(spark, out).collect()), reverse=True) == want


def test_a_micro_batch_of_many_days_leaves_few_files(spark):
    rows = [(i, T0 + timedelta(days=i), f"u{i % 3}", T0 + timedelta(days=i), "a", "A", "t", "T") for i in range(120)]
    out = run_in_two_parts(spark, feed.start_feed_ingest, rows)
    files = [name for _, _, names in os.walk(os.path.join(out, "seen")) for name in names if name.endswith(".parquet")]
    assert len(files) == 2
    assert feed.ingested_plays(spark, out).count() == 120


def test_new_deliveries_are_dealt_to_several_tasks(spark):
    deliveries = spark.range(30_000).select(
        F.col("id").alias("delivery_id"), F.lit(T0).alias("received_at"), F.lit("u").alias("user_id"), F.lit(T0).alias("ts"),
        *[F.lit("x").alias(c) for c in feed.FEED_COLUMNS[4:]])
    new = feed.new_deliveries(deliveries, 0, tempfile.mkdtemp(prefix="stream-test-"))
    assert new.rdd.getNumPartitions() > 1 and new.count() == 30_000
    new.unpersist()
