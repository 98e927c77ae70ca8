"""Structured Streaming jobs over the delivery feed of plays.

Deliveries (``delivery_id, received_at`` and the six play columns) arrive as
parquet files in a folder, read as a stream in arrival order. Every job
first drops repeated deliveries of a ``delivery_id``, however late they come:
the ids seen so far are stored with their day of ``received_at``, sorted by it,
and as repeats are identical rows, each micro-batch reads the days it holds only.

Outputs are written with ``foreachBatch`` into folders named after the
micro-batch id and committed by rename (``files.write_once``): when a stopped
job restarts from its checkpoint and replays its last micro-batch, the
already committed folder is kept and nothing is written twice. Readers turn
these folders into the current result.

* ``start_feed_ingest``: complete deliveries to a play table, the rest to a
  quarantine.
* ``start_session_job``: valid, not-late plays merged into a sessions table
  (see ``operators.session_store``), the plays themselves kept for rankings,
  and dropped late deliveries reported.
* ``start_count_job``: play counts per key (tracks, hourly or sliding
  windows); each micro-batch appends its own counts, and readers sum them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.plays import is_valid_play, utc_date
from encore.operators.session_store import merge_plays_into_sessions, read_merged_sessions
from encore.sources.files import list_dirs, write_once

FEED_SCHEMA = ("delivery_id bigint, received_at timestamp, user_id string, ts timestamp, "
               "artist_id string, artist_name string, track_id string, track_name string")
FEED_COLUMNS = ["delivery_id", "received_at", "user_id", "ts", "artist_id", "artist_name",
                "track_id", "track_name"]
LATE_AFTER_MS = 24 * 60 * 60 * 1000
SEEN_SCHEMA = "delivery_id bigint, day date"
# New deliveries of a micro-batch that one task handles.
ROWS_PER_TASK = 100_000
LEAST_ROWS_PER_TASK = 10_000


def read_feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The deliveries in ``source_dir`` as a stream, a few files per micro-batch."""
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def new_deliveries(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """The deliveries of a micro-batch that no earlier one held, each once, with ``day``; their ids are stored under ``seen/``.

    A micro-batch that runs again after a stop is compared with the ones
    before it only, so it gives the same rows. They are cached; the caller releases them.
    """
    spark, seen = batch.sparkSession, f"{out_dir.rstrip('/')}/seen"
    days = {row["day"]: row["count"] for row in batch.groupBy(utc_date("received_at").alias("day")).count().collect()}
    earlier = (read_batches(spark, seen, SEEN_SCHEMA).where(F.col("day").isin(*days) & (F.col("batch") < _batch_name(batch_id)))
               .select("delivery_id"))
    rows = sum(days.values())
    # a small micro-batch is dealt to all cores; cached rows keep their partitions, and every table written from them gets as many files
    tasks = max(rows // ROWS_PER_TASK, min(rows // LEAST_ROWS_PER_TASK, spark.sparkContext.defaultParallelism)) + 1
    # dealt once: dropping repeats and the join both go by delivery_id
    new = (batch.repartition(tasks, "delivery_id").dropDuplicates(["delivery_id"]).withColumn("day", utc_date("received_at"))
           .join(earlier, "delivery_id", "left_anti").coalesce(tasks).persist())
    # sorted by day, so that later micro-batches skip the pages of other days; a folder for each day would mean thousands of tiny files
    write_once(new.select("delivery_id", "day").sortWithinPartitions("day"), _batch_dir(seen, batch_id), f"{out_dir.rstrip('/')}/_staging")
    return new


def is_late(late_after_ms: int = LATE_AFTER_MS) -> Column:
    """Received more than ``late_after_ms`` after the play started."""
    return (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(late_after_ms * 1000)


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={_batch_name(batch_id)}"


def start(deliveries: DataFrame, handler: Callable[[DataFrame, int], None], out_dir: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run ``handler`` on the new deliveries of every micro-batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = new_deliveries(batch, batch_id, out_dir)
        handler(new.drop("day"), batch_id)
        new.unpersist()

    writer = deliveries.select(*FEED_COLUMNS).writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --- ingest -------------------------------------------------------------------

def start_feed_ingest(deliveries: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Store each delivery once: complete plays to ``plays/``, the rest to ``quarantine/``."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        complete = is_valid_play()
        write_once(batch.where(complete), _batch_dir(f"{out}/plays", batch_id), f"{out}/_staging")
        write_once(batch.where(~complete), _batch_dir(f"{out}/quarantine", batch_id), f"{out}/_staging")

    return start(deliveries, handle, out, checkpoint, available_now)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows of every committed micro-batch folder under ``root``."""
    if not [d for d in list_dirs(spark, root) if d.startswith("batch=")]:
        return spark.createDataFrame([], f"{schema}, batch string")
    return spark.read.schema(f"{schema}, batch string").parquet(root)


def ingested_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """The play table written by ``start_feed_ingest``."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/plays", FEED_SCHEMA).drop("batch")


# --- sessions -------------------------------------------------------------------

def start_session_job(deliveries: DataFrame, out_dir: str, checkpoint: str, gap_ms: int,
                      late_after_ms: int = LATE_AFTER_MS, available_now: bool = True) -> StreamingQuery:
    """Merge valid, not-late plays into ``sessions/``; keep them in ``plays/``; report ``late/``."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = is_late(late_after_ms)
        write_once(batch.where(late), _batch_dir(f"{out}/late", batch_id), f"{out}/_staging")
        plays = batch.where(is_valid_play() & ~late).select("user_id", "ts", "track_id", "artist_id")
        write_once(plays, _batch_dir(f"{out}/plays", batch_id), f"{out}/_staging")
        merge_plays_into_sessions(batch.sparkSession, f"{out}/sessions", _batch_name(batch_id), plays, gap_ms)

    return start(deliveries, handle, out, checkpoint, available_now)


def streamed_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current sessions of ``start_session_job``: user_id, session_start, session_end, plays."""
    return read_merged_sessions(spark, f"{out_dir.rstrip('/')}/sessions").drop("month")


def streamed_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid, not-late plays kept by ``start_session_job``."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/plays",
                        "user_id string, ts timestamp, track_id string, artist_id string").drop("batch")


def top_tracks_in_streamed_sessions(spark: SparkSession, out_dir: str, n: int, k: int) -> DataFrame:
    """The flagship ranking over the sessions kept current by ``start_session_job``.

    The ``n`` largest sessions (at most ``n`` rows, broadcast) select their
    plays by listener and time span; those are counted per track.
    """
    sessions = streamed_sessions(spark, out_dir)
    chosen = (sessions.orderBy(F.desc("plays"), "user_id", "session_start").limit(n)
              .select("user_id", F.col("session_start").alias("s0"), F.col("session_end").alias("s1")))
    plays = streamed_plays(spark, out_dir)
    inside = plays.join(F.broadcast(chosen), "user_id").where(F.col("ts").between(F.col("s0"), F.col("s1")))
    counts = inside.groupBy("track_id").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), "track_id").limit(k)


# --- running counts -------------------------------------------------------------

def start_count_job(deliveries: DataFrame, keys: list[Column], out_dir: str, checkpoint: str,
                    late_after_ms: int = LATE_AFTER_MS, available_now: bool = True) -> StreamingQuery:
    """Play counts per ``keys`` over valid, not-late deliveries; each micro-batch appends its own."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(is_valid_play() & ~is_late(late_after_ms))
        counts = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
        write_once(counts, _batch_dir(f"{out}/counts", batch_id), f"{out}/_staging")

    return start(deliveries, handle, out, checkpoint, available_now)


def current_counts(spark: SparkSession, out_dir: str, key_schema: str, keys: list[str]) -> DataFrame:
    """The count per key over all micro-batches of ``start_count_job``."""
    counts = read_batches(spark, f"{out_dir.rstrip('/')}/counts", f"{key_schema}, count bigint")
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def hour_window() -> Column:
    return F.window("ts", "1 hour").alias("window")


def sliding_hour_window() -> Column:
    return F.window("ts", "1 hour", "15 minutes").alias("window")


WINDOW_USER_SCHEMA = "window struct<start: timestamp, end: timestamp>, user_id string"


def plays_and_listeners_per_window(spark: SparkSession, out_dir: str) -> DataFrame:
    """window_start, plays and distinct listeners from per-(window, listener) counts."""
    per_user = current_counts(spark, out_dir, WINDOW_USER_SCHEMA, ["window", "user_id"])
    return (per_user.groupBy(F.col("window.start").alias("window_start"))
            .agg(F.sum("count").alias("plays"), F.count(F.lit(1)).alias("listeners")))
