"""The report of most played tracks, kept current over the delivery stream.

    python -m encore.streaming.report INPUT OUTPUT N K GAP_MS [SECONDS]

INPUT is the folder in which delivery files arrive, OUTPUT the job's own
folder. With SECONDS the job keeps running and looks for new files that often;
without, it takes what has arrived and ends. Started again with the same
folders, it goes on where it stopped.

Each micro-batch adds its plays and the names they carry, merges the plays
into the stored sessions and writes a new report. Plays count however late
they come, and the order in which they arrive changes nothing.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.plays import is_valid_play
from encore.operators.catalog import ATTRIBUTES, REPORT_COLUMNS, enrich_tracks
from encore.operators.ranking import count_track_plays, top_k, top_tracks
from encore.operators.session_store import merge_plays_into_sessions, read_merged_sessions
from encore.operators.sessions import plays_in_sessions
from encore.sources.files import list_dirs, write_once
from encore.streaming.feed import read_batches, read_feed_stream, start

REPORT_SCHEMA = "count bigint, track_id string, track_name string, artist_id string, artist_name string"
PLAYS_SCHEMA = "user_id string, ts timestamp, track_id string"


def start_report_job(deliveries: DataFrame, out_dir: str, checkpoint: str, n: int, k: int, gap_ms: int,
                     every_seconds: int | None = None) -> StreamingQuery:
    """Keep the report on the ``k`` tracks played most within the ``n`` longest sessions current under ``out_dir``."""
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:012d}"
        valid = batch.where(is_valid_play())
        tables = {"plays": valid.select("user_id", "ts", "track_id"), "names": valid.select(*ATTRIBUTES).distinct()}
        for table, rows in tables.items():
            write_once(rows, f"{out}/{table}/batch={name}", f"{out}/_staging")
        merge_plays_into_sessions(spark, f"{out}/sessions", name, valid, gap_ms)
        sessions = read_merged_sessions(spark, f"{out}/sessions")
        longest = top_k(sessions, n, [F.desc("plays"), F.asc("user_id"), F.asc("session_start")])
        plays = read_batches(spark, f"{out}/plays", PLAYS_SCHEMA)
        counts = top_tracks(count_track_plays(plays_in_sessions(plays, longest, n, gap_ms)), k)
        names = read_batches(spark, f"{out}/names", ", ".join(f"{c} string" for c in ATTRIBUTES))
        write_once(enrich_tracks(counts, names, k).coalesce(1), f"{out}/report/batch={name}", f"{out}/_staging")

    return start(deliveries, handle, out, checkpoint, available_now=every_seconds is None,
                 processing_time=every_seconds and f"{every_seconds} seconds")


def current_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest report: count, track_id, track_name, artist_id, artist_name."""
    folder = f"{out_dir.rstrip('/')}/report"
    reports = [d for d in list_dirs(spark, folder) if d.startswith("batch=")]
    if not reports:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{folder}/{reports[-1]}").select(*REPORT_COLUMNS)


def main(argv: list[str]) -> None:
    if len(argv) not in (5, 6):
        raise SystemExit("usage: report INPUT OUTPUT N K GAP_MS [SECONDS]")
    from encore.session import build_session
    spark = build_session("encore-streaming-report")
    source, out = argv[:2]
    n, k, gap_ms, *seconds = map(int, argv[2:])
    start_report_job(read_feed_stream(spark, source), out, f"{out.rstrip('/')}/_checkpoint", n, k, gap_ms, *seconds).awaitTermination()
    current_report(spark, out).show(truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
