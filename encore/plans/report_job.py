"""The file-to-file report job and its restart-safe commit.

``run_report_job`` reads headerless tab-separated play-log files, optionally
rebuilds missing track ids, drops incomplete plays, ranks the tracks played
most within the longest sessions, attaches their attributes and writes one
CSV report into a folder that must not exist.

Restarts: the report is first written into a fresh staging folder next to
the output, together with a small file naming the run (its arguments); the
staging folder is then renamed to the output path in one file-system rename.
A stopped attempt therefore never leaves a partial report at the output
path, and a restarted run with the same arguments either finishes the work or,
when the report is already there, leaves it untouched. Any other existing
data at the output path is refused.

Run with ``spark-submit --py-files encore.zip encore/plans/report_job.py
INPUT OUTPUT N K GAP_MS INFER [QUOTES] [ONE_ROW_PER_TRACK]`` or ``python -m
encore.plans.report_job`` with the same arguments. INFER rebuilds missing
track ids. QUOTES (true unless given) false keeps double quotes as ordinary
characters, so that a stray one loses no play. ONE_ROW_PER_TRACK (false
unless given) names each track by its most frequent spelling only.
"""

from __future__ import annotations

import hashlib
import json
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.plans.flagship import DEFAULT_SESSIONS, DEFAULT_TRACKS, enriched_top_tracks_from_log
from encore.operators.cleaning import valid_plays
from encore.operators.sessions import DEFAULT_GAP_MS
from encore.session import scratch_path
from encore.sources.play_log import read_play_log_files
from encore.sources.files import exists as path_exists
from encore.sources.files import hadoop_path, rename
from encore.sources.report import read_report, write_report
from encore.sources.tables import PLAY_SCHEMA

RUN_FILE = "_REPORT_RUN"


def report_from_files(spark: SparkSession, input_path: str, n: int = DEFAULT_SESSIONS,
                      k: int = DEFAULT_TRACKS, gap_ms: int = DEFAULT_GAP_MS,
                      infer_ids: bool = False, quotes: bool = True, one_row_per_track: bool = False) -> DataFrame:
    """The report rows for play-log files, without writing them.

    The text is parsed once into a table under the shared checkpoint folder,
    which the steps of the report then read column by column.
    """
    plays = scratch_path(spark, "report-plays")
    valid_plays(read_play_log_files(spark, input_path, quotes=quotes), infer_ids).write.parquet(plays)
    log = spark.read.schema(PLAY_SCHEMA).parquet(plays)
    return enriched_top_tracks_from_log(log, n, k, gap_ms, one_row_per_track=one_row_per_track)


def run_fingerprint(*arguments: str | int | bool) -> str:
    """A digest that names a run by its arguments."""
    return hashlib.sha256(json.dumps(arguments).encode()).hexdigest()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = hadoop_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def run_report_job(spark: SparkSession, input_path: str, output_path: str, n: int = DEFAULT_SESSIONS,
                   k: int = DEFAULT_TRACKS, gap_ms: int = DEFAULT_GAP_MS, infer_ids: bool = False,
                   quotes: bool = True, one_row_per_track: bool = False) -> str:
    """Write the report for ``input_path`` to ``output_path``; return 'written' or 'already done'.

    Raises ``FileExistsError`` when the output path holds anything but the
    finished report of this very run.
    """
    output_path = output_path.rstrip("/")
    fingerprint = run_fingerprint(input_path, output_path, n, k, gap_ms, infer_ids, quotes, one_row_per_track)
    if path_exists(spark, output_path):
        if _read_text(spark, f"{output_path}/{RUN_FILE}") == fingerprint:
            return "already done"
        raise FileExistsError(f"output path already exists: {output_path}")
    report = report_from_files(spark, input_path, n, k, gap_ms, infer_ids, quotes, one_row_per_track)
    staging = stage_report(spark, report, output_path, fingerprint)
    commit_report(spark, staging, output_path)
    return "written"


def stage_report(spark: SparkSession, report: DataFrame, output_path: str, fingerprint: str) -> str:
    """Write the report and the run file into a fresh staging folder beside the output."""
    fs, out = hadoop_path(spark, output_path)
    staging = f"{out.getParent().toString()}/.{out.getName()}.staging-{uuid.uuid4().hex}"
    write_report(report, staging)
    _write_text(spark, f"{staging}/{RUN_FILE}", fingerprint)
    return staging


def commit_report(spark: SparkSession, staging: str, output_path: str) -> None:
    """Move a finished staging folder to the output path in one rename; fails if the path exists by then."""
    rename(spark, staging, output_path)


def _switch(text: str) -> bool:
    return text.lower() in ("true", "1", "yes")


def main(argv: list[str]) -> None:
    if not 6 <= len(argv) <= 8:
        raise SystemExit("usage: report_job INPUT OUTPUT N K GAP_MS INFER [QUOTES] [ONE_ROW_PER_TRACK]")
    from encore.session import build_session
    spark = build_session("encore-report-job")
    input_path, output_path, n, k, gap_ms, *switches = argv
    print(run_report_job(spark, input_path, output_path, int(n), int(k), int(gap_ms), *map(_switch, switches)))
    read_report(spark, output_path).show(truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
