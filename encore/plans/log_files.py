"""Jobs over raw play-log lines and the report file.

``log_lines`` holds the lines of tab-separated play-log files with their file
name and line number; these jobs parse and check them the same way the file
reader does, keeping each line's origin.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from encore.operators.deliveries import unique_deliveries
from encore.operators.play_history import merge_plays
from encore.operators.session_store import read_snapshot, write_snapshot
from encore.plans.flagship import enriched_top_tracks
from encore.session import scratch_path
from encore.sources import tables
from encore.sources.play_log import check_play_lines, parse_play_lines, split_play_lines
from encore.sources.report import read_report
from encore.sources.report import write_report as write_report_file

logger = logging.getLogger(__name__)


def read_play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty line parsed into the six play columns, with file and line number."""
    return parse_play_lines(tables.log_lines(spark, tables_dir))


def read_play_log_no_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``read_play_log`` with double quotes treated as ordinary characters."""
    return parse_play_lines(tables.log_lines(spark, tables_dir), quotes=False)


def validate_play_log(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Status and first failing check of every line.

    Accepted lines are written as typed plays to ``accepted`` and rejected ones
    with their reason to ``quarantine`` under ``output_path`` (by default a
    fresh folder under the shared checkpoint folder); their counts are logged.
    """
    path = output_path or scratch_path(spark, "validated-play-log")
    lines = tables.log_lines(spark, tables_dir)
    for row in split_play_lines(lines, f"{path}/accepted", f"{path}/quarantine").orderBy("status", "reason").collect():
        logger.info("%s lines: %s %s", row["lines"], row["status"], row["reason"] or "")
    return check_play_lines(lines).select("file_name", "line_no", "status", "reason")


def write_report(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the enriched flagship result as the CSV report and read it back.

    Without ``output_path`` a fresh folder under the shared checkpoint folder
    is used.
    """
    path = output_path or scratch_path(spark, "report")
    write_report_file(enriched_top_tracks(spark, tables_dir), path)
    return read_report(spark, path)


def merged_play_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Store every play of the log files, the play log and the delivery feed once, and return the table read back.

    The table at ``table_path`` (by default a fresh folder under the shared
    checkpoint folder) is partitioned by month. Running the job again puts a
    new snapshot in place of the old one.
    """
    path = table_path or scratch_path(spark, "play-history")
    plays = merge_plays({"in_files": parse_play_lines(tables.log_lines(spark, tables_dir)),
                         "in_log": tables.listens(spark, tables_dir),
                         "in_feed": unique_deliveries(tables.scrobble_feed(spark, tables_dir))})
    write_snapshot(plays, path, "ts")
    columns = ", ".join(f"{name} {kind}" for name, kind in plays.dtypes)
    return read_snapshot(spark, path, columns).drop("month")
