"""Stored tables: a month-partitioned snapshot (of sessions or plays) and an incrementally merged sessions table.

Both layouts commit by renaming a finished folder into place, so readers
never see half-written data and a restarted writer never doubles rows. Older
versions are left in place rather than deleted; readers pick the newest
committed one.

Snapshot table (``write_snapshot``)::

    <path>/snapshot-<sequence>/month=YYYY-MM/part-*.parquet

Merged table (``merge_plays_into_sessions``), one version folder per month
and batch::

    <path>/month=YYYY-MM/v=<batch>/part-*.parquet
    <path>/_batches/<batch>            applied-batch markers
    <path>/_covers/<batch>             names of other batches merged with it

A batch is computed from the table *as it was before that batch* (every
month's newest version older than the batch), so a batch that stopped after
committing some months can be run again and yields the same result.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.plays import epoch_millis, utc_month
from encore.operators.sessions import DEFAULT_GAP_MS, session_summary, slice_sessions
from encore.sources.files import exists as _exists
from encore.sources.files import list_dirs as _list_dirs
from encore.sources.files import list_names as _list_names
from encore.sources.files import mkdirs as _mkdirs
from encore.sources.files import rename as _rename
from encore.sources.files import touch as _touch

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "plays"]
STORED_SCHEMA = "user_id string, session_start timestamp, session_end timestamp, plays bigint"
# Plays of a batch whose sessions one task merges.
PLAYS_PER_TASK = 500_000
LEAST_PLAYS_PER_TASK = 50_000


# --- snapshot table -------------------------------------------------------------

def write_snapshot(rows: DataFrame, path: str, time_col: str = "session_start") -> str:
    """Store ``rows`` as a new snapshot partitioned by the UTC month of ``time_col``.

    The snapshot replaces the previous one for readers as soon as its folder
    is renamed into place; rows are never appended to an older snapshot.
    Returns the snapshot folder.
    """
    spark = rows.sparkSession
    path = path.rstrip("/")
    staging = f"{path}/_staging/{uuid.uuid4().hex}"
    (rows.withColumn("month", utc_month(time_col))
     .write.mode("errorifexists").partitionBy("month").parquet(staging))
    final = f"{path}/snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _rename(spark, staging, final)
    return final


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest committed snapshot of a table (``schema`` without month)."""
    path = path.rstrip("/")
    snapshots = [d for d in _list_dirs(spark, path) if d.startswith("snapshot-")]
    if not snapshots:
        raise FileNotFoundError(f"no snapshot under {path}")
    return spark.read.schema(f"{schema}, month string").parquet(f"{path}/{snapshots[-1]}")


# --- incrementally merged table ------------------------------------------------

def _month_versions(spark: SparkSession, path: str, before: str | None, months: set[str] | None = None) -> list[str]:
    """Folders holding each month's newest version older than ``before``, of finished batches only."""
    chosen, finished = [], set(_list_names(spark, f"{path}/_batches"))
    for month_dir in _list_dirs(spark, path):
        if not month_dir.startswith("month=") or months is not None and month_dir[len("month="):] not in months:
            continue
        versions = [v for v in _list_dirs(spark, f"{path}/{month_dir}") if v[:2] == "v=" and v[2:] in finished]
        if before is not None:
            versions = [v for v in versions if v[2:] < before]
        if versions:
            chosen.append(f"{path}/{month_dir}/{versions[-1]}")
    return chosen


def read_merged_sessions(spark: SparkSession, path: str, before: str | None = None,
                         months: set[str] | None = None) -> DataFrame:
    """The merged sessions table, optionally as it was before batch ``before`` or only some ``months`` of it."""
    path = path.rstrip("/")
    folders = _month_versions(spark, path, before, months)
    if not folders:
        return spark.createDataFrame([], f"{STORED_SCHEMA}, month string")
    return (spark.read.schema(f"{STORED_SCHEMA}, month string, v string")
            .option("basePath", path).parquet(*folders).drop("v"))


def _is_applied(spark: SparkSession, path: str, batch: str) -> bool:
    """Whether a finished batch is ``batch`` or covers it."""
    finished = set(_list_names(spark, f"{path}/_batches"))
    lists = [f"{path}/_covers/{b}" for b in _list_dirs(spark, f"{path}/_covers") if b in finished]
    return batch in finished or (bool(lists) and not spark.read.text(lists).where(F.col("value") == batch).isEmpty())


def merge_plays_into_sessions(spark: SparkSession, path: str, batch: str, plays: DataFrame,
                              gap_ms: int = DEFAULT_GAP_MS, covers: Iterable[str] = ()) -> str:
    """Apply one batch of valid plays (``user_id, ts``) to the merged sessions table.

    A play within ``gap_ms`` of a stored session extends it, a play bridging
    two sessions joins them, other plays open sessions. The plays of the batch
    are combined into sessions of their own first, then joined with stored ones. Only the listeners of
    the batch and the stored sessions that can touch its plays are re-read
    and re-sessionized; only the months holding changed sessions get a new
    version. ``batch`` names the batch and orders it (for example its date);
    applying a batch that is already applied changes nothing. A backlog can be
    merged at once as the batch of its last name; ``covers`` lists the other
    names in it, so that none of them is applied again. A new batch older than
    the newest applied one raises ``ValueError``, as later sessions were built
    without it. Returns 'applied' or 'already applied'.
    """
    path = path.rstrip("/")
    marker = f"{path}/_batches/{batch}"
    if _is_applied(spark, path, batch):
        return "already applied"
    newest = max(_list_names(spark, f"{path}/_batches"), default="")
    if batch < newest:
        raise ValueError(f"batch {batch} is older than {newest}, which is already applied")
    before = read_merged_sessions(spark, path, before=batch).withColumn(
        "start_ms", epoch_millis("session_start")).withColumn("end_ms", epoch_millis("session_end"))
    new = (session_summary(plays, gap_ms).withColumnRenamed("session_start_ms", "start_ms")
           .select(*SESSION_COLUMNS, F.lit(None).cast("string").alias("month"), "start_ms", F.col("session_end_ms").alias("end_ms")))
    earliest, number = plays.agg(F.min("ts"), F.count(F.lit(1))).first()
    if earliest is not None:
        # a literal bound reaches the parquet scan, which skips row groups of old sessions
        reach_back = F.lit(earliest) - F.expr(f"INTERVAL {gap_ms + 1} MILLISECONDS")
        candidates = before.where(F.col("session_end") >= reach_back)
    else:
        candidates = before.limit(0)
    reach = plays.groupBy("user_id").agg((epoch_millis(F.min("ts")) - gap_ms).alias("lo"), (epoch_millis(F.max("ts")) + gap_ms).alias("hi"))
    touched = (candidates.join(reach, "user_id")
               .where((F.col("end_ms") >= F.col("lo")) & (F.col("start_ms") <= F.col("hi")))
               .drop("lo", "hi"))
    # stored sessions (with their month) and new ones, each with the session it now belongs to
    # cached rows keep their partitions, so a small batch must not be dealt to hundreds of tasks
    tasks = max(number // PLAYS_PER_TASK, min(number // LEAST_PLAYS_PER_TASK, spark.sparkContext.defaultParallelism)) + 1
    parts = slice_sessions(touched.unionByName(new).repartition(tasks, "user_id"), gap_ms).persist()
    merged = (parts.groupBy("user_id", "session_start_ms")
              .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                   F.sum("plays").alias("plays"))
              .select(*SESSION_COLUMNS).withColumn("month", utc_month("session_start")))
    changed = parts.select(F.explode(F.array("month", utc_month(F.timestamp_millis("session_start_ms")))).alias("month"))
    months = {row["month"] for row in changed.where(F.col("month").isNotNull()).distinct().collect()}
    kept = (read_merged_sessions(spark, path, before=batch, months=months)
            .join(parts.where(F.col("month").isNotNull()).select("user_id", "session_start"), ["user_id", "session_start"], "left_anti")
            .select(*SESSION_COLUMNS, "month"))
    staging = f"{path}/_staging/{batch}-{uuid.uuid4().hex}"
    # rebalanced, a month is written as a few files of fair size
    (kept.unionByName(merged).hint("rebalance", "month")
     .write.mode("errorifexists").partitionBy("month").parquet(staging))
    parts.unpersist()
    written = {d for d in _list_dirs(spark, staging) if d.startswith("month=")}
    # a month whose sessions all moved elsewhere gets an empty version
    for month_dir in (f"month={month}" for month in months):
        if month_dir not in written:
            spark.createDataFrame([], STORED_SCHEMA).write.parquet(f"{staging}/{month_dir}")
            written.add(month_dir)
    for month_dir in sorted(written):
        target = f"{path}/{month_dir}/v={batch}"
        if not _exists(spark, target):
            _rename(spark, f"{staging}/{month_dir}", target)
    _mkdirs(spark, f"{path}/_batches")
    covered = f"{path}/_covers/{batch}"
    if covers and not _exists(spark, covered):
        names = f"{staging}-covers"
        spark.createDataFrame([(name,) for name in sorted(covers)], "name string").coalesce(1).write.text(names)
        _rename(spark, names, covered)
    _touch(spark, marker)  # last: it makes the batch's versions visible
    return "applied"
