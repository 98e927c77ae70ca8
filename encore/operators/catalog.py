"""Track and artist attributes taken from the play log itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.ranking import bounded_broadcast

ATTRIBUTES = ["track_id", "track_name", "artist_id", "artist_name"]
REPORT_COLUMNS = ["count", "track_id", "track_name", "artist_id", "artist_name"]


def track_catalog(valid_log: DataFrame) -> DataFrame:
    """Distinct (track_id, track_name, artist_id, artist_name) tuples, compared exactly.

    Distinct on all four columns, not on the id: an id seen with two spellings
    gives two tuples. Nulls compare equal.
    """
    return valid_log.select(*ATTRIBUTES).distinct()


def enrich_tracks(counts: DataFrame, valid_log: DataFrame, counts_bound: int | None = None) -> DataFrame:
    """Attach every catalog tuple of each counted track, each with the full count.

    Only plays of the counted tracks are deduplicated: the log is first
    semi-joined to the counted ids, so a top-k report shuffles k tracks'
    attribute tuples rather than the whole catalog. ``counts_bound`` is a
    known bound on the rows of ``counts``; when it is small the counts are
    broadcast.
    """
    ids = counts.select("track_id")
    catalog = track_catalog(valid_log.join(bounded_broadcast(ids, counts_bound), "track_id", "left_semi"))
    joined = catalog.join(bounded_broadcast(counts.select("track_id", "count"), counts_bound), "track_id")
    return joined.select(*REPORT_COLUMNS)


def counted_catalog(valid_log: DataFrame) -> DataFrame:
    """Every catalog tuple with the plays of its whole track: the rows of ``enrich_tracks`` for all tracks.

    Plays are counted per tuple first, which Spark does before it shuffles,
    and these counts are summed per track.
    """
    per_tuple = valid_log.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("count"))
    return per_tuple.withColumn("count", F.sum("count").over(Window.partitionBy("track_id"))).select(*REPORT_COLUMNS)


def usual_names(tracks: DataFrame, valid_log: DataFrame, bound: int | None = None) -> DataFrame:
    """Each counted track once, with the attributes that most of its plays carry.

    Ties go to the smallest track name, artist id and artist name, nulls last.
    ``bound`` is a known bound on the rows of ``tracks``.
    """
    of_tracks = valid_log.join(bounded_broadcast(tracks.select("track_id"), bound), "track_id", "left_semi")
    names = ATTRIBUTES[1:]
    # the smallest struct: most plays, then each name, a null one after all others
    rank = F.struct((-F.col("plays")).alias("plays"), *[x for n in names for x in (F.col(n).isNull().alias(f"no_{n}"), F.col(n))])
    best = (of_tracks.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("plays"))
            .groupBy("track_id").agg(F.min(rank).alias("best")))
    return (best.join(bounded_broadcast(tracks.select("track_id", "count"), bound), "track_id")
            .select("count", "track_id", *[f"best.{n}" for n in names]))


def sort_report(report: DataFrame) -> DataFrame:
    """Count descending, then the attribute columns ascending."""
    return report.orderBy(F.desc("count"), *[F.asc(c) for c in REPORT_COLUMNS[1:]])
