"""The flagship question: which tracks are played most within the longest sessions?

``top_tracks_in_longest_sessions`` works on any plays table (``user_id, ts,
track_id``); ``enriched_top_tracks`` attaches the log's own track and artist
attributes, as the file report holds them.

Plan shape: a first scan of the plays, combined per listener and time slice
before any shuffle, gives the sizes of all sessions; a per-task top-n picks
the ``n`` largest; a second scan keeps the plays of those ``n`` broadcast
sessions and counts them per track; a last top-k keeps ``k`` tracks. Single
plays are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.catalog import enrich_tracks, sort_report, usual_names
from encore.operators.cleaning import select_plays, valid_plays
from encore.operators.ranking import count_track_plays, longest_sessions, top_tracks
from encore.operators.sessions import DEFAULT_GAP_MS, plays_in_sessions, session_summary
from encore.sources import tables

DEFAULT_SESSIONS = 50
DEFAULT_TRACKS = 10


def top_tracks_from_plays(plays: DataFrame, n: int = DEFAULT_SESSIONS, k: int = DEFAULT_TRACKS,
                          gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """The ``k`` tracks played most within the ``n`` sessions with most plays.

    ``plays`` holds valid plays with ``user_id, ts, track_id``. Returns
    ``track_id, count`` in descending count order, ties by track id.
    """
    if n < 0 or k < 0:
        raise ValueError("n and k must not be negative")
    chosen = longest_sessions(session_summary(plays, gap_ms), n)
    return top_tracks(count_track_plays(plays_in_sessions(plays, chosen, n, gap_ms)), k)


def enriched_top_tracks_from_log(log: DataFrame, n: int = DEFAULT_SESSIONS, k: int = DEFAULT_TRACKS,
                                 gap_ms: int = DEFAULT_GAP_MS, infer_ids: bool = False,
                                 one_row_per_track: bool = False) -> DataFrame:
    """The flagship result with every attribute tuple of each kept track attached.

    ``log`` has the six play-log columns. Rows: count, track_id, track_name,
    artist_id, artist_name, sorted by count descending then the other columns.
    With ``one_row_per_track`` only the tuple that most plays carry is attached.
    """
    valid = valid_plays(log, infer_ids)
    top = top_tracks_from_plays(select_plays(valid), n, k, gap_ms)
    attach = usual_names if one_row_per_track else enrich_tracks
    return sort_report(attach(top, valid, k))


def top_tracks_in_longest_sessions(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SESSIONS,
                                   k: int = DEFAULT_TRACKS, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Flagship ranking over the ``listens`` table."""
    plays = valid_plays(tables.listens(spark, tables_dir))
    return top_tracks_from_plays(select_plays(plays), n, k, gap_ms)


def enriched_top_tracks(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SESSIONS,
                        k: int = DEFAULT_TRACKS, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Flagship ranking over ``listens`` with track and artist attributes."""
    return enriched_top_tracks_from_log(tables.listens(spark, tables_dir), n, k, gap_ms)


def events_as_plays(events: DataFrame, key_in_props: str = "k") -> DataFrame:
    """Read a generic event table as plays.

    user_id is the numeric user id as text, ts the event time read as UTC and
    track_id the value of ``key_in_props`` in the JSON ``props`` text.
    """
    return events.select(F.col("user_id").cast("string").alias("user_id"),
                         F.col("ts").cast("timestamp").alias("ts"),
                         F.get_json_object("props", f"$.{key_in_props}").alias("track_id"))


def custom_source_sink(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SESSIONS,
                       k: int = DEFAULT_TRACKS, gap_ms: int = 24 * 60 * 60 * 1000) -> DataFrame:
    """The flagship ranking over another event table, the shared ``events`` table.

    Any source that yields ``user_id, ts, track_id`` plugs in the same way;
    the result is an ordinary DataFrame for any sink.
    """
    plays = valid_plays(events_as_plays(tables.read_table(spark, tables_dir, "events")))
    return top_tracks_from_plays(plays, n, k, gap_ms)
