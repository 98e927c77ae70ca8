"""Jobs over the ``listens`` play log.

Each job reads the tables it needs from a dataset folder and returns a
DataFrame; the work is done by the operators in ``encore.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import log_stats, profiles, session_stats
from encore.operators.catalog import counted_catalog
from encore.operators.catalog import track_catalog as catalog_of
from encore.operators.cleaning import (drop_incomplete_plays as drop_incomplete,
                                       infer_track_ids as infer_ids, select_plays as project_plays,
                                       valid_plays)
from encore.operators.ranking import (count_track_plays as count_plays, longest_sessions as top_sessions,
                                      top_k, top_tracks as top_k_tracks, with_rank)
from encore.operators.sessions import (DEFAULT_GAP_MS, build_sessions as sessions_with_tracks,
                                       plays_in_sessions, session_summary, sessionize as mark_sessions,
                                       user_history as history_of)
from encore.operators.session_store import read_snapshot, write_snapshot
from encore.plans.flagship import DEFAULT_SESSIONS, DEFAULT_TRACKS
from encore.session import scratch_path
from encore.sources import tables

# Idle gaps (ms) compared by session_count_by_gap.
GAP_CHOICES_MS = [0, 60000, 300000, 1200000, 3600000, 86400000]
# Probabilities reported by approx_session_size_quantiles.
SIZE_QUANTILES = [0.5, 0.9, 0.99, 0.999]
# Shares of the play log's rows above which play_log_quality_summary warns.
MAX_DEFECT_SHARES = {"incomplete": 0.2, "blank_name": 0.05, "extra_copy": 0.05}


def _log(spark, tables_dir) -> DataFrame:
    return tables.listens(spark, tables_dir)


def _plays(spark, tables_dir, *extra: str) -> DataFrame:
    return valid_plays(_log(spark, tables_dir)).select("user_id", "ts", "track_id", *extra)


def _summary(spark, tables_dir, gap_ms=DEFAULT_GAP_MS) -> DataFrame:
    return session_summary(_plays(spark, tables_dir), gap_ms)


# --- cleaning and plain views -------------------------------------------------

def infer_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the log with null track ids rebuilt from the names."""
    return infer_ids(_log(spark, tables_dir))


def drop_incomplete_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a user, a time and a track id, all six columns unchanged."""
    return drop_incomplete(_log(spark, tables_dir))


def select_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row projected onto user_id, ts, track_id."""
    return project_plays(_log(spark, tables_dir))


def track_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct track and artist attribute tuples of the valid plays."""
    return catalog_of(valid_plays(_log(spark, tables_dir)))


def count_track_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid plays per track."""
    return count_plays(_plays(spark, tables_dir))


def enrich_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-track play counts with every attribute tuple of the track."""
    return counted_catalog(valid_plays(_log(spark, tables_dir)))


def top_tracks(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TRACKS) -> DataFrame:
    """The ``k`` most played tracks, numbered from 1."""
    return top_k_tracks(count_plays(_plays(spark, tables_dir)), k, with_rank=True)


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's plays as one time-ordered list of (ts, track_id)."""
    return history_of(_plays(spark, tables_dir))


# --- sessions -------------------------------------------------------------------

def sessionize(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Every valid play with the number of its listener's session."""
    return mark_sessions(_plays(spark, tables_dir), gap_ms).select("user_id", "ts", "track_id",
                                                                   "session_no")


def build_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """One row per session with its start, end, plays and tracks."""
    return sessions_with_tracks(_plays(spark, tables_dir), gap_ms)


def longest_sessions(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SESSIONS,
                     gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """The ``n`` sessions with most plays, numbered from 1."""
    return session_stats.ranked_longest_sessions(_summary(spark, tables_dir, gap_ms), n)


def session_tracks(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SESSIONS,
                   gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """One row per play of the ``n`` longest sessions."""
    plays = _plays(spark, tables_dir)
    chosen = top_sessions(session_summary(plays, gap_ms), n)
    return plays_in_sessions(plays, chosen, n, gap_ms).select("user_id", "session_start", "ts", "track_id")


def user_session_stats(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Per listener: sessions, plays, largest and mean session size."""
    return session_stats.user_session_stats(_summary(spark, tables_dir, gap_ms))


def session_size_histogram(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Number of sessions of each size."""
    return session_stats.session_size_histogram(_summary(spark, tables_dir, gap_ms))


def session_durations(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Every session with its elapsed milliseconds."""
    return session_stats.session_durations(_summary(spark, tables_dir, gap_ms))


def longest_sessions_by_duration(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SESSIONS,
                                 gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """The ``n`` sessions that lasted longest."""
    return session_stats.longest_sessions_by_duration(_summary(spark, tables_dir, gap_ms), n)


def session_count_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, largest session and single-play sessions for a range of gaps."""
    return session_stats.sessions_by_gap(_plays(spark, tables_dir), GAP_CHOICES_MS)


def user_longest_session(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Each listener's own session with most plays."""
    return session_stats.user_longest_session(_summary(spark, tables_dir, gap_ms)).drop(
        "session_start_ms")


def top_tracks_in_user_longest_session(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TRACKS,
                                       gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Per listener, the tracks played most in that listener's longest session."""
    return session_stats.top_tracks_in_user_longest_session(_plays(spark, tables_dir), k, gap_ms)


def longest_sessions_one_per_user(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SESSIONS,
                                  k: int = DEFAULT_TRACKS, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """The flagship ranking with at most one session per listener."""
    plays = _plays(spark, tables_dir)
    candidates = session_stats.user_longest_session(session_summary(plays, gap_ms))
    chosen = candidates.orderBy(F.desc("plays"), F.asc("user_id")).limit(n)
    return top_k_tracks(count_plays(plays_in_sessions(plays, chosen, n, gap_ms)), k)


def top_artists_in_longest_sessions(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SESSIONS,
                                    k: int = DEFAULT_TRACKS, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """The ``k`` artist ids played most within the ``n`` longest sessions."""
    plays = _plays(spark, tables_dir, "artist_id")
    chosen = top_sessions(session_summary(plays, gap_ms), n)
    per_artist = (plays_in_sessions(plays.where(F.col("artist_id").isNotNull()), chosen, n, gap_ms)
                  .groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays")))
    order = [F.desc("plays"), F.asc("artist_id")]
    return with_rank(top_k(per_artist, k, order), order).select("rank", "artist_id", "plays")


def suspected_hot_listeners(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS,
                            min_session_plays: int = 200) -> DataFrame:
    """Listeners with implausibly long sessions and their share of all plays."""
    return session_stats.suspected_hot_listeners(_summary(spark, tables_dir, gap_ms),
                                                 min_session_plays)


def top_tracks_without_hot_listeners(spark: SparkSession, tables_dir: str, n: int = DEFAULT_SESSIONS,
                                     k: int = DEFAULT_TRACKS, gap_ms: int = DEFAULT_GAP_MS,
                                     min_session_plays: int = 200) -> DataFrame:
    """The flagship ranking after leaving out hot listeners entirely."""
    plays = _plays(spark, tables_dir)
    summary = session_summary(plays, gap_ms)
    hot = session_stats.hot_listeners(summary, min_session_plays).select("user_id")
    chosen = top_sessions(summary.join(hot, "user_id", "left_anti"), n)
    return top_k_tracks(count_plays(plays_in_sessions(plays, chosen, n, gap_ms)), k)


def idle_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of idle time between a listener's consecutive plays."""
    return session_stats.idle_gap_histogram(_plays(spark, tables_dir))


def approx_session_size_quantiles(spark: SparkSession, tables_dir: str,
                                  gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Approximate quantiles of session size in plays."""
    return session_stats.session_size_quantiles(_summary(spark, tables_dir, gap_ms), SIZE_QUANTILES)


def daily_listening(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Daily plays, listeners and sessions started."""
    return session_stats.daily_listening(_plays(spark, tables_dir), gap_ms)


def track_transitions(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """How often one track directly follows another within a session."""
    return session_stats.track_transitions(_plays(spark, tables_dir), gap_ms)


def repeat_plays_in_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Immediate replays per track and the sessions holding them."""
    return session_stats.repeat_plays(_plays(spark, tables_dir), gap_ms)


def inference_effect(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Valid plays, sessions, largest session and tracks without and with rebuilt ids."""
    log = _log(spark, tables_dir)
    parts = []
    for mode, infer in (("off", False), ("on", True)):
        plays = valid_plays(log, infer).select("user_id", "ts", "track_id")
        summary = session_summary(plays, gap_ms)
        tracks = plays.select(F.countDistinct("track_id")).scalar()
        sess = summary.agg(F.count(F.lit(1)).alias("sessions"), F.sum("plays").alias("valid_plays"),
                           F.max("plays").alias("largest_session_plays"))
        parts.append(sess.select(
            F.lit(mode).alias("mode"), F.coalesce("valid_plays", F.lit(0)).cast("long").alias("valid_plays"),
            "sessions", "largest_session_plays", tracks.cast("long").alias("tracks")))
    return parts[0].unionByName(parts[1])


# --- calendar, artists, listeners -------------------------------------------------

def hourly_play_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners by weekday and hour."""
    return log_stats.hourly_play_profile(_plays(spark, tables_dir))


def monthly_top_tracks(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TRACKS) -> DataFrame:
    """The ``k`` most played tracks of every month."""
    return log_stats.monthly_top_tracks(_plays(spark, tables_dir), k)


def artist_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, listeners and distinct tracks per artist id."""
    return log_stats.artist_play_counts(_log(spark, tables_dir))


def first_and_last_play_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's activity span."""
    return log_stats.first_and_last_play_per_user(_plays(spark, tables_dir))


def top_tracks_per_user(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TRACKS) -> DataFrame:
    """Each listener's ``k`` most played tracks."""
    return log_stats.top_tracks_per_user(_plays(spark, tables_dir), k)


def top_tracks_by_country(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TRACKS) -> DataFrame:
    """The ``k`` most played tracks per listener country."""
    return profiles.top_tracks_by_country(_plays(spark, tables_dir), tables.listeners(spark, tables_dir), k)


def session_size_by_age_band(spark: SparkSession, tables_dir: str, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Session statistics per listener age band."""
    return profiles.session_size_by_age_band(_summary(spark, tables_dir, gap_ms),
                                             tables.listeners(spark, tables_dir))


def listeners_cleanup(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Write listener profiles with tidy, comparable values and a suspect flag; return the table read back.

    Without ``table_path`` a fresh folder under the shared checkpoint folder is used.
    """
    path = table_path or scratch_path(spark, "listeners")
    profiles.listeners_cleanup(tables.listeners(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def plays_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners who play but have no profile."""
    return profiles.plays_without_profile(_plays(spark, tables_dir), tables.listeners(spark, tables_dir))


# --- quality ------------------------------------------------------------------------

def exact_duplicate_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the log that occur more than once."""
    return log_stats.exact_duplicate_plays(_log(spark, tables_dir))


def track_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids with several spellings of their names."""
    return log_stats.track_spelling_variants(valid_plays(_log(spark, tables_dir)))


def artist_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist ids sent with more than one name."""
    return log_stats.artist_name_variants(_log(spark, tables_dir))


def inferred_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt track ids shared by different songs."""
    return log_stats.inferred_id_collisions(_log(spark, tables_dir))


def play_log_quality_summary(spark: SparkSession, tables_dir: str, max_shares: dict[str, float] | None = None,
                             fail: bool = False) -> DataFrame:
    """One count per defect check of the play log.

    Warns, or with ``fail`` raises ``ValueError``, when a check flags more than
    its share of all rows in ``max_shares`` (``MAX_DEFECT_SHARES`` by default).
    """
    summary = log_stats.play_log_quality_summary(_log(spark, tables_dir))
    counts = log_stats.enforce_quality(summary, MAX_DEFECT_SHARES if max_shares is None else max_shares, fail)
    return spark.createDataFrame(list(counts.items()), "check string, rows bigint")


# --- estimates ---------------------------------------------------------------------

def approx_distinct_listeners_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listeners per track."""
    return log_stats.approx_distinct_per_group(_plays(spark, tables_dir), "track_id", "user_id", "listeners")


def approx_distinct_tracks_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tracks per listener."""
    return log_stats.approx_distinct_per_group(_plays(spark, tables_dir), "user_id", "track_id", "tracks")


def approx_top_tracks(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Tracks above ``share`` of all valid plays."""
    return log_stats.heavy_hitter_tracks(_plays(spark, tables_dir), share)


# --- stored tables -------------------------------------------------------------------

def write_sessions_table(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                         gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Store all sessions partitioned by month and return the table read back.

    Without ``table_path`` a fresh folder under the shared checkpoint folder
    is used.
    """
    path = table_path or scratch_path(spark, "sessions-table")
    write_snapshot(sessions_with_tracks(_plays(spark, tables_dir), gap_ms), path)
    return read_snapshot(spark, path, "user_id string, session_start timestamp, session_end timestamp, "
                                      "plays bigint, tracks array<string>")
