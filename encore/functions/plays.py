"""Column expressions over play rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_play(user: str = "user_id", ts: str = "ts", track: str = "track_id") -> Column:
    """A play counts when it has a user, a time and a track id.

    Written with ``isNotNull`` so that the test reaches the parquet scan.
    """
    return F.col(user).isNotNull() & F.col(ts).isNotNull() & F.col(track).isNotNull()


def epoch_millis(ts: str | Column = "ts") -> Column:
    """Whole milliseconds since the epoch, rounded down (finer digits are cut)."""
    return F.unix_millis(col_of(ts))


def rebuilt_track_id(track_name: str = "track_name", artist_id: str = "artist_id",
                     artist_name: str = "artist_name") -> Column:
    """``track_name-artist_id-artist_name`` with a null part taken as empty.

    Both hyphens always stay; when all three parts are null or empty the
    result is null. Nothing is trimmed or case-folded.
    """
    parts = [F.coalesce(F.col(c), F.lit("")) for c in (track_name, artist_id, artist_name)]
    joined = F.concat_ws("-", *parts)
    return F.when(F.concat(*parts) != F.lit(""), joined)


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: str | Column = "ts") -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column = "ts") -> Column:
    """The UTC hour (0 to 23) of an instant."""
    return F.pmod(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(ts: str | Column = "ts") -> Column:
    """The UTC weekday of an instant, 1 for Monday to 7 for Sunday."""
    return (F.weekday(utc_date(ts)) + 1).cast("int")


def utc_month(ts: str | Column = "ts") -> Column:
    """The UTC month of an instant as ``YYYY-MM``."""
    return F.date_format(utc_date(ts), "yyyy-MM")
