"""One stored table of every play, whatever source it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.plays import epoch_millis, is_valid_play

NAMES = ["artist_id", "artist_name", "track_name"]


def merge_plays(sources: dict[str, DataFrame]) -> DataFrame:
    """Every play once, with the number of rows that each source gave for it.

    ``sources`` maps the name of a count column to rows with the six play
    columns. Plays are the same if user, time (cut to whole milliseconds) and
    track id are equal; rows lacking one of these are left out. Artist and
    names come together from one row: the greatest, so that the order of the
    rows changes nothing. Columns: user_id, ts, track_id, artist_id,
    artist_name, track_name and the counts.
    """
    marked = [rows.where(is_valid_play()).select(
        "user_id", F.timestamp_millis(epoch_millis("ts")).alias("ts"), "track_id", F.struct(*NAMES).alias("names"),
        *[F.lit(int(other == name)).alias(other) for other in sources]) for name, rows in sources.items()]
    rows = marked[0]
    for more in marked[1:]:
        rows = rows.unionByName(more)
    return (rows.groupBy("user_id", "ts", "track_id")
            .agg(F.max("names").alias("names"), *[F.sum(name).alias(name) for name in sources])
            .select("user_id", "ts", "track_id", *[f"names.{c}" for c in NAMES], *sources))
