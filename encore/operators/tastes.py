"""When a listener's taste in artists changed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.plays import MICROS_PER_DAY

PERIODS = "user_id string, period int, first_week int, last_week int, plays bigint, top_artist_id string"


def best_changes(plays: np.ndarray) -> tuple[int, ...]:
    """The weeks (rows of ``plays``, artists in columns) at which a new period begins, in the best division.

    A period is worth the sum of ``n * ln(n / m)`` over its artists, ``n``
    being an artist's plays and ``m`` all plays; each period after the first
    costs half the number of artists times the log of all plays. The best
    division up to each week follows from those up to earlier weeks. Equal
    values go to fewer periods, then to earlier changes.
    """
    weeks, artists = plays.shape
    upto = np.concatenate((np.zeros((1, artists), np.int64), plays.cumsum(axis=0)))
    total = int(upto[-1].sum())
    price = artists / 2 * math.log(total)
    slack = 1e-10 + 1e-12 * total  # values this close differ by rounding only
    value, changes = np.zeros(weeks + 1), [()]
    for end in range(1, weeks + 1):
        n = upto[end] - upto[:end]
        m = n.sum(axis=1)
        ways = value[:end] + (n * np.log(np.maximum(n, 1))).sum(axis=1) - m * np.log(m)
        ways[1:] -= price
        near = np.flatnonzero(ways >= ways.max() - slack).tolist()
        best = min(near, key=lambda begin: (len(changes[begin]) + (begin > 0), (*changes[begin], begin)))
        value[end] = ways[best]
        changes.append((*changes[best], best) if best else ())
    return changes[-1]


def _periods(group: pd.DataFrame) -> pd.DataFrame:
    weeks, week = np.unique(group["week"].to_numpy(), return_inverse=True)
    artists, artist = np.unique(group["artist_id"].to_numpy(object), return_inverse=True)
    plays = np.zeros((len(weeks), len(artists)), np.int64)
    plays[week, artist] = group["plays"]
    begins = [0, *best_changes(plays)]
    ends = [*begins[1:], len(weeks)]
    heard = [plays[a:b].sum(axis=0) for a, b in zip(begins, ends)]
    return pd.DataFrame({"user_id": group["user_id"].iloc[0], "period": range(1, len(begins) + 1),
                         "first_week": weeks[begins], "last_week": weeks[np.array(ends) - 1],
                         "plays": [n.sum() for n in heard], "top_artist_id": [artists[n.argmax()] for n in heard]})


def taste_changes(plays: DataFrame) -> DataFrame:
    """Each listener's weeks in periods of steady taste: user_id, period, first_week, last_week, plays, top_artist_id.

    ``plays`` has user_id, ts and artist_id, none of them null. Weeks begin on
    Monday (UTC) and are named by it; weeks without plays are skipped. Plays
    are counted per listener, week and artist before they meet in one task, so
    a listener who never stops gives at most one row for each week and artist.
    """
    day = F.floor(F.unix_micros("ts") / MICROS_PER_DAY)
    monday = (day - F.pmod(day + 3, F.lit(7))).cast("int")  # day 0 was a Thursday
    weekly = plays.groupBy("user_id", monday.alias("week"), "artist_id").agg(F.count(F.lit(1)).alias("plays"))
    found = weekly.groupBy("user_id").applyInPandas(_periods, PERIODS)
    return found.select("user_id", "period", F.date_from_unix_date("first_week").alias("first_week"),
                        F.date_from_unix_date("last_week").alias("last_week"), "plays", "top_artist_id")
