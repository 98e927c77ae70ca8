"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the start of a path, and holds for the host and all its
subdomains. Written as reversed host labels and path (``com.example/en/``), a
rule is a prefix, and all keys with that prefix form one interval of the sort
order. A URL has one key for each domain its host belongs to. Keys and rules
are dealt into ranges of that order and sorted; one sweep over a range keeps a
stack of the rules whose interval is open, the deepest on top.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import ascii_lower

AFTER_ALL = "\U0010ffff"
SAMPLE = 4096


# Ends the host in a key, so that a rule for a whole host doesn't fit longer names.
HOST_END = "/"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; null without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def url_host(url: str) -> Column:
    """Host of a URL (with port and user, if any), A to Z in lower case; empty for null or no ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(_rest(F.col(url)), r"^[^/?#]*", 0), F.lit("")))


def url_path(url: str) -> Column:
    """Path of a URL, without query and fragment; empty for null or no ``://``."""
    return F.coalesce(F.regexp_extract(_rest(F.col(url)), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_host(host: str) -> str:
    return ".".join(reversed(host.split(".")))


def _range_starts(keys: DataFrame, ranges: int) -> list[str]:
    """Starts of ranges that hold about equally many distinct keys, from the keys of smallest hash.

    At most ``SAMPLE`` keys reach the driver. They only balance the ranges;
    the result is the same for any starts.
    """
    sample = sorted(r[0] for r in keys.select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(SAMPLE).collect())
    step = max(1, len(sample) // ranges)
    return sorted(set(sample[step::step]))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match sorted keys with open rules; rules come before keys of the same text."""
    part, stack = None, []
    for batch in batches:
        found = []
        for here, key, is_key, rule, host, path in batch.itertuples(index=False, name=None):
            if here != part:
                part, stack = here, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_key:
                stack.append((key, rule))
            elif stack:
                found.append((host, path, stack[-1][1]))
        yield pd.DataFrame(found, columns=["host", "path", "rule"])


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url",
               default: str = "allow", ranges: int | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` are ``(verdict, host, path start)``. Of the rules that fit a URL
    the longest (host and path together) decides; between equally long ones the
    longer host. A URL that no rule fits has a null ``rule`` and the ``default``
    verdict; so has a null URL or one without ``://``. Every row and column
    stays; columns named like the new ones are replaced. Equal URLs are matched
    once.
    """
    spark = pages.sparkSession
    rules = {host.lower() + path: (verdict, host.lower(), path) for verdict, host, path in rules}
    new = ["host", "path", "rule", "verdict"]
    judged = pages.withColumns({"host": url_host(url_col), "path": url_path(url_col)}).drop("rule", "verdict")
    if not rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    depth = max(host.count(".") + 1 for _, host, _ in rules.values())
    labels = F.reverse(F.split("host", r"\."))
    domains = F.transform(F.sequence(F.lit(1), F.least(F.lit(depth), F.size(labels))),
                          lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(HOST_END), "path"))
    keys = (judged.where("host <> ''").select("host", "path").distinct()
            .select("host", "path", F.explode(domains).alias("key")))
    starts = _range_starts(keys, ranges or int(spark.conf.get("spark.sql.shuffle.partitions")))

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(starts, k) for k in key], dtype="int32")

    # a rule is needed in every range that its interval touches; only a range's start can lie in several rules
    opened = [(part, key, False, rule, None, None) for rule, (_, host, path) in rules.items()
              for key in [_reversed_host(host) + HOST_END + path]
              for part in range(bisect_right(starts, key), bisect_left(starts, key + AFTER_ALL) + 1)]
    schema = "part int, key string, is_key boolean, rule string, host string, path string"
    events = spark.createDataFrame(opened, schema).unionByName(
        keys.select(range_of("key").alias("part"), "key", F.lit(True).alias("is_key"),
                    F.lit(None).cast("string").alias("rule"), "host", "path"))
    fits = (events.repartition("part").sortWithinPartitions("part", "key", "is_key")
            .mapInPandas(_sweep, "host string, path string, rule string"))
    table = spark.createDataFrame([(r, v, len(r), len(h)) for r, (v, h, _) in rules.items()],
                                  "rule string, verdict string, size int, host_size int")
    best = (fits.join(table, "rule").groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "verdict"), F.struct("size", "host_size")).alias("_fit")))
    out = judged.join(best, ["host", "path"], "left").withColumns(
        {"rule": F.col("_fit.rule"), "verdict": F.coalesce("_fit.verdict", F.lit(default))})
    return out.select(*[c for c in pages.columns if c not in new], *new)
