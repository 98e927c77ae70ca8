"""Near duplicates by SimHash fingerprints, found through a Gray-order hierarchical index.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it. Documents whose fingerprints differ in few bits are linked,
and linked documents form a component.

Only distinct fingerprints are compared. Their 64 bits are cut into one part
more than the allowed difference, so two linked fingerprints agree in a part;
each fingerprint goes to one bucket for each part. In a bucket, fingerprints
are sorted by their rank in the Gray code, and a binary tree is laid over that
order: a node holds the bits on which all fingerprints below it agree. Pairs
of nodes that differ in too many of those bits are dropped with all that is
below them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored
from encore.operators.graphs import connected_components

SEED = 42
BUCKET_ROWS = 20_000
FRONTIER = 1 << 18
U64 = np.uint64
PLANES = (np.arange(8) * 256)
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint_of(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())], U64, n)
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + PLANES).ravel(), minlength=2048).reshape(8, 256)
    ones = (counts @ BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view(U64)[0])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit number; null counts as empty."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint_of(t, shingle) for t in texts), U64, len(texts))
        return pd.Series(values.view(np.int64))
    text = F.col(text) if isinstance(text, str) else text
    return simhash(F.coalesce(text, F.lit("")).cast("binary"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each number in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> U64(shift)
    return rank


def _forest(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> None:
    """Join the trees of every pair ``a[i], b[i]`` in ``root``, where each entry leads to a smaller one or itself."""
    while len(a):
        while True:  # shorten all paths
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])


def linked_within(values: np.ndarray, distance: int) -> np.ndarray:
    """For distinct fingerprints, the index of the root each is linked to over differences of up to ``distance`` bits."""
    n = len(values)
    order = np.argsort(gray_rank(values), kind="stable")
    same, mask = [values[order]], [np.full(n, ~U64(0))]
    while len(same[-1]) > 1:  # upper nodes: what two neighbours agree on
        p, m = same[-1], mask[-1]
        if len(p) % 2:
            p, m = np.append(p, p[-1]), np.append(m, m[-1])
        shared = m[::2] & m[1::2] & ~(p[::2] ^ p[1::2])
        same.append(p[::2] & shared)
        mask.append(shared)
    root = np.arange(n)
    work = [(len(same) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while work:
        level, a, b = work.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            work += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        near = np.bitwise_count((same[level][a] ^ same[level][b]) & mask[level][a] & mask[level][b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            _forest(order[a], order[b], root)
        elif len(a):
            size = len(same[level - 1])
            left = np.concatenate((2 * a, 2 * a, 2 * a + 1, 2 * a + 1))
            right = np.concatenate((2 * b, 2 * b + 1, 2 * b, 2 * b + 1))
            good = (left <= right) & (right < size)
            work.append((level - 1, left[good], right[good]))
    while not np.array_equal(root[root], root):
        root[:] = root[root]
    return root


def near_duplicate_groups(prints: DataFrame, id_col: str = "doc_id", fingerprint_col: str = "fingerprint",
                          distance: int = 2) -> DataFrame:
    """Label every distinct fingerprint with the smallest id of its component.

    ``prints`` has an id and a fingerprint (bigint) a row. Fingerprints link at
    ``distance`` differing bits or fewer. Returns ``fingerprint`` and
    ``component_id``, one row for each distinct fingerprint. Rows without an id
    take part only where a row with an id has the same fingerprint; else their
    ``component_id`` is null.
    """
    distinct = stored(prints.groupBy(F.col(fingerprint_col).alias("fingerprint")).agg(F.min(id_col).alias("first")))
    parts = distance + 1
    buckets = max(8, distinct.count() * parts // BUCKET_ROWS)
    edges = [64 * i // parts for i in range(parts + 1)]
    keys = [F.xxhash64(F.lit(i), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - hi), 64 - hi + lo))
            for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]))]

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("fingerprint")
        root = linked_within(group["fingerprint"].to_numpy(np.int64).view(U64), distance)
        ids = group["first"].to_numpy(np.int64)
        joined = root != np.arange(len(root))
        return pd.DataFrame({"u": ids[root[joined]], "v": ids[joined]})

    links = (distinct.where("first IS NOT NULL").select("fingerprint", "first", F.explode(F.array(*keys)).alias("part"))
             .groupBy(F.pmod("part", F.lit(buckets)).alias("bucket")).applyInPandas(
                 lambda group: link(group), "u bigint, v bigint"))
    components = connected_components(stored(links.distinct()))
    return (distinct.join(components, distinct["first"] == components["node"], "left")
            .select("fingerprint", F.coalesce("component", "first").alias("component_id")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """The fingerprint and the component of every document: id, ``fingerprint`` (bigint), ``component_id``.

    Words stand between ASCII white space, with A to Z in lower case. A text of
    fewer words than a shingle is one shingle; one without words (or null) has
    fingerprint zero and is linked like any other. One row for each input row.
    """
    prints = stored(docs.select(F.col(id_col), fingerprint(text_col, shingle).alias("fingerprint")))
    groups = near_duplicate_groups(prints, id_col, "fingerprint", distance)
    return prints.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                           distance: int = 2) -> DataFrame:
    """``docs`` with only the smallest id of every near-duplicate component, all columns kept.

    Rows with a null id have no order and stay; rows that repeat the kept id stay as well.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, distance)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
