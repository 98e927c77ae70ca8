"""Prefix trie of conversations: what they share from their first turn on, and what sharing saves.

Conversations that begin with the same turns can be processed once up to
where they part. A node of the trie stands for a distinct sequence of first
turns; its subtree tells how many ways lead on and how much text is shared.

Subtree totals come from the Euler-tour technique. Each node gives an enter
and an exit arc, and the arcs form one long list, the tour around the trie.
Once each arc knows the sums from itself to the end of the list, a node's
total is its enter arc's sum less its exit arc's. The list is ranked in two
steps: groups of neighbouring nodes first join the stretches of the tour
that they hold, then only these stretches, which are few, are ranked by
pointer jumping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BITS = 9       # turns of one conversation, or children of one node, that a window holds: 512
GROUP_BITS = 11      # nodes joined at first: 2048 ids wide, 2048 turns deep
RANKED_AT_ONCE = 100_000
TOTALS = ["arcs", "leaves", "saved"]
ARC = ["conv", "depth", "leaving"]


class Trie(NamedTuple):
    """``nodes``: conv_id and depth (together the key), parent_conv_id, n_convs, n_children, n_leaves, saved_words.
    ``ends``: each conversation's id as ``member`` beside the conv_id and depth of its last node."""

    nodes: DataFrame
    ends: DataFrame


def _block(n: str | Column) -> Column:
    return F.shiftright(n, BLOCK_BITS)


def number_turns(turns: DataFrame) -> DataFrame:
    """conv_id, role, text and ``position`` from 1: each conversation's turns by ``turn``, null first.

    Equal turns go by role, then text; null roles and texts become empty. Rows
    without a conv_id are left out. Long conversations are numbered in blocks.
    """
    rows = (turns.where(F.col("conv_id").isNotNull())
            .select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
            .withColumn("_block", F.coalesce(_block("turn"), F.lit(-2 ** 62))))
    own = F.row_number().over(Window.partitionBy("conv_id", "_block").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    earlier = (rows.groupBy("conv_id", "_block").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("_before", before).where(F.col("_before").isNotNull()).drop("n"))
    return (rows.withColumn("_own", own).join(earlier, ["conv_id", "_block"], "left")
            .select("conv_id", (F.col("_own") + F.coalesce("_before", F.lit(0))).alias("position"), "role", "text"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with ``prefix``, a 128-bit key of the turns up to it, and ``parent``, that of the turns before it.

    The key is the exclusive-or of one hash for each position and turn, so a
    running window gives it, and blocks of a long conversation add up.
    """
    hashes = {f"h{i}": F.xxhash64(F.lit(i), "position", "role", "text") for i in (1, 2)}
    steps = stored(turns.select("conv_id", "position", _block(F.col("position") - 1).alias("_block"),
                                F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"),
                                *[h.alias(name) for name, h in hashes.items()]))
    upto = Window.partitionBy("conv_id", "_block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (steps.groupBy("conv_id", "_block").agg(*[F.bit_xor(h).alias(h) for h in hashes])
               .select("conv_id", "_block", *[F.bit_xor(h).over(before).alias(f"{h}_before") for h in hashes])
               .where(F.col("_block") > 0))
    whole = lambda h: F.bit_xor(h).over(upto).bitwiseXOR(F.coalesce(f"{h}_before", F.lit(0)))
    out = steps.join(earlier, ["conv_id", "_block"], "left").withColumns({f"p{h}": whole(h) for h in hashes})
    return out.select("conv_id", F.col("position").alias("depth"), "words", F.struct("ph1", "ph2").alias("prefix"),
                      F.struct(*[F.col(f"p{h}").bitwiseXOR(F.col(h)).alias(f"p{h}") for h in hashes]).alias("parent"))


def _nodes(conversations: DataFrame, steps: DataFrame) -> DataFrame:
    """conv_id, depth, parent_conv_id, n_convs, saved and prefix of every node."""
    start = F.struct(F.lit(0).cast("bigint").alias("ph1"), F.lit(0).cast("bigint").alias("ph2"))
    own = steps.groupBy("depth", "prefix").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                               F.max("words").alias("words"), F.min("parent").alias("parent"))
    top = (conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where(F.col("n_convs") > 0)
           .select("conv_id", F.lit(0).cast("bigint").alias("depth"), "n_convs", F.lit(0).cast("bigint").alias("words"),
                   start.alias("prefix"), F.lit(None).cast("struct<ph1:bigint,ph2:bigint>").alias("parent")))
    nodes = stored(top.unionByName(own))
    above = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
    return nodes.join(above, ["depth", "parent"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), "prefix")


def _with_neighbours(nodes: DataFrame) -> DataFrame:
    """Nodes with n_children, first_child and next_sibling, both given by their conv_id; siblings go by conv_id."""
    inner = nodes.where("depth > 0").withColumn("_block", _block("conv_id"))
    blocks = (inner.groupBy("depth", "parent_conv_id", "_block").agg(F.min("conv_id").alias("first"))
              .withColumn("_next_block", F.lead("first").over(Window.partitionBy("depth", "parent_conv_id").orderBy("_block"))))
    in_block = F.lead("conv_id").over(Window.partitionBy("depth", "parent_conv_id", "_block").orderBy("conv_id"))
    siblings = (inner.withColumn("_next", in_block)
                .join(blocks.where("_next_block IS NOT NULL").drop("first"), ["depth", "parent_conv_id", "_block"], "left")
                .withColumn("next_sibling", F.coalesce("_next", "_next_block")).drop("_block", "_next", "_next_block"))
    children = (inner.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))
                .agg(F.count(F.lit(1)).alias("n_children"), F.min("conv_id").alias("first_child")))
    top = nodes.where("depth = 0").withColumn("next_sibling", F.lit(None).cast("bigint"))
    return siblings.unionByName(top).join(children, ["conv_id", "depth"], "left").fillna({"n_children": 0})


def list_sums(following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last item that each item of linked lists leads to, and the sums from the item to that one.

    ``following`` holds the index of the next item, or -1. Every round doubles
    the distance covered.
    """
    ends = following < 0
    last, sums = np.where(ends, np.arange(len(following)), following), weights.copy()
    # while an item is on its way, ``last`` is not yet counted in ``sums``
    open_ = ~ends
    while open_.any():
        at = np.flatnonzero(open_)
        to = last[at]
        sums[at], last[at], open_[at] = sums[at] + sums[to], last[to], open_[to]
    return last, sums


def _tour_pieces(nodes: pd.DataFrame) -> pd.DataFrame:
    """Join the arcs of neighbouring nodes; one row for each node and one for each stretch that others lead to."""
    nodes = nodes.sort_values(["conv_id", "depth"], ignore_index=True)
    n = len(nodes)
    conv, depth = nodes["conv_id"].to_numpy(), nodes["depth"].to_numpy()
    child, sibling, parent = [nodes[c].fillna(0).to_numpy(np.int64) for c in ("first_child", "next_sibling", "parent_conv_id")]
    has_child, has_sibling = nodes["n_children"].to_numpy() > 0, nodes["has_sibling"].to_numpy()
    # arcs 0 to n-1 enter the nodes, arcs n to 2n-1 leave them
    to = np.stack([np.concatenate([np.where(has_child, child, conv), np.where(has_sibling, sibling, parent)]),
                   np.concatenate([depth + has_child, np.where(has_sibling, depth, depth - 1)]),
                   np.concatenate([~has_child, ~has_sibling]).astype(np.int64)], axis=1)
    base = conv[0] >> GROUP_BITS << GROUP_BITS, depth.min() >> GROUP_BITS << GROUP_BITS
    key = lambda c, d: ((c - base[0]) << GROUP_BITS) + d - base[1]
    inside = ((to[:, 0] >> GROUP_BITS) == (base[0] >> GROUP_BITS)) & ((to[:, 1] >> GROUP_BITS) == (base[1] >> GROUP_BITS))
    following = np.full(2 * n, -1)
    following[inside] = np.searchsorted(key(conv, depth), key(to[inside, 0], to[inside, 1])) + n * to[inside, 2]
    weights = np.zeros((2 * n, len(TOTALS)), np.int64)
    weights[:, 0], weights[:n, 1], weights[:n, 2] = 1, ~has_child, nodes["saved"]
    last, sums = list_sums(following, weights)
    after = to[last]
    first = np.ones(2 * n, bool)
    first[following[inside]] = False
    crossing = (after[:n] != after[n:]).any(axis=1)
    enter, leave, heads = np.arange(n), np.arange(n, 2 * n), np.flatnonzero(first)
    rows = {"is_node": np.repeat([True, False], [n, len(heads)])}
    own = np.concatenate([enter, heads])
    rows |= {"conv": conv[own % n], "depth": depth[own % n], "leaving": own // n}
    rows |= {f"to_{c}": after[own, i] for i, c in enumerate(ARC)}
    rows |= {f"exit_{c}": np.concatenate([after[leave, i], np.zeros(len(heads), np.int64)]) for i, c in enumerate(ARC)}
    rows |= {c: np.concatenate([sums[enter, i] - sums[leave, i], sums[heads, i]]) for i, c in enumerate(TOTALS)}
    return pd.DataFrame(rows | {"crossing": np.concatenate([crossing, np.zeros(len(heads), bool)])})


def _rank_stretches(stretches: DataFrame) -> DataFrame:
    """For each stretch of the tour (``arc`` leads to ``to``, null at the end) the sums from its start to the end."""
    stretches = stored(stretches)
    if stretches.count() <= RANKED_AT_ONCE:
        def rank(rows: pd.DataFrame) -> pd.DataFrame:
            place = {tuple(arc): i for i, arc in enumerate(rows[ARC].to_numpy())}
            following = np.array([place.get(tuple(to), -1) for to in rows[[f"to_{c}" for c in ARC]].to_numpy()])
            rows[TOTALS] = list_sums(following, rows[TOTALS].to_numpy())[1]
            return rows[ARC + TOTALS]
        return stretches.groupBy().applyInPandas(rank, ", ".join(f"{c} bigint" for c in ARC + TOTALS))
    to = [f"to_{c}" for c in ARC]
    while not stretches.where("to_depth >= 0").isEmpty():
        ahead = stretches.select(*[F.col(c).alias(t) for c, t in zip(ARC, to)], *[F.col(t).alias(f"next_{t}") for t in to],
                                 *[F.col(c).alias(f"more_{c}") for c in TOTALS])
        stretches = stored(stretches.join(ahead, to, "left").select(
            *ARC, *[F.coalesce(f"next_{t}", t if t != "to_depth" else F.lit(-1)).alias(t) for t in to],
            *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in TOTALS]))
    return stretches.select(*ARC, *TOTALS)


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """conv_id, depth, n_leaves and saved_words of each node's subtree, from sums along the Euler tour."""
    arcs = nodes.select("conv_id", "depth", "parent_conv_id", "n_children", "first_child", "next_sibling", "saved",
                        F.col("next_sibling").isNotNull().alias("has_sibling"))
    numbers = ARC + [f"to_{c}" for c in ARC] + [f"exit_{c}" for c in ARC] + TOTALS
    schema = "is_node boolean, " + ", ".join(f"{c} bigint" for c in numbers) + ", crossing boolean"
    pieces = stored(arcs.groupBy(F.shiftright("conv_id", GROUP_BITS).alias("ids"), F.shiftright("depth", GROUP_BITS).alias("depths"))
                    .applyInPandas(_tour_pieces, schema))
    ranked = stored(_rank_stretches(pieces.where("NOT is_node").select(*ARC, *[f"to_{c}" for c in ARC], *TOTALS)))
    whole = pieces.where("is_node AND NOT crossing").select("conv", "depth", *TOTALS)
    parted = pieces.where("crossing")
    for side, sign in (("to", 1), ("exit", -1)):
        sums = ranked.select(*[F.col(c).alias(f"{side}_{c}") for c in ARC], *[F.col(c).alias(f"more_{c}") for c in TOTALS])
        parted = (parted.join(sums, [f"{side}_{c}" for c in ARC], "left")
                  .withColumns({c: F.col(c) + sign * F.coalesce(f"more_{c}", F.lit(0)) for c in TOTALS})
                  .drop(*[f"more_{c}" for c in TOTALS]))
    return whole.unionByName(parted.select("conv", "depth", *TOTALS)).select(
        F.col("conv").alias("conv_id"), "depth", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_words"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The prefix trie of numbered turns (conv_id, position from 1 without gaps, role, text; see ``number_turns``).

    ``conversations`` (conv_id) also lists conversations without turns; they
    end at the top node. A node is named by the smallest conv_id that begins
    with its turns, and its depth, the number of these turns. ``n_leaves``
    counts childless nodes of its subtree, itself included; ``saved_words``
    sums the words of each node's last turn once for every conversation beyond
    the first. Without conversations there are no nodes. Other columns play
    no part; very long texts are only hashed and counted.
    """
    turns = turns.select("conv_id", "position", "role", "text")
    steps = stored(_prefixes(turns))
    ids = steps.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select("conv_id")).distinct()
    ids = stored(ids)
    nodes = stored(_with_neighbours(_nodes(ids, steps)))
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "prefix")).alias("last"))
    top = F.struct(F.lit(0).cast("bigint").alias("ph1"), F.lit(0).cast("bigint").alias("ph2"))
    last = ids.join(last, "conv_id", "left").select(
        F.col("conv_id").alias("member"), F.coalesce("last.depth", F.lit(0)).alias("depth"), F.coalesce("last.prefix", top).alias("prefix"))
    ends = last.join(nodes.select("conv_id", "depth", "prefix"), ["depth", "prefix"]).select("member", "conv_id", "depth")
    nodes = nodes.join(_subtree_totals(nodes), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words")
    return Trie(nodes, ends)


def hash_ends(ends: DataFrame) -> DataFrame:
    """conv_id, depth and ``ends_sha256`` of each node where conversations end: their ids, ascending and comma-joined.

    Ids are joined in blocks first, so a conversation with very many copies
    gives few rows; the blocks are then hashed as a stream, in order.
    """
    blocks = (ends.groupBy("conv_id", "depth", _block("member").alias("_block"))
              .agg(F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids"))):
                if (conv, depth) == current:
                    sha.update(b",")
                else:
                    if current:
                        done.append((*current, sha.hexdigest()))
                    current, sha = (conv, depth), hashlib.sha256()
                sha.update(ids.encode())
            yield _digests(done)
        if current:
            yield _digests([(*current, sha.hexdigest())])

    return (blocks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "_block")
            .mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string"))


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    conv, depth, sha = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), pa.array(sha, pa.string())],
                                      ["conv_id", "depth", "ends_sha256"])
