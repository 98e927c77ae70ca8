"""Track graphs built from sessions: transition PageRank and co-listening components.

Both algorithms iterate DataFrame steps from the driver, reading back one or
two numbers per round (a change measure), never rows. Every round the
working table is checkpointed to the shared checkpoint folder, which cuts the
lineage and lets a lost executor's work be recomputed from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_dir

DAMPING = 0.85
# The scores of this many nodes, some 60 bytes each, fit into the memory of every executor.
BROADCAST_NODES = 5_000_000


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def transition_pagerank(nodes: DataFrame, transitions: DataFrame, damping: float = DAMPING,
                        tol: float = 1e-10, max_iter: int = 300) -> DataFrame:
    """PageRank over weighted track transitions.

    ``nodes`` has ``track_id`` (every node once); ``transitions`` has
    ``from_track_id, to_track_id, transitions`` with from ≠ to. The score is
    the fixed point of ``s(b) = (1-d)/n + d·(Σ_a s(a)·w(a,b)/W(a) + D/n)``,
    ``D`` being the score held by nodes without outgoing weight. Iterates
    until the scores change by less than ``tol`` in total (L1). The scores
    feed both sides of each round, so every round is checkpointed; that keeps
    the plan from doubling and is the restart point after a lost executor.
    The edges are dealt out by their target once. The scores of up to
    ``BROADCAST_NODES`` nodes go to them in every round, and each target's sum
    is ready where its edges lie, so no round shuffles edges.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("track_id", F.lit(0.0).alias("score"))
    out_weight = transitions.groupBy("from_track_id").agg(F.sum("transitions").alias("w_out"))
    # short numbers stand for the track ids until the scores have settled
    numbered = _checkpoint(nodes.join(out_weight.withColumnRenamed("from_track_id", "track_id"), "track_id", "left")
                           .select("track_id", "w_out", F.monotonically_increasing_id().alias("node")))
    sources = numbered.select(F.col("track_id").alias("from_track_id"), "w_out", F.col("node").alias("src"))
    targets = numbered.select(F.col("track_id").alias("to_track_id"), F.col("node").alias("dst"))
    edges = _checkpoint(transitions.join(sources, "from_track_id").join(targets, "to_track_id")
                        .select("src", "dst", (F.col("transitions") / F.col("w_out")).alias("p")).repartition("dst"))
    ranks = _checkpoint(numbered.select("node", F.col("w_out").isNull().alias("dangling"), F.lit(1.0 / n).alias("score")))
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        scores = ranks.select(F.col("node").alias("src"), "score")
        contrib = (edges.join(F.broadcast(scores) if n <= BROADCAST_NODES else scores, "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("score")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(contrib, "node", "left")
               .select("node", "dangling", F.col("score").alias("old"),
                       (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("score")))
        new = _checkpoint(new)
        stats = new.agg(F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)).alias("dm")
                        ).first()
        ranks = new.drop("old")
        dangling_mass = stats["dm"]
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"scores have not settled after {max_iter} rounds")
    return numbered.join(ranks, "node").select("track_id", "score")


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has columns ``u, v`` of one ordered type. Uses the alternating large-star and
    small-star rounds of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014): every round shrinks the graph towards stars centred
    on each component's smallest node, in O(log² n) rounds, and each step is
    a grouped minimum and a join, so no round enumerates pairs of neighbours.
    Returns ``node, component``; raises an error if labels still change after
    ``max_rounds`` rounds.
    """
    def canonical(df: DataFrame) -> DataFrame:
        return (df.where(F.col("u") != F.col("v"))
                .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())

    def large_star(e: DataFrame) -> DataFrame:
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return canonical(both.where(F.col("v") > F.col("u")).join(m, "u")
                         .select(F.col("v").alias("u"), F.col("m").alias("v")))

    def small_star(e: DataFrame) -> DataFrame:
        # edges as (larger, smaller)
        down = e.select(F.col("v").alias("big"), F.col("u").alias("small"))
        m = down.groupBy("big").agg(F.min("small").alias("m"))
        joined = down.join(m, "big")
        moved = joined.select(F.col("small").alias("u"), F.col("m").alias("v"))
        anchor = joined.select(F.col("big").alias("u"), F.col("m").alias("v"))
        return canonical(moved.union(anchor))

    def summary(df: DataFrame) -> tuple:
        # rows are distinct, so their number and a checksum tell whether a round changed any
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    e = _checkpoint(canonical(edges.select("u", "v")))
    seen = summary(e)
    for _ in range(max_rounds):
        e = _checkpoint(small_star(large_star(e)))
        now = summary(e)
        if now == seen:
            break
        seen = now
    else:
        raise RuntimeError(f"components have not settled after {max_rounds} rounds")
    # after convergence every edge joins a node (larger) to its component's smallest node
    members = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return members.union(roots).distinct()
