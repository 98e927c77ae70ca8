"""Items whose audiences overlap most: exact top-k set similarity over (member, item) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.numbering import numbered, sent_whole
from encore.operators.ranking import top_k_per_group

# Items of one member that a task pairs with each other at once.
BLOCK = 256
# Pairs of items that one task makes and counts.
PAIRS_PER_TASK = 10_000_000


def similar_items(pairs: DataFrame, k: int = 10, item: str = "artist_id", member: str = "user_id") -> DataFrame:
    """For each item, the ``k`` others whose audiences are most alike, by members in both over members in either.

    ``pairs`` may repeat. Items without a common member are never paired;
    equal fractions go by item. Columns: ``item``, rank, similar, common,
    similarity.

    Members list their items in blocks of ``BLOCK``, and every two blocks of a
    member meet in a row of their own, so a member with very many items is
    spread over many tasks. Items go by short numbers that sort like them, two
    of which make one number for the pair. Counts of common members are summed
    before they are shuffled, and audience sizes are looked up afterwards.
    """
    held = pairs.select(F.col(item).alias("item"), F.col(member).alias("member")).where(
        F.col("item").isNotNull() & F.col("member").isNotNull()).distinct()
    numbers = numbered(held, "item")
    held = held.join(sent_whole(numbers), "item").select("member", "number").checkpoint()
    sizes = held.groupBy("number").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    # a member's n items fall into ceil(n / BLOCK) blocks by hash
    blocks = held.groupBy("member").agg(F.count(F.lit(1)).alias("n")).select("member", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"), "n")
    # the lists are small, what is made of them is not, so their number of tasks goes by the pairs
    tasks = int(blocks.agg(F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)) / (2 * PAIRS_PER_TASK)).first()[0]) + held.sparkSession.sparkContext.defaultParallelism
    dealt = (held.join(blocks, "member")
             .groupBy("member", "blocks", F.pmod(F.xxhash64("number"), F.col("blocks")).cast("int").alias("block"))
             .agg(F.collect_list("number").alias("items")))
    left = dealt.select("member", "items", F.col("block").alias("own"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block"))
    right = dealt.select("member", "block", F.col("items").alias("others"))
    meet = left.repartition(tasks, "member", "block").join(right.repartition(tasks, "member", "block"), ["member", "block"])
    both = (meet.select(F.explode("items").alias("x"), "others", (F.col("own") == F.col("block")).alias("same"))
            .select("x", "same", F.explode("others").alias("y")).where("x < y OR NOT same"))
    pair = F.shiftleft(F.least("x", "y").cast("long"), 32) + F.greatest("x", "y")
    common = (both.groupBy(pair.alias("pair")).agg(F.count(F.lit(1)).alias("common"))
              .select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "common"))
    for side in "ab":
        common = common.join(sent_whole(sizes.select(F.col("number").alias(side), F.col("size").alias(f"size_{side}"))), side)
    share = (F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))).alias("similarity")
    ways = F.explode(F.array(F.struct(F.col("a").alias("of"), F.col("b").alias("similar")),
                             F.struct(F.col("b").alias("of"), F.col("a").alias("similar")))).alias("way")
    best = top_k_per_group(common.select("common", share, ways).select("way.*", "common", "similarity"),
                           ["of"], k, [F.desc("similarity"), F.asc("similar")])
    names = {name: numbers.select(F.col("number").alias(number), F.col("item").alias(name)) for number, name in (("of", item), ("similar", "_similar"))}
    return (best.join(names[item], "of").join(names["_similar"], "similar")
            .select(item, "rank", F.col("_similar").alias("similar"), "common", "similarity"))
