"""Find benchmark passages in documents by a prefix-filtered set join.

An item's windows of consecutive words are the sets to find. A document holds a
window only if it holds all its words, so the window's rarest word over all
documents is a necessary prefix. Only places of such words are joined with
windows; length and position bounds follow, and last the exact comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import ascii_lower, stored

WINDOW = 13
BLOCK_WINDOWS = 100_000
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _pieces(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters after one empty string; a break at the end leaves another."""
    return F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit(""))), BREAKS)


def item_windows(items: DataFrame, item_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``words``, ``phrase`` (joined by blanks) and ``items`` that have it.

    An item of fewer words than a window is one window; one without words has none.
    """
    words = F.filter(_pieces(ascii_lower(F.col(text_col))), lambda w: w != "")
    listed = items.select(F.col(item_col).cast("string").alias("item"), words.alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("all") - window))
    return (listed.select("item", "all", F.explode(starts).alias("at"))
            .select("item", F.slice("all", F.col("at") + 1, F.lit(window)).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items"))
            .withColumn("phrase", F.array_join("words", " ")))


def _with_rarest_word(windows: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Add each window's word that all documents together use least (``rare``) and its first place (``shift``)."""
    wanted = windows.select(F.explode("words").alias("word")).distinct().select(F.lower("word").alias("key")).distinct()
    used = (docs.select(F.explode(_pieces(F.col(text_col))).alias("word"))
            .join(F.broadcast(wanted), F.lower("word") == F.col("key")).groupBy("key").count())
    each = windows.select("phrase", F.posexplode("words").alias("shift", "word"))
    rarest = (each.join(F.broadcast(used), F.lower("word") == F.col("key"), "left")
              .groupBy("phrase").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "shift")).alias("least")))
    return (windows.join(rarest, "phrase")
            .select("phrase", "items", F.size("words").alias("size"), F.lower("least.word").alias("rare"), "least.shift"))


def _hits(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for every document (``head``, from its empty first piece), and one for each place where a window stands."""
    pieces = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), _pieces(F.col(text_col)).alias("pieces"))
    last = F.element_at("pieces", -1) == ""
    sized = pieces.select("id", "text_hash", "pieces", (F.size("pieces") - 1 - last.cast("int")).alias("n_words"))
    placed = sized.select("*", F.posexplode("pieces").alias("at", "word"))
    begin = F.col("at") - F.col("shift")
    fits = ((F.lower("word") == F.col("rare")) & (F.col("n_words") >= F.col("size")) & (begin >= 0)
            & (begin + F.col("size") <= F.size("pieces"))
            & (ascii_lower(F.array_join(F.slice("pieces", F.greatest(begin, F.lit(0)) + 1, F.col("size")), " ")) == F.col("phrase")))
    return (placed.join(F.broadcast(windows), fits, "left").where((F.col("at") == 0) | F.col("phrase").isNotNull())
            .select("id", "text_hash", "n_words", (F.col("at") == 0).alias("head"), begin.alias("begin"), "size", "items"))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """What each document shares with the items: id, ``text_hash``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the document's words inside any occurrence of an item's
    window of ``window`` words, compared with A to Z in lower case; ``items``
    are the ids (as text, sorted) with occurring windows. One row for each
    input row; null texts have no words. Windows go to every task in blocks of
    at most ``BLOCK_WINDOWS``, so any number of items can be searched for.
    """
    windows = stored(item_windows(items, item_col, item_text_col, window))
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    hits = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block)
        found = _hits(docs, stored(_with_rarest_word(part, docs, text_col)), id_col, text_col)
        hits = found if hits is None else hits.unionByName(found.where(~F.col("head")))
    span = F.struct(F.col("begin"), (F.col("begin") + F.col("size")).alias("end"))
    grouped = hits.groupBy("id", "text_hash", "n_words").agg(
        F.count_if("head").alias("rows"),
        F.sort_array(F.collect_set(F.when(F.col("size").isNotNull(), span))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
    covered = F.aggregate("spans", start, lambda done, s: F.struct(
        F.greatest(done["end"], s["end"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["begin"]))).alias("n")), lambda done: done["n"])
    return grouped.select(F.col("id").alias(id_col), "text_hash", F.col("n_words").cast("bigint").alias("n_words"),
                          covered.alias("n_hit"), "items", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("_")).drop("_")


def is_contaminated(one_in: int = 20) -> Column:
    """Whether at least one in ``one_in`` of a document's words lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))
