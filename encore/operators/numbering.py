"""Short numbers that stand for long ids while many rows are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_dir

# This many ids with their numbers, some 60 bytes each, fit into the memory of every executor.
BROADCAST_ROWS = 5_000_000
# Spark's growing row ids hold the partition above these bits.
ROW_BITS = 33


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """Every different value of ``column`` but null, with an int ``number`` from 0 that sorts like the value."""
    checkpoint_dir(rows.sparkSession)
    ordered = (rows.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("row", ROW_BITS)
    # one row per partition
    starts = (ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start")))
    return (ordered.withColumn("part", part).join(F.broadcast(starts), "part")
            .select(column, (F.col("start") + F.col("row") - F.shiftleft("part", ROW_BITS)).cast("int").alias("number")))


def sent_whole(rows: DataFrame) -> DataFrame:
    """``rows``, marked to be sent to every executor if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def with_values(rows: DataFrame, lists: str, numbers: DataFrame, value: str) -> DataFrame:
    """Turn the lists of numbers in column ``lists`` back into lists of the values they stand for."""
    parts = rows.select(F.col(lists).alias("_list")).distinct().select("_list", F.posexplode("_list").alias("_place", "number"))
    values = (parts.join(numbers, "number").groupBy("_list")
              .agg(F.array_sort(F.collect_list(F.struct("_place", F.col(value).alias("_value")))).alias("_values")))
    found = F.coalesce(F.col("_values._value"), F.array().cast("array<string>"))
    return rows.join(values, F.col(lists) == F.col("_list"), "left").withColumn(lists, found).drop("_list", "_values")
