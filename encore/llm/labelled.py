"""Bounded training samples of labelled documents for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored


def held_out(id_col: str, folds: int = 5) -> Column:
    """Whether a document is kept from learning: its id's CRC-32, as text, is a multiple of ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: Column, id_col: str, text_col: str,
                    rows: int) -> DataFrame:
    """``text`` (bytes) and ``label`` of up to ``rows`` labelled documents that aren't held out.

    Those with the smallest hash of their id are taken, so the choice is the
    same each time and doesn't depend on order. The chosen ids are few enough
    to be sent to every task.
    """
    chosen = (labels.select(F.col(id_col), label.alias("label")).where(F.col("label").isNotNull() & F.col(id_col).isNotNull())
              .where(~held_out(id_col)).orderBy(F.xxhash64(id_col), "label").limit(rows))
    return stored(docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
                  .join(F.broadcast(chosen), id_col).select("text", "label"))
