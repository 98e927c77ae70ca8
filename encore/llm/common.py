"""Small shared steps of the corpus operators: reading tables, row keys and stored results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Spaces as most corpora count them: blank, tab, newline, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a dataset folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps and retries reread it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays."""
    return F.translate(text, UPPER, UPPER.lower())


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def hex_sha256(data: Column) -> Column:
    return F.sha2(data, 256)


def size_groups(lengths, limit: int):
    """Ranges ``(lo, hi)`` of consecutive rows whose lengths sum to about ``limit`` at most."""
    lo = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > limit:
            yield lo, i
            lo, total = i, 0
        total += n
    if lo < len(lengths):
        yield lo, len(lengths)
