"""The comma-separated report file: one part file with a header in a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Report header, in column order.
REPORT_HEADER = ["count", "musicbrainz-track-id", "track-name", "musicbrainz-artist-id", "artist-name"]
REPORT_SOURCE_COLUMNS = ["count", "track_id", "track_name", "artist_id", "artist_name"]


def write_report(report: DataFrame, path: str) -> None:
    """Write the report rows as one CSV part file with the report header.

    ``report`` has the columns count, track_id, track_name, artist_id,
    artist_name. The folder must not exist; nulls are written as empty fields
    and outer spaces of names are kept (a name of one space stays one space);
    an empty name cannot be told from a null one in the file and reads back
    as null.
    The report is small (k tracks times their spellings), so one task writes it.
    """
    out = report.select(*[F.col(src).alias(dst) for src, dst in zip(REPORT_SOURCE_COLUMNS, REPORT_HEADER)])
    (out.coalesce(1).write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report back by its header, hyphens in names becoming underscores."""
    names = [h.replace("-", "_") for h in REPORT_HEADER]
    schema = ", ".join(f"`{n}` {'bigint' if n == 'count' else 'string'}" for n in names)
    return spark.read.option("header", True).schema(schema).csv(path)
