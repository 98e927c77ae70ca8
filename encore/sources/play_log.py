"""Tab-separated play-log files: scanning, checking and quarantining lines.

A play-log line holds six tab-separated fields in the order user_id, ts,
artist_id, artist_name, track_id, track_name, with no header and an empty
field for a missing value. Lines are parsed with Spark's CSV parser
(``from_csv``) in its permissive default mode, so the same rules hold for a
table of lines and for files: missing fields are null, extra fields are
ignored, a field wrapped in double quotes loses them and an unclosed quote
takes the rest of the line. A leading byte-order mark and a trailing carriage
return are not data. Times must be ISO-8601 with an optional fraction and
``Z`` or a ``±hh:mm`` offset; anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import PLAY_COLUMNS

RAW_SCHEMA = ", ".join(f"{c} string" for c in PLAY_COLUMNS)
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
HEADER_FIRST_FIELD = "userid"
# Reasons a line is quarantined, in the order they are tested.
REJECT_REASONS = ["empty", "header", "field_count", "bad_quote", "bad_time", "incomplete"]


def clean_line(line: str | Column = "line") -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r$", "")


def parse_time(text: Column) -> Column:
    """An ISO-8601 time with ``Z`` or an offset as an instant; other text gives null."""
    return F.when(text.rlike(ISO_TIME), F.try_to_timestamp(text))


def _csv_options(quotes: bool) -> dict[str, str]:
    return {"sep": "\t", "mode": "PERMISSIVE", **({} if quotes else {"quote": "\u0000"})}


def parse_play_lines(lines: DataFrame, line: str = "line", quotes: bool = True) -> DataFrame:
    """Parse every non-empty line into the six typed play columns.

    ``lines`` keeps its other columns (such as file name and line number).
    With ``quotes=False`` double quotes are ordinary characters.
    """
    cleaned = lines.withColumn("_clean", clean_line(line)).where(F.col("_clean") != "")
    parsed = cleaned.withColumn("_f", F.from_csv(F.col("_clean"), RAW_SCHEMA, _csv_options(quotes)))
    fields = [parse_time(F.col("_f.ts")).alias("ts") if c == "ts" else F.col(f"_f.{c}").alias(c)
              for c in PLAY_COLUMNS]
    keep = [c for c in lines.columns if c != line]
    return parsed.select(*keep, *fields)


def read_play_log_files(spark: SparkSession, path: str, quotes: bool = True) -> DataFrame:
    """Scan play-log text files (a file, folder or glob) into the six play columns."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")
    return parse_play_lines(lines, quotes=quotes)


def check_play_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Check every line: status 'ok' or 'rejected' and the first reason that applies.

    Reasons, in order: 'empty', 'header' (first field exactly ``userid``),
    'field_count' (not six fields), 'bad_quote' (a field opens a double quote
    it does not close, or is that quote alone), 'bad_time' (second field not
    an ISO-8601 time with real calendar values), 'incomplete' (user, time or
    track id field empty). A field of one space is not empty.
    """
    text = clean_line(line)
    fields = F.split(text, "\t", -1)
    bad_quote = F.exists(fields, lambda f: f.startswith('"') & (~f.endswith('"') | (f == '"')))
    tests = [
        ("empty", text == ""),
        ("header", fields[0] == HEADER_FIRST_FIELD),
        ("field_count", F.size(fields) != len(PLAY_COLUMNS)),
        ("bad_quote", bad_quote),
        ("bad_time", parse_time(fields[1]).isNull()),
        ("incomplete", (fields[0] == "") | (fields[1] == "") | (fields[4] == "")),
    ]
    reason = F.lit(None).cast("string")
    for name, test in reversed(tests):
        reason = F.when(test, F.lit(name)).otherwise(reason)
    return (lines.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("rejected")))


def split_play_lines(lines: DataFrame, accepted_path: str, quarantine_path: str,
                     line: str = "line") -> DataFrame:
    """Write accepted lines as a typed play table and rejected ones to a quarantine.

    The quarantine keeps every column of the rejected lines (such as file and
    line number), the line text and the reason. Returns the counts per status
    and reason, read back from what was written.
    """
    checked = check_play_lines(lines, line)
    accepted = parse_play_lines(checked.where(F.col("status") == "ok").drop("status", "reason"), line)
    accepted.write.mode("errorifexists").parquet(accepted_path)
    checked.where(F.col("status") == "rejected").drop("status").write.mode("errorifexists").parquet(
        quarantine_path)
    spark = lines.sparkSession
    ok = spark.read.parquet(accepted_path).select(F.lit("ok").alias("status"),
                                                  F.lit(None).cast("string").alias("reason"))
    rejected = spark.read.parquet(quarantine_path).select(F.lit("rejected").alias("status"), "reason")
    return ok.unionByName(rejected).groupBy("status", "reason").agg(F.count(F.lit(1)).alias("lines"))
