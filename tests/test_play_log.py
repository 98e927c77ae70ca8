import os
import tempfile
from datetime import datetime

import pytest

from encore.sources.play_log import check_play_lines, parse_play_lines, read_play_log_files

T = "\t"

# All log lines below are made up for the tests.


def parse(spark, lines, quotes=True):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no long, line string")
    return {r.line_no: r for r in parse_play_lines(df, quotes=quotes).collect()}


def test_times_and_fields(spark):
    rows = parse(spark, [
        T.join(["u", "2009-05-04T23:08:57Z", "a", "b", "c", "d"]),
        T.join(["u", "2009-05-05T01:08:57+02:00", "a", "b", "c", "d"]),
        T.join(["u", "nope", "a", "b", "c", "d"]),
        T.join(["u", "2009-05-04", "a", "b", "c", "d"]),
        T.join(["u", "2009-05-04T23:08:57.250Z", "a", "", "c"]),
        T.join(["u", "2009-05-04T23:08:57Z", "a", "b", "c", "d", "extra"]),
        T.join(["u", "2009-05-04T23:08:57Z", "a", " ", '"Name"', '12" Mix, B']),
        "",
        "﻿" + T.join(["u", "2009-05-04T23:08:57Z", "a", "b", "c", "d"]) + "\r",
    ])
    assert rows[0].ts == rows[1].ts == datetime(2009, 5, 4, 23, 8, 57)
    assert rows[2].ts is None and rows[2].track_name == "d"
    assert rows[3].ts is None
    assert rows[4].artist_name is None and rows[4].track_name is None
    assert rows[4].ts == datetime(2009, 5, 4, 23, 8, 57, 250000)
    assert rows[5].track_name == "d"
    assert rows[6].artist_name == " " and rows[6].track_id == "Name" and rows[6].track_name == '12" Mix, B'
    assert 7 not in rows
    assert rows[8].user_id == "u" and rows[8].track_name == "d"


def test_unclosed_quote_swallows_the_line_unless_quotes_are_off(spark):
    line = T.join(["u", "2009-05-04T23:08:57Z", "a", '"A', "c", "d"])
    quoted = parse(spark, [line])[0]
    assert quoted.artist_name == "A\tc\td" and quoted.track_id is None
    plain = parse(spark, [line], quotes=False)[0]
    assert plain.artist_name == '"A' and plain.track_id == "c" and plain.track_name == "d"


def test_line_checks(spark):
    lines = [
        "",
        T.join(["userid", "timestamp", "a", "b", "c", "d"]),
        T.join(["u", "2009-05-04T23:08:57Z", "a", "b", "c"]),
        T.join(["u", "2009-05-04T23:08:57Z", "a", '"b', "c", "d"]),
        T.join(["u", "2009-05-04T23:08:57Z", "a", '"', "c", "d"]),
        T.join(["u", "2009-02-30T23:08:57Z", "a", "b", "c", "d"]),
        T.join(["u", "2009-05-04T23:08:57Z", "a", "b", "", "d"]),
        T.join([" ", "2009-05-04T23:08:57Z", "", '"b"', " ", ""]),
        "﻿" + T.join(["u", "2009-05-04T23:08:57+02:00", "a", "b", "c", "d"]) + "\r",
    ]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no long, line string")
    got = {r.line_no: (r.status, r.reason) for r in check_play_lines(df).collect()}
    assert [got[i][1] for i in range(len(lines))] == [
        "empty", "header", "field_count", "bad_quote", "bad_quote", "bad_time", "incomplete", None, None]
    assert got[7][0] == "ok" and got[3][0] == "rejected"


def test_file_reader_matches_line_parser(spark):
    lines = [T.join(["u", "2009-05-04T23:08:57Z", "a", "b", "c", "d"]),
             T.join(["v", "2009-05-04T23:08:58Z", "", '"x"', "c", "e"])]
    folder = tempfile.mkdtemp(prefix="play-log-test-")
    with open(os.path.join(folder, "log.tsv"), "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    from_files = sorted(tuple(r) for r in read_play_log_files(spark, folder).collect())
    from_lines = sorted(tuple(r)[1:] for r in parse(spark, lines).values())
    assert from_files == from_lines


def test_split_writes_plays_and_quarantine(spark):
    from encore.sources.play_log import split_play_lines
    lines = [T.join(["u", "2009-05-04T23:08:57Z", "a", "b", "c", "d"]),
             T.join(["u", "later", "a", "b", "c", "d"]),
             ""]
    df = spark.createDataFrame([("f.tsv", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no long, line string")
    work = tempfile.mkdtemp(prefix="split-test-")
    counts = {(r.status, r.reason): r.lines for r in split_play_lines(
        df, os.path.join(work, "plays"), os.path.join(work, "quarantine")).collect()}
    assert counts == {("ok", None): 1, ("rejected", "bad_time"): 1, ("rejected", "empty"): 1}
    plays = spark.read.parquet(os.path.join(work, "plays")).collect()
    assert [(p.file_name, p.line_no, p.user_id) for p in plays] == [("f.tsv", 1, "u")]
    bad = sorted((r.line_no, r.reason, r.line) for r in spark.read.parquet(os.path.join(work, "quarantine")).collect())
    assert bad == [(2, "bad_time", lines[1]), (3, "empty", "")]
