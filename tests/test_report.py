import os
import tempfile

import pytest

from encore.plans import report_job
from encore.sources.report import read_report, write_report

SCHEMA = "count long, track_id string, track_name string, artist_id string, artist_name string"


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="report-test-"), name)


def test_round_trip_keeps_values(spark):
    rows = [(3, "t1", '12" Mix, B', "a1", '"Big" Al'), (2, "t2", None, None, "坂本"), (2, "t4", " ", None, " x "),
            (1, "t3", "Город, é", "a3", "Ωμέγα 🎵")]
    path = fresh("r")
    write_report(spark.createDataFrame(rows, SCHEMA), path)
    data_files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(data_files) == 1
    with open(os.path.join(path, data_files[0]), encoding="utf-8") as f:
        assert f.readline().strip() == "count,musicbrainz-track-id,track-name,musicbrainz-artist-id,artist-name"
    back = sorted(tuple(r) for r in read_report(spark, path).collect())
    assert back == sorted(rows)


def test_empty_result_writes_only_the_header(spark):
    path = fresh("r")
    write_report(spark.createDataFrame([], SCHEMA), path)
    assert read_report(spark, path).count() == 0
    part = [f for f in os.listdir(path) if f.startswith("part-")]
    with open(os.path.join(path, part[0])) as f:
        assert f.read().startswith("count,")


def test_existing_path_is_refused(spark):
    path = fresh("r")
    os.makedirs(path)
    with pytest.raises(Exception):
        write_report(spark.createDataFrame([], SCHEMA), path)


def test_job_restarts_without_duplicates(spark):
    folder = tempfile.mkdtemp(prefix="job-input-")
    # made-up plays for the test
    lines = ["u1\t2009-01-01T00:00:00Z\ta\tA\tt1\tOne", "u1\t2009-01-01T00:05:00Z\ta\tA\tt2\tTwo",
             "u1\t2009-01-01T00:06:00Z\ta\tA\tt1\tOne", "u2\t2009-01-01T00:00:00Z\t\tB\tt3\tThree",
             "u2\t2009-01-02T00:00:00Z\t\tB\t\tLost"]
    with open(os.path.join(folder, "plays.tsv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    out = fresh("report")
    args = (1, 10, 1_200_000, False)
    staged = report_job.stage_report(spark, report_job.report_from_files(spark, folder, *args), out,
                                     report_job.run_fingerprint(folder, out, *args, True, False))
    assert not os.path.exists(out) and os.path.exists(staged)
    assert report_job.run_report_job(spark, folder, out, *args) == "written"
    assert report_job.run_report_job(spark, folder, out, *args) == "already done"
    rows = sorted(tuple(r) for r in read_report(spark, out).collect())
    assert rows == [(1, "t2", "Two", "a", "A"), (2, "t1", "One", "a", "A")]
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1
    with pytest.raises(FileExistsError):  # another run that finishes later
        report_job.commit_report(spark, report_job.stage_report(spark, read_report(spark, out).toDF(
            "count", "track_id", "track_name", "artist_id", "artist_name"), out, "late"), out)
    assert sorted(tuple(r) for r in read_report(spark, out).collect()) == rows
    with pytest.raises(FileExistsError):
        report_job.run_report_job(spark, folder, out, 2, 10, 1_200_000, False)
    inferred = fresh("report")
    report_job.run_report_job(spark, folder, inferred, 1, 10, 1_200_000, True)
    assert read_report(spark, inferred).count() == 2
