"""Jobs that leave tables behind: what they return is what they wrote."""

import os
import tempfile
from encore.plans.listening import listeners_cleanup
from encore.plans.log_files import validate_play_log


def test_cleaned_profiles_are_written(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="listeners-test-"), "table")
    assert listeners_cleanup(spark, sf0001, path).count() == spark.read.parquet(path).count() > 0


def test_accepted_and_rejected_lines_are_written(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="validate-test-"), "out")
    status = {r["status"]: r["count"] for r in validate_play_log(spark, sf0001, path).groupBy("status").count().collect()}
    assert spark.read.parquet(f"{path}/accepted").count() == status["ok"] > 0
    assert spark.read.parquet(f"{path}/quarantine").count() == status["rejected"] > 0
