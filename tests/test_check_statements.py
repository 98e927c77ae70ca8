"""Every job with a DuckDB check statement returns exactly the statement's rows."""

import pytest

from encore.plans import check_sql, check_sql_names, feed, flagship, insights, listening, log_files
from tests.helpers import assert_same_rows, duck, rows_of, spark_rows, with_sorted_lists

MODULES = [flagship, listening, insights, feed, log_files]
JOBS = {name: next((getattr(m, name) for m in MODULES
                    if getattr(getattr(m, name, None), "__module__", None) == m.__name__), None)
        for name in check_sql_names()}
# The tracks of a session are a bag; every other list has a defined order.
UNORDERED_LISTS = {"build_sessions", "write_sessions_table"}


@pytest.mark.parametrize("name", sorted(n for n, f in JOBS.items() if f is not None))
def test_job_matches_check_statement(spark, sf001, name):
    got = spark_rows(JOBS[name](spark, sf001))
    want = rows_of(duck(sf001, check_sql(name)))
    if name in UNORDERED_LISTS:
        got, want = with_sorted_lists(got), with_sorted_lists(want)
    assert_same_rows(got, want)
