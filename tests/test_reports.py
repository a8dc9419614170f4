"""Reports over the shared tables: agreement between jobs and plan shape."""

import datetime as dt

import pytest

from showstats import jobs
from showstats.plans import reports as R
from showstats.plans import sinks

DAYS = [dt.date(2023, 12, 31), dt.date(2024, 1, 15), dt.date(2024, 2, 10), dt.date(2024, 2, 11), dt.date(2024, 3, 31)]


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return jobs.inputs(spark, sf001)


def test_all_days_report_equals_one_day_report(spark, inputs):
    every = {r["processing_date"]: r for r in R.report_rows_all_days(inputs).drop("update_time").collect()}
    for day in DAYS:
        one = R.daily_report_rows(inputs, day).drop("update_time").collect()[0]
        assert every[day] == one, day


def test_upsert_twice_equals_once(spark, inputs, scratch):
    rows = R.rebuild_rows(inputs, update_time=dt.datetime(2024, 4, 1))
    once = sinks.upsert_days(spark, rows, scratch + "/a").collect()
    sinks.upsert_days(spark, rows, scratch + "/b")
    twice = sinks.upsert_days(spark, rows, scratch + "/b").collect()
    assert sorted(once) == sorted(twice)
    assert len({r["id"] for r in twice}) == len(twice)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.day_filter(spark, sf001))
    assert "PushedFilters" in plan and "complete_time" in plan.split("PushedFilters")[1][:400]


def test_report_plans_have_no_python_or_cartesian_steps(spark, inputs):
    for df in (R.daily_report_rows(inputs, dt.date(2024, 1, 15)), R.rebuild_rows(inputs), R.backfill_rows(inputs)):
        df.collect()
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
            assert bad not in plan


def _scans_of(plan, table):
    final = plan.split("== Initial Plan ==")[0]
    return final.count(f"/{table}.parquet]")


def test_each_report_reads_the_log_once(spark, inputs):
    # Every report parses the access log in one scan; the file choice of the
    # daily report reads the file list in one more.
    cases = [
        (R.rebuild_rows(inputs), 1),
        (R.backfill_rows(inputs), 1),
        (R.report_rows_all_days(inputs), 2),
        (R.daily_report_rows(inputs, dt.date(2024, 1, 15)), 2),
    ]
    for df, scans in cases:
        df.collect()
        assert _scans_of(_plan(df), "access_lines") == scans
