"""The hand-made fixture: daily report, backfill and the sinks."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from showstats.plans import history as H
from showstats.plans import logs as L
from showstats.plans import reports as R
from showstats.plans import sinks
from tests import golden as G

NOON = dt.datetime(2024, 1, 15, 12)
LATER = dt.datetime(2024, 1, 16, 12)


@pytest.fixture(scope="module")
def inputs(spark):
    return R.Inputs(G.tables(spark), G.log_store(spark))


def test_daily_report_row(spark, inputs, scratch):
    row = R.daily_report(inputs, scratch + "/daily", NOON, G.SPEC, now=LATER).collect()
    assert len(row) == 1
    got = row[0].asDict()
    assert got["processing_date"] == G.REPORT_DAY
    for name, value in G.EXPECTED_DAILY.items():
        assert got[name] == value, name


def test_backfill_rows(spark, inputs):
    rows = {r["day"]: r for r in H.history_report(
        inputs.tables.live_histories, inputs.tables.income_log, inputs.tables.payment_history,
        L.valid_log(inputs.logs.lines()), G.SPEC).collect()}
    assert sorted(rows) == sorted(G.EXPECTED_BACKFILL)
    for day, expected in G.EXPECTED_BACKFILL.items():
        got = tuple(rows[day][c] for c in H.HISTORY_COLUMNS[1:])
        assert got == expected, day


def test_upsert_replaces_only_its_day(spark, inputs, scratch):
    target = scratch + "/daily"
    day14 = R.daily_report_rows(inputs, dt.date(2024, 1, 14), G.SPEC)
    day15 = R.daily_report_rows(inputs, G.REPORT_DAY, G.SPEC)
    sinks.upsert_days(spark, day14.unionByName(day15), target)
    before14 = sinks.read_daily_statistics(spark, target).where("processing_date = '2024-01-14'").collect()
    changed = day15.withColumn("presenter", F.lit(99).cast("long"))
    table = sinks.upsert_days(spark, changed, target).collect()
    assert len(table) == 2
    by_day = {r["processing_date"]: r for r in table}
    assert by_day[G.REPORT_DAY]["presenter"] == 99
    assert by_day[dt.date(2024, 1, 14)] == before14[0]


def test_backfill_keeps_stored_days(spark, inputs, scratch):
    target = scratch + "/daily"
    stored = R.daily_report(inputs, target, NOON, G.SPEC, now=LATER).collect()[0]
    written = R.backfill(inputs, target, G.SPEC).collect()
    assert G.REPORT_DAY not in {r["processing_date"] for r in written}
    table = {r["processing_date"]: r for r in sinks.read_daily_statistics(spark, target).collect()}
    assert sorted(table) == sorted(G.EXPECTED_BACKFILL)
    assert table[G.REPORT_DAY] == stored
    assert table[dt.date(2024, 1, 17)]["total_compere"] == 5
    assert table[dt.date(2024, 1, 17)]["normal_show"] is None
    again = R.backfill(inputs, target, G.SPEC).collect()
    assert again == []
    over = R.backfill(inputs, target, G.SPEC, overwrite=True).collect()
    assert len(over) == 4
    table = {r["processing_date"]: r for r in sinks.read_daily_statistics(spark, target).collect()}
    assert table[G.REPORT_DAY]["recharged_amount"] == Decimal("106.00")


def test_report_day_rules():
    now = dt.datetime(2024, 3, 1, 10, 30)
    assert R.report_day(dt.datetime(2024, 1, 15, 0, 59, 59), now) == dt.date(2024, 1, 14)
    assert R.report_day(dt.datetime(2024, 1, 15, 1, 0, 0), now) == dt.date(2024, 1, 15)
    assert R.report_day(dt.datetime(2024, 3, 1, 0, 0, 0), now) == dt.date(2024, 2, 29)
    assert R.report_day(dt.datetime(2024, 3, 1, 10, 59), now) == dt.date(2024, 3, 1)
    with pytest.raises(ValueError):
        R.report_day(dt.datetime(2024, 3, 1, 11, 0), now)


def test_rebuild_agrees_with_daily_report(spark, inputs, scratch):
    rows = {r["processing_date"]: r for r in R.rebuild_rows(inputs, G.SPEC).collect()}
    daily = R.daily_report_rows(inputs, G.REPORT_DAY, G.SPEC).collect()[0]
    for name in G.EXPECTED_DAILY:
        assert rows[G.REPORT_DAY][name] == daily[name], name
    assert rows[dt.date(2024, 1, 16)]["total_compere"] == 5  # carried over a day without shows
    assert rows[dt.date(2024, 1, 13)]["total_compere"] == 1
