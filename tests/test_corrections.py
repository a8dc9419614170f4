"""Corrected statistics equal a rebuild from the corrected tables."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from showstats.plans import reports as R
from showstats.plans.corrections import CorrectedStatistics
from showstats.session import work_path
from tests import golden


def test_corrections_equal_a_rebuild(spark):
    inputs = R.Inputs(golden.tables(spark), golden.log_store(spark))
    t = inputs.tables
    job = CorrectedStatistics(spark, work_path(spark, "corrected"), golden.SPEC)
    job.start(inputs)
    plain = lambda rows: {r.processing_date: r for r in rows.drop("update_time").collect()}
    assert plain(job.result()) == plain(R.rebuild_rows(inputs, golden.SPEC))
    before = {r.processing_date: r.update_time for r in job.result().collect()}

    # Room 1 never had its first show, one paid show was ordinary, and the last day's only show goes.
    rules = {"live_histories": F.to_date("start_time").isin(dt.date(2024, 1, 13), dt.date(2024, 1, 17)) | (F.col("rid") == 2)}
    removed = {"live_histories": t.live_histories.where(rules["live_histories"]), "income_log": t.income_log.limit(1), "payment_history": t.payment_history.limit(1)}
    added = {"live_histories": t.live_histories.where("rid = 2").withColumn("type", F.lit("live"))}
    fixed = {n: getattr(t, n).exceptAll(rows) for n, rows in removed.items()}
    fixed["live_histories"] = fixed["live_histories"].union(added["live_histories"])
    want = plain(R.rebuild_rows(R.Inputs(dataclasses.replace(t, **fixed), inputs.logs), golden.SPEC))
    for _ in range(2):
        job.correct(1, removed, added, t.game_bonus_stats)
        assert plain(job.result()) == want
    after = {r.processing_date: r.update_time for r in job.result().collect()}
    kept = plain(R.rebuild_rows(inputs, golden.SPEC))
    assert all(after[d] == before[d] for d in want if kept.get(d) == want[d])

    # Taking the correction back restores the table, emptied days included.
    job.correct(2, added, removed, t.game_bonus_stats)
    assert plain(job.result()) == kept


def test_numbers_begin_at_one(spark):
    with pytest.raises(ValueError):
        CorrectedStatistics(spark, "unused").correct(0, {}, {}, None)
