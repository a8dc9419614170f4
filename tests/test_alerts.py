"""Alerts against a plain computation on made-up statistics."""

import datetime as dt
import random
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from showstats.plans import sinks
from showstats.plans.alerts import alerts


def test_alerts_match_a_plain_computation(spark):
    rnd = random.Random(6)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(70) if k not in (20, 21, 40)]
    made = [(d, 0 if k < 3 else rnd.choice([0, 500] + [rnd.randrange(90, 110)] * 9), Decimal(rnd.randrange(1000, 9999)) / 100) for k, d in enumerate(days)]
    rows = spark.createDataFrame(made, "processing_date date, dau long, vcy_received decimal(28,2)").withColumn("total_user", F.lit(7))
    want = set()
    for name, at in (("dau", 1), ("vcy_received", 2)):
        series = [(r[0], Decimal(r[at])) for r in made]
        series = series[next(k for k, r in enumerate(series) if r[1]):]
        for day, value in series:
            base = [v for d, v in series if 1 <= (day - d).days <= 28]
            if len(base) < 7:
                want.add((day, name, value, None, None, None))
                continue
            expected = median(base)
            spread = median(abs(v - expected) for v in base)
            want.add((day, name, value, expected, spread, abs(value - expected) > 5 * spread))
    assert {tuple(r) for r in alerts(sinks.conform(rows)).collect()} == want
    assert any(r[5] for r in want)
