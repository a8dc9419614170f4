"""Sessions, reach and heavy clients on small logs. All lines are made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from showstats.operators.heavy import heavy_values
from showstats.plans import logs as L
from showstats.plans.reach import DailyReach
from showstats.session import work_path
from showstats.streaming.sessions import UserSessions

T = dt.datetime
SCHEMA = "host string, file string, line_no long, line string"


def line(user, at, request="POST /v1/passport/reg_device HTTP/1.1"):
    token = f"{'s' * 36}.{user}.x" if user else "-"
    return f'1.2.3.4 - {token} [{at:%d/%b/%Y:%H:%M:%S} +0800] "{request}" 200 5 "-" "agent" "-"'


def table(spark, lines):
    return spark.createDataFrame([("web", "access.log", k, x) for k, x in enumerate(lines)], SCHEMA)


def test_sessions_match_brute_force_whatever_the_batches(spark):
    rnd = random.Random(4)
    events = [(rnd.choice("aabc"), T(2024, 1, 1, 22) + dt.timedelta(minutes=5 * rnd.randrange(0, 90))) for _ in range(90)]
    events += [("d", T(2024, 1, 1, 1)), ("d", T(2024, 1, 1, 1, 30)), ("e", T(2024, 1, 1, 1)), ("e", T(2024, 1, 1, 1, 30, 1)), ("", T(2024, 1, 1))]
    want = []
    for user in "abcde":
        times, found = sorted(t for u, t in events if u == user), []
        for t in times:
            if found and t - found[-1][2] <= dt.timedelta(minutes=30):
                found[-1][2], found[-1][3] = t, found[-1][3] + 1
            else:
                found.append([user, t, t, 1])
        want += [tuple(x) for x in found]
    job = UserSessions(spark, work_path(spark, "sessions"))
    lines = [line(*e) for e in events] + ["junk", ""]
    rnd.shuffle(lines)
    for number, part in enumerate([lines[:40], lines[40:]]):
        job.process(table(spark, part), number)
        job.process(table(spark, part), number)  # replayed after a failure
    assert sorted(tuple(r) for r in job.result().collect()) == sorted(want)
    assert [r.line for r in job.quarantined().collect()] == ["junk"]


def test_reach_unites_days_and_takes_repeated_lines_once(spark):
    users = {1: range(0, 40), 2: range(20, 60), 4: range(0, 3)}
    lines = [line(f"u{u}", T(2024, 1, d, 5)) for d, found in users.items() for u in found] + [line("u1", T(2024, 1, 5), "GET / HTTP/1.1")]
    reach = DailyReach(spark, work_path(spark, "reach"))
    assert reach.ranges().collect() == []
    reach.add(L.valid_log(table(spark, lines[:70])))
    for _ in range(2):
        reach.add(L.valid_log(table(spark, lines[60:])))
    got = {(r.first_day.day, r.last_day.day): r.users_estimate for r in reach.ranges().collect()}
    assert got == {
        (a, b): len({u for d, found in users.items() if a <= d <= b for u in found}) for a in (1, 2, 4, 5) for b in (1, 2, 4, 5) if a <= b
    }


def test_heavy_values_are_never_missed(spark):
    rows = spark.range(200_000).select(F.lit(1).alias("day"), F.when(F.col("id") % 20 == 0, F.concat(F.lit("big"), F.col("id") % 3)).otherwise(F.col("id").cast("string")).alias("ip"))
    found, totals = heavy_values(rows.union(spark.range(5000).select(F.lit(1), F.lit(None).cast("string"))), "day", "ip", Decimal("0.01"))
    assert {"big0", "big1", "big2"} <= {r.ip for r in found.collect()}
    assert found.count() <= 200 and [tuple(r) for r in totals.collect()] == [(1, 205_000)]
