"""Credit of events to shows, and peaks of concurrent shows, against brute force on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from showstats import schemas
from showstats.operators.asof import credited
from showstats.operators.concurrency import daily_peaks
from showstats.operators.intervals import totals_inside

T = dt.datetime
BASE = T(2024, 1, 1)
MINUTE = dt.timedelta(minutes=1)


def made_up(seed):
    rnd = random.Random(seed)
    at = lambda days: BASE + rnd.randrange(0, days * 1440) * MINUTE
    shows = []
    for _ in range(150):
        start = at(4)
        close = rnd.choice([None, start, start - MINUTE, *[start + rnd.randrange(1, 1500) * MINUTE for _ in range(8)]])
        shows.append((rnd.choice([1, 1, 2, 3, None]), rnd.choice([start] * 20 + [None]), close, "live"))
    shows += [*shows[:9], (2, BASE, BASE + dt.timedelta(days=4000), "live"), (3, T(2024, 1, 2), T(2024, 1, 3), None)]
    gifts = [(rnd.choice([at(6)] * 15 + [None]), "u", rnd.choice([1, 1, 2, 3, 4, None]), "vcy", None) for _ in range(400)]
    return shows, gifts + gifts[:20]


@pytest.mark.parametrize("seed", [1, 2])
def test_credit_matches_brute_force(spark, seed):
    shows, gifts = made_up(seed)
    held = [s for s in shows if None not in s[:3] and s[2] >= s[1]]

    def best(gift):
        t, room = gift[0], gift[2]
        near = [(s[1], s[2]) for s in held if t and s[0] == room and s[1] <= t]
        inside = [s for s in near if s[1] >= t]
        recent = [(close, start) for start, close in near if close < t <= close + 30 * MINUTE]
        return max(inside) if inside else max(recent)[::-1] if recent else (None, None)

    frames = spark.createDataFrame(gifts, schemas.INCOME_LOG), spark.createDataFrame(shows, schemas.LIVE_HISTORIES)
    for hours in (1, 7):
        got = [tuple(r) for r in credited(*frames, "compere_id", "send_time", bucket_hours=hours).collect()]
        assert sorted(got, key=repr) == sorted((g + best(g) for g in gifts), key=repr)


def test_totals_match_brute_force_without_pairs(spark):
    shows, gifts = made_up(3)
    gifts = [(g[0], random.Random(i % 31).choice(["a", "b", "c", None]), g[2], "vcy", None) for i, g in enumerate(gifts)]
    held = {s[:3] for s in shows if None not in s[:3]}
    want = {}
    for s in held:
        inside = [g for g in gifts if g[0] and g[2] == s[0] and s[1] <= g[0] <= s[2]]
        if inside:
            want[s] = (len(inside), len({g[1] for g in inside} - {None}), 3 * len(inside))
    frames = spark.createDataFrame(list(held), "rid long, start_time timestamp_ntz, close_time timestamp_ntz"), spark.createDataFrame(gifts, schemas.INCOME_LOG)
    for hours in (1, 24):
        found = totals_inside(*frames, "compere_id", "send_time", "uuid", {"three": F.lit(3)}, bucket_hours=hours).collect()
        assert {tuple(r)[:3]: tuple(map(int, tuple(r)[3:])) for r in found if r.events} == want


@pytest.mark.parametrize("seed", [1, 2])
def test_peaks_match_brute_force(spark, seed):
    shows, _ = made_up(seed)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(6)]
    held = [s for s in shows if None not in s[:3] and s[2] > s[1]]
    want = set()
    for day in days:
        midnight = T.combine(day, dt.time())
        moments = {midnight, *(s[1] for s in held if s[1].date() == day)}
        n, first = max((len({s[0] for s in held if s[1] <= t < s[2]}), midnight - t) for t in moments)
        want.add((day, n, midnight - first if n else None))
    frame = spark.createDataFrame(shows, schemas.LIVE_HISTORIES)
    found = daily_peaks(frame, "rid", "start_time", "close_time", spark.createDataFrame([(d,) for d in days], "day date"))
    assert {tuple(r) for r in found.collect()} == want


def test_day_without_a_room_on_air(spark):
    frame = spark.createDataFrame([(1, BASE, BASE, "live")], schemas.LIVE_HISTORIES)
    found = daily_peaks(frame, "rid", "start_time", "close_time", spark.createDataFrame([(BASE.date(),)], "day date"))
    assert [tuple(r) for r in found.collect()] == [(BASE.date(), 0, None)]
