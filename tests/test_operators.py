"""Operators checked against brute force on small frames with odd rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from showstats import schemas
from showstats.operators.intervals import containment_pairs, flag_shows_with_game, shows_sharing_a_game
from showstats.sources.logs import chosen_for_own_day, day_files

T = dt.datetime


def _random_intervals(seed):
    rnd = random.Random(seed)
    base = T(2024, 1, 1)
    shows, games = [], []
    for _ in range(300):
        rid = rnd.choice([1, 1, 1, 2, 3, None])  # one busy room
        start = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
        close = None if rnd.random() < 0.05 else start + dt.timedelta(minutes=rnd.randrange(-120, 60 * 40))
        shows.append((rid, start if rnd.random() > 0.02 else None, close, rnd.choice(["live", "paid", None])))
    shows += shows[:10]  # exact repeats
    for _ in range(400):
        room = rnd.choice([1, 1, 2, 3, 4, None])
        gs = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 6))
        ge = None if rnd.random() < 0.05 else gs + dt.timedelta(minutes=rnd.randrange(-300, 180))  # some end first
        games.append((room, gs, ge, rnd.choice([1, 2, 3, None])))
    return shows, games


def _brute_pairs(shows, games):
    out = []
    for s in shows:
        for g in games:
            if None in (s[0], s[1], s[2], g[0], g[1], g[2]):
                continue
            if s[0] == g[0] and g[1] >= s[1] and g[2] <= s[2]:
                out.append(s + (g[1], g[2], g[3]))
    return out


def test_containment_pairs_match_brute_force(spark):
    for seed in (1, 2):
        shows, games = _random_intervals(seed)
        s = spark.createDataFrame(shows, schemas.LIVE_HISTORIES)
        g = spark.createDataFrame(games, schemas.GAME_BONUS_STATS)
        for hours in (1, 5):
            got = sorted((tuple(r) for r in containment_pairs(s, g, hours).collect()), key=repr)
            assert got == sorted(_brute_pairs(shows, games), key=repr)


def test_show_flags_and_semi_join_match_brute_force(spark):
    shows, games = _random_intervals(3)
    s = spark.createDataFrame(shows, schemas.LIVE_HISTORIES)
    g = spark.createDataFrame(games, schemas.GAME_BONUS_STATS)
    pairs = _brute_pairs(shows, games)
    containing = {(p[1], p[0]) for p in pairs}
    flagged = sorted((tuple(r) for r in flag_shows_with_game(s, g, 2).collect()), key=repr)
    want = sorted((sh + (any(p[:4] == sh for p in pairs),) for sh in shows), key=repr)
    assert flagged == want
    kept = sorted((tuple(r) for r in shows_sharing_a_game(s, g).collect()), key=repr)
    assert kept == sorted((sh for sh in shows if (sh[1], sh[0]) in containing), key=repr)


def test_day_files_cases(spark):
    # One host per case of the file-choice table; D = 2024-01-15.
    rows = [
        ("both", "access.log"), ("both", "access.log-20240115.gz"), ("both", "access.log-20240116.gz"),
        ("cur", "access.log"), ("cur", "access.log-20240115.gz"),
        ("none", "access.log"), ("none", "access.log-20240110.gz"),
        ("next", "access.log"), ("next", "access.log-20240116.gz"),
        ("plain", "access.log"), ("plain", "access.log-20240115"),
    ]
    files = spark.createDataFrame(rows, "host string, file string")
    got = {}
    for r in day_files(files, dt.date(2024, 1, 15)).collect():
        got.setdefault(r["host"], set()).add(r["file"])
    assert got["both"] == {"access.log-20240115.gz", "access.log-20240116.gz"}
    assert got["cur"] == {"access.log-20240115.gz", "access.log"}
    assert got["none"] == {"access.log"}
    assert got["next"] == {"access.log", "access.log-20240116.gz"}
    assert got["plain"] == {"access.log"}


def test_per_line_choice_agrees_with_day_files(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/access_lines.parquet")
    files = lines.select("host", "file").distinct()
    log = lines.select("host", "file", "line_no", F.to_date(F.lit("2024-01-01")).alias("log_date"))
    days = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(0, 95, 7)], "day date")
    for r in days.collect():
        d = r["day"]
        flagged = chosen_for_own_day(log.withColumn("log_date", F.lit(d)), files).where("chosen")
        got = {(x["host"], x["file"]) for x in flagged.select("host", "file").distinct().collect()}
        want = {(x["host"], x["file"]) for x in day_files(files, d).collect()}
        assert got == want, d
