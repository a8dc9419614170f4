"""Log files that grow and rotate, quarantined lines, odd lines and odd JSON. All lines are made up for the test."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from showstats.functions.json import top_level_text
from showstats.operators.intervals import containment_pairs
from showstats.plans import logs as L
from showstats.session import work_path
from showstats.sources.logs import DirectoryLogStore, TableLogStore, read_log_lines

SCHEMA = "host string, file string, line_no long, line string"


def line(day, second, text="GET / HTTP/1.1"):
    return f'1.2.3.4 - - [{day:02d}/Jan/2024:00:00:{second:02d} +0800] "{text}" 200 5 "-" "agent" "-"'


def table(spark, files):
    return spark.createDataFrame([("web", f, i + 1, x) for f, held in files.items() for i, x in enumerate(held)], SCHEMA)


def test_ingest_keeps_every_line_once_over_a_rotation(spark):
    old = ["", *[line(1, s) for s in range(6)], "junk one", line(1, 5)]
    new = [line(2, s) for s in range(4)] + ["junk two", line(1, 59)]
    log, bad = work_path(spark, "log"), work_path(spark, "bad")
    states = [
        {"access.log": old[:4]}, {"access.log": old}, {"access.log": old},
        {"access.log-20240102": old, "access.log": new[:3]}, {"access.log-20240102.gz": old, "access.log": new},
    ]
    counts = []
    for state in states:
        good, kept = L.ingest(spark, table(spark, state), log, bad)
        counts.append((good.count(), kept.count()))
    assert counts == [(3, 0), (7, 1), (7, 1), (10, 1), (12, 2)]
    assert sorted(r.line for r in kept.collect()) == ["junk one", "junk two"]


def test_files_that_open_with_the_same_banner_are_told_apart(spark):
    banner = "# server started"
    old, new = [banner, line(1, 1), line(1, 2)], [banner, line(2, 1), line(2, 2), line(2, 3)]
    log, bad = work_path(spark, "log"), work_path(spark, "bad")
    counts = []
    for state in ({"access.log": old}, {"access.log-20240102": old, "access.log": [banner]}, {"access.log-20240102": old, "access.log": new}):
        good, kept = L.ingest(spark, table(spark, state), log, bad)
        counts.append((good.count(), kept.count()))
    assert counts == [(2, 1), (2, 1), (5, 2)]


def test_a_line_that_is_still_being_written_waits(spark, scratch):
    os.makedirs(f"{scratch}/web")
    log, bad = work_path(spark, "log"), work_path(spark, "bad")
    whole = "\n".join([line(1, 1), line(1, 2), line(1, 3, "GET /é HTTP/1.1")]) + "\n"
    with open(f"{scratch}/web/access.log-20240101", "w", encoding="utf-8") as f:
        f.write(line(1, 0))  # an archive is complete, whatever its last line
    for text, n in ((whole[:-30], 3), (whole[:-1], 3), (whole, 4), (whole, 4)):
        with open(f"{scratch}/web/access.log", "w", encoding="utf-8") as f:
            f.write(text)
        good, _ = L.ingest(spark, DirectoryLogStore(spark, scratch).lines(), log, bad)
        assert good.count() == n
    assert {r.request for r in good.collect()} == {"GET / HTTP/1.1", "GET /é HTTP/1.1"}


def test_ingest_reads_and_parses_each_line_once(spark):
    taken = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            taken.add(len(batch))
            yield batch

    lines = table(spark, {"access.log": [line(1, s) for s in range(20)] + ["junk"]}).mapInPandas(counted, SCHEMA)
    L.ingest(spark, lines, work_path(spark, "log"), work_path(spark, "bad"))
    assert taken.value == 21


def test_parse_apart_stores_bad_lines_once_and_parses_once(spark):
    lines, bad = table(spark, {"access.log": [line(1, 1), "junk", "  ", line(1, 2)]}), work_path(spark, "bad")
    for _ in range(2):
        log = L.parse_apart(spark, lines, bad)
        assert log.count() == 2
        assert [tuple(r) for r in L.read_quarantine(spark, bad).collect()] == [("web", "access.log", 2, "junk")]


def test_files_keep_carriage_returns_and_line_numbers(spark, scratch):
    os.makedirs(f"{scratch}/web")
    held = [line(1, 1) + "\r", "a\rb", "", line(1, 2)]
    for name, opened in (("access.log", open), ("access.log-20240101.gz", gzip.open)):
        with opened(f"{scratch}/web/{name}", "wb") as f:
            f.write("".join(x + "\n" for x in held).encode())
    found = DirectoryLogStore(spark, scratch).lines().orderBy("file", "line_no").collect()
    assert [(r.line_no, r.line) for r in found] == list(enumerate(held, 1)) * 2


def test_log_table_keeps_files_of_any_name(spark):
    store = TableLogStore(table(spark, {"access.log": ["a"], "other.log": ["b"]}))
    assert store.lines().count() == 2
    assert [r.file for r in store.files().collect()] == ["access.log"]


def test_only_valid_json_objects_have_fields(spark):
    cases = [
        ('{"app_id": "x", "a": 1, "a": "it\'s"}', "x"), ('{"app_id": "x", "a": 1, "a": \'q\'}', None),
        ('{"app_id":"x"}', "x"), (' {"a":{"app_id":"y"},"app_id":"x"} ', "x"), ('{"app_id":"x"} junk', None), ("{'app_id':'x'}", None),
        ('{"app_id":"x"', None), ('{"app_id":"x"},{"b":1}', None), ('{"app_id":null}', None), ("[]", None), ("", None), (None, None),
    ]
    rows = spark.createDataFrame(cases, "text string, expected string").select("text", "expected", top_level_text("text", "app_id").alias("got"))
    assert [(r.text, r.got) for r in rows.collect()] == cases


def test_show_that_closes_in_9999_pairs_with_its_rounds(spark):
    day = dt.datetime(2024, 1, 1)
    at = lambda h: day + dt.timedelta(hours=h)
    far = dt.datetime(9999, 12, 31)
    shows = spark.createDataFrame([(1, at(0), far, "live"), (1, at(9), at(10), "live"), (2, at(0), far, "live")],
                                  "rid long, start_time timestamp_ntz, close_time timestamp_ntz, type string")
    games = spark.createDataFrame([(1, at(5), at(6), 1), (1, at(50), at(51), 2), (1, far, at(9), 3)],
                                  "room_id long, game_start timestamp_ntz, game_end timestamp_ntz, game_id int")
    found = containment_pairs(shows, games).select(F.hour("start_time").alias("h"), "game_id").collect()
    assert sorted(tuple(r) for r in found) == [(0, 1), (0, 2), (0, 3), (9, 3)]


@pytest.fixture()
def unknown_sizes(spark):
    """Joins broadcast only what they are told to, as with large logs."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_finding_a_files_origin_does_not_shuffle_its_lines(spark, unknown_sizes, capsys):
    lines = spark.createDataFrame([("h", "access.log", 1, "made up")], "host string, file string, line_no long, line string")
    parsed = L.parse_lines(lines).selectExpr("*", "xxhash64(line) as mark")
    L.with_origin(parsed).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_numbering_lines_does_not_shuffle_them(spark, unknown_sizes, scratch, capsys):
    spark.createDataFrame([("made up",)], "line string").write.text(f"{scratch}/h")
    read_log_lines(spark, [f"{scratch}/h"]).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
