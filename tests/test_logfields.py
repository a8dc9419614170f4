"""Log line splitting, time parsing and identities."""

import datetime as dt
import os

from pyspark.sql import functions as F

from showstats.functions import logfields as lf
from showstats.plans import logs as L
from showstats.schemas import LOG_FIELDS
from tests import logparse_reference as ref

A = "a" * 36
B = "b" * 36


def _lines(spark, texts):
    return spark.createDataFrame([("h", "f", i + 1, t) for i, t in enumerate(texts)],
                                 "host string, file string, line_no long, line string")


def test_split_rules(spark):
    texts = [
        '192.0.2.1 - tok [15/Jan/2024:08:00:00 +0800] "POST /v1/passport/login HTTP/1.1" 200 512 "-" "App/1.0 (Android 6)" "-"',
        '192.0.2.1 - tok [15/Jan/2024:08:00:00 +0800] "" 200 512 "-" "Agent\\\\" "-" twelfth',
        '192.0.2.1 - tok [15/Jan/2024:08:00:00 +0800] "GET /a"b HTTP/1.1" 200 1 "-" "x"',
        'junk',
        '192.0.2.1 - NA [15/Jan/2024:08:00:00 +0800] "GET /é/ü" 200',
    ]
    got = L.split_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert got[0]["request"] == "POST /v1/passport/login HTTP/1.1"
    assert got[0]["user_agent"] == "App/1.0 (Android 6)"
    assert got[1]["request"] is None  # "" is null
    assert got[1]["user_agent"] == "Agent\\\\"  # a backslash is an ordinary character
    assert got[1]["forwarded"] == "-"  # the twelfth field is dropped
    assert got[2]["request"] == 'GET /a"b HTTP/1.1'  # a quote not followed by a space does not close
    assert got[3]["ip_addr"] == "junk" and got[3]["bar"] is None
    assert got[4]["remote_user"] == "NA" and got[4]["request"] == "GET /é/ü" and got[4]["forwarded"] is None


def test_blank_lines_are_skipped_and_bad_lines_quarantined(spark):
    texts = ["", "   ", "junk", '1.1.1.1 - - [31/Feb/2024:08:00:00 +0800] "GET /" 200',
             '1.1.1.1 - - [15/Jan/2024:25:00:00 +0800] "GET /" 200',
             '1.1.1.1 - - [15/Jan/2024:08:00:00 +0800] "GET /" 200']
    lines = _lines(spark, texts)
    assert [r.line_no for r in L.valid_log(lines).collect()] == [6]
    assert sorted(r.line_no for r in L.quarantined(lines).collect()) == [3, 4, 5]


def test_nul_characters_keep_fields_exact(spark):
    # Made-up raw lines holding control characters.
    texts = ['a\u0000b "c d" e', '1.1.1.1 - t\u0000k\u0001\u0002 [15/Jan/2024:08:00:00 +0800] "GET /" 200']
    got = L.split_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert (got[0]["ip_addr"], got[0]["bar"], got[0]["remote_user"]) == ("a\u0000b", "c d", "e")
    assert got[1]["remote_user"] == "t\u0000k\u0001\u0002"
    assert got[1]["request"] == "GET /"


def test_identity_edge_cases(spark):
    cases = [
        ("-", ""),
        ("a" * 35 + ".x", ""),
        (A + ".x", "x"),
        (A + ".x.y", "x"),
        (A + "-p-q", "q"),
        (A + ".p-q", "p-q"),
        ("a" * 37 + ".", ""),
        ("é" * 18 + ".z", "z"),
        ("a" * 40, None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "token string, expected string")
    for row in df.select("expected", lf.identity("token").alias("got")).collect():
        assert row["got"] == row["expected"]


def test_log_time_parse(spark):
    df = spark.createDataFrame([("[15/Jan/2024:08:00:00",), ("[29/Feb/2024:23:59:59",), ("[29/Feb/2023:00:00:00",),
                                ("[15/Jan/2024:24:00:00",), ("[15/Jan/2024:08:61:00",), (None,), ("15/Jan/2024:08:00:00",)],
                               "t string")
    got = [r[0] for r in df.select(lf.parse_log_time("t")).collect()]
    assert got == [dt.datetime(2024, 1, 15, 8), dt.datetime(2024, 2, 29, 23, 59, 59), None, None, None, None, None]


def test_split_matches_brute_force_on_dirty_lines(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "access_lines.parquet"))
    spark_rows = {
        (r["host"], r["file"], r["line_no"]): r
        for r in L.parse_lines(raw).collect()
    }
    checked = 0
    for r in raw.collect():
        key = (r["host"], r["file"], r["line_no"])
        if ref.is_blank(r["line"]):
            assert key not in spark_rows
            continue
        fields = ref.split(r["line"])
        got = spark_rows[key]
        assert [got[n] for n in LOG_FIELDS] == fields, r["line"]
        assert got["log_time"] == ref.parse_time(fields[3]), r["line"]
        checked += 1
    assert checked > 1000
