"""A small hand-made fixture with known daily and backfill results.

All rows are made up for the tests. The report day is 2024-01-15 and the
robot app ids are bot.android and bot.ios.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from showstats import schemas
from showstats.sources.logs import TableLogStore
from showstats.sources.tables import SourceTables
from showstats.spec import ReportSpec

T = dt.datetime
REPORT_DAY = dt.date(2024, 1, 15)
SPEC = ReportSpec(robot_app_ids=("bot.android", "bot.ios"))
A = "a" * 36
B = "b" * 36

SHOWS = [
    (1, T(2024, 1, 13, 10), T(2024, 1, 13, 11), "live"),
    (2, T(2024, 1, 14, 23, 30), T(2024, 1, 15, 0, 30), "paid"),
    (1, T(2024, 1, 15, 0, 0), T(2024, 1, 15, 1, 0), "live"),
    (3, T(2024, 1, 15, 10), T(2024, 1, 15, 11), "paid"),
    (3, T(2024, 1, 15, 10), T(2024, 1, 15, 10, 5), "live"),
    (4, T(2024, 1, 15, 12), None, "live"),
    (5, T(2024, 1, 15, 23, 59, 59), T(2024, 1, 16, 0, 30), "private"),
    (1, T(2024, 1, 17, 9), T(2024, 1, 17, 10), "live"),
]
GAMES = [
    (1, T(2024, 1, 15, 0, 0), T(2024, 1, 15, 1, 0), 1),
    (1, T(2024, 1, 15, 0, 10), T(2024, 1, 15, 0, 20), 1),
    (2, T(2024, 1, 15, 0, 5), T(2024, 1, 15, 0, 10), 1),
    (3, T(2024, 1, 15, 10, 30), T(2024, 1, 15, 10, 40), None),
    (4, T(2024, 1, 15, 12, 10), T(2024, 1, 15, 12, 20), 2),
    (5, T(2024, 1, 16, 0, 20), T(2024, 1, 16, 0, 40), 3),
]
GIFTS = [
    (T(2024, 1, 14, 12), "a", 2, "vcy", Decimal("5.00")),
    (T(2024, 1, 15, 0, 30), "a", 1, "vcy", Decimal("10.00")),
    (T(2024, 1, 15, 10, 10), "a", 3, "vfc", Decimal("2.50")),
    (T(2024, 1, 15, 10, 20), "b", 3, "vcy", Decimal("20.00")),
    (T(2024, 1, 15, 10, 30), "c", 3, "vcy", None),
]
PAYMENTS = [
    (T(2024, 1, 14, 16), "a", Decimal("100.00")),
    (T(2024, 1, 15, 15, 59, 59), "a", Decimal("6.00")),
    (T(2024, 1, 15, 16), "b", Decimal("30.00")),
    (T(2024, 1, 15, 18), "b", Decimal("12.00")),
]
USERS = [
    (1705247999, "d1"), (1705248000, "d1"), (1705300000, "d2"), (1705300001, "d3"),
    (1705300002, "d9"), (1705334399, None), (1705334400, "d4"),
]
DEVICES = [("d1", '{"app_id":"app"}'), ("d2", '{"app_id":"bot.android"}'), ("d3", "{}"), ("d4", '{"app_id":"app"}')]
LOG = [
    (T(2024, 1, 13, 22), A + ".x", "POST /v1/passport/login HTTP/1.1", "200"),
    (T(2024, 1, 14, 9), A + ".x", "POST /v1/passport/login HTTP/1.1", "200"),
    (T(2024, 1, 15, 8), A + ".x", "POST /v1/passport/login HTTP/1.1", "200"),
    (T(2024, 1, 15, 9), B + "-x", "POST /v1/passport/login HTTP/1.1", "200"),
    (T(2024, 1, 15, 9, 10), B + ".x", "POST /v1/passport/login HTTP/1.1", "200"),
    (T(2024, 1, 15, 9, 30), "-", "POST /v1/passport/login HTTP/1.1", "200"),
    (T(2024, 1, 15, 9, 40), A + ".y", "POST /v1/passport/login_sms HTTP/1.1", "200"),
    (T(2024, 1, 15, 9, 50), A + ".z", "POST /v1/passport/login HTTP/1.1", "401"),
    (T(2024, 1, 15, 10), A + ".x", "POST /v1/passport/reg_device HTTP/1.1", "200"),
    (T(2024, 1, 15, 10, 1), B + ".w.1", "POST /v1/passport/reg_device HTTP/1.1", "200"),
    (T(2024, 1, 15, 10, 2), "-", "POST /v1/passport/reg_device HTTP/1.1", "200"),
    (T(2024, 1, 15, 11), "-", "POST /v1/passport/reg_user HTTP/1.1", "200"),
    (T(2024, 1, 15, 11, 1), "-", "POST /v1/passport/reg_user HTTP/1.1", "200"),
    (T(2024, 1, 15, 12), A + ".x", None, "400"),
]

EXPECTED_DAILY = {
    "id": 1705248000, "new_compere": 3, "active_compere": 4, "total_compere": 5, "normal_show": 3,
    "paid_show": 1, "interactive_show": 3, "cheating_dice": 3, "qna": 1, "recipient": 2, "presenter": 3,
    "vcy_received": Decimal("30.00"), "vfc_received": Decimal("2.50"), "user_registered": 5,
    "user_logined": 3, "user_recharged": 2, "recharged_amount": Decimal("48.00"), "total_user": 3, "dau": 2,
}

# day: new, active, total, recipient, presenter, vcy, vfc, reg, login, user, amount
EXPECTED_BACKFILL = {
    dt.date(2024, 1, 14): (1, 1, 2, 1, 1, Decimal("5.00"), Decimal("0"), 0, 1, 0, Decimal("0")),
    dt.date(2024, 1, 15): (3, 4, 5, 2, 3, Decimal("30.00"), Decimal("2.50"), 2, 5, 1, Decimal("106.00")),
    dt.date(2024, 1, 16): (0, 0, 0, 0, 0, Decimal("0"), Decimal("0"), 0, 0, 1, Decimal("42.00")),
    dt.date(2024, 1, 17): (0, 1, 5, 0, 0, Decimal("0"), Decimal("0"), 0, 0, 0, Decimal("0")),
}


def render_line(log_time, token, request, status) -> str:
    req = '""' if request is None else f'"{request}"'
    return (f'192.0.2.1 - {token} [{log_time.strftime("%d/%b/%Y:%H:%M:%S")} +0800] {req} {status} 512 '
            f'"-" "App/1.0 (Android 6)" "-"')


def tables(spark) -> SourceTables:
    def df(rows, name):
        return spark.createDataFrame(rows, schemas.TABLES[name])

    return SourceTables(
        live_histories=df(SHOWS, "live_histories"),
        game_bonus_stats=df(GAMES, "game_bonus_stats"),
        income_log=df(GIFTS, "income_log"),
        payment_history=df(PAYMENTS, "payment_history"),
        users=df(USERS, "users"),
        device=df(DEVICES, "device"),
    )


def log_lines(spark):
    rows = [("web-1", "access.log", i + 1, render_line(*r)) for i, r in enumerate(LOG)]
    return spark.createDataFrame(rows, schemas.ACCESS_LINES)


def log_store(spark) -> TableLogStore:
    return TableLogStore(log_lines(spark))
