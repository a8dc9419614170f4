"""Declared schemas of the source tables, the log tables and the result table."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

LIVE_HISTORIES = T.StructType([
    T.StructField("rid", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("close_time", T.TimestampNTZType()),
    T.StructField("type", T.StringType()),
])

GAME_BONUS_STATS = T.StructType([
    T.StructField("room_id", T.LongType()),
    T.StructField("game_start", T.TimestampNTZType()),
    T.StructField("game_end", T.TimestampNTZType()),
    T.StructField("game_id", T.IntegerType()),
])

INCOME_LOG = T.StructType([
    T.StructField("send_time", T.TimestampNTZType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("compere_id", T.LongType()),
    T.StructField("money_type", T.StringType()),
    T.StructField("t_price", MONEY),
])

PAYMENT_HISTORY = T.StructType([
    T.StructField("complete_time", T.TimestampNTZType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("money", MONEY),
])

USERS = T.StructType([
    T.StructField("created", T.LongType()),
    T.StructField("active_device", T.StringType()),
])

DEVICE = T.StructType([
    T.StructField("did", T.StringType()),
    T.StructField("device_info", T.StringType()),
])

# Raw access log lines as landed in a table: one row per line of a file.
ACCESS_LINES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "live_histories": LIVE_HISTORIES,
    "game_bonus_stats": GAME_BONUS_STATS,
    "income_log": INCOME_LOG,
    "payment_history": PAYMENT_HISTORY,
    "users": USERS,
    "device": DEVICE,
}

# The eleven fields of an access log line, in order.
LOG_FIELDS = (
    "ip_addr", "bar", "remote_user", "time", "timezone", "request", "status",
    "body_size", "http_referrer", "user_agent", "forwarded",
)

# Metric columns of daily_statistics, in table order, with their types.
METRIC_COLUMNS = (
    ("new_compere", T.LongType()),
    ("active_compere", T.LongType()),
    ("total_compere", T.LongType()),
    ("normal_show", T.LongType()),
    ("paid_show", T.LongType()),
    ("interactive_show", T.LongType()),
    ("cheating_dice", T.LongType()),
    ("qna", T.LongType()),
    ("recipient", T.LongType()),
    ("presenter", T.LongType()),
    ("vcy_received", MONEY_SUM),
    ("vfc_received", MONEY_SUM),
    ("user_registered", T.LongType()),
    ("user_logined", T.LongType()),
    ("user_recharged", T.LongType()),
    ("recharged_amount", MONEY_SUM),
    ("total_user", T.LongType()),
    ("dau", T.LongType()),
)

DAILY_STATISTICS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("update_time", T.TimestampType()),
        T.StructField("processing_date", T.DateType()),
    ]
    + [T.StructField(name, dtype) for name, dtype in METRIC_COLUMNS]
)

DAILY_STATISTICS_COLUMNS = tuple(f.name for f in DAILY_STATISTICS.fields)
