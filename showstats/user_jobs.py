"""Jobs about active users and the log that shows them: reach over weeks and months, spending, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showstats.functions.days import day_of
from showstats.jobs import LOG_LINES_SQL, access_lines, inputs
from showstats.operators.calendar import fill_gaps
from showstats.plans import logs as L
from showstats.plans import metrics as M
from showstats.plans import reports as R
from showstats.plans import sinks
from showstats.schemas import MONEY_SUM
from showstats.session import work_path
from showstats.sources.logs import archive_day, chosen_for_own_day


def _active(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (day, user) of the log; a null user stands for a day's other lines."""
    log = L.valid_log(inputs(spark, root).logs.lines())
    return M.log_identities(log).select("day", F.col("device").alias("user")).distinct()


_ACTIVE_SQL = LOG_LINES_SQL + """, b AS (SELECT min(log_date) lo, max(log_date) hi FROM valid),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
active AS (SELECT DISTINCT log_date AS day, identity AS uuid FROM valid
           WHERE status = '200' AND starts_with(request, 'POST /v1/passport/reg_device') AND identity <> '')
"""


def access_log_table_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily logins and active devices, counted from the stored, day-partitioned log table."""
    log, _ = L.ingest(spark, access_lines(spark, root), work_path(spark, "access-log"), work_path(spark, "quarantine"))
    return fill_gaps(M.log_stats(log), "user_logined", "dau")


ACCESS_LOG_TABLE_METRICS_SQL = LOG_LINES_SQL + """, b AS (SELECT min(log_date) lo, max(log_date) hi FROM valid),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT spine.day,
       count(DISTINCT v.identity) FILTER (WHERE starts_with(v.request, 'POST /v1/passport/login')) AS user_logined,
       count(DISTINCT nullif(v.identity, '')) FILTER (WHERE starts_with(v.request, 'POST /v1/passport/reg_device')) AS dau
FROM spine LEFT JOIN valid v ON v.log_date = spine.day AND v.status = '200' GROUP BY spine.day
"""


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users of the seven and of the thirty days up to each day.

    A user's active day counts until the window has passed or the next active
    day takes over. Each user thus adds and leaves at single days, and running
    sums over the calendar give both counts; no window is expanded.
    """
    following = F.lead("day").over(Window.partitionBy("user").orderBy("day"))
    present = F.col("user").isNotNull().cast("int")
    step = lambda day, week, month, logged: F.struct(
        day.alias("day"), week.alias("week"), month.alias("month"), F.lit(logged).alias("logged")
    )
    steps = _active(spark, root).withColumn("next", following).select(F.explode(F.array(
        step(F.col("day"), present, present, True),
        step(F.least("next", F.date_add("day", 7)), -present, F.lit(0), False),
        step(F.least("next", F.date_add("day", 30)), F.lit(0), -present, False),
    )).alias("step")).select("step.*")
    per_day = steps.groupBy("day").agg(F.sum("week").alias("week"), F.sum("month").alias("month"), F.bool_or("logged").alias("logged"))
    order = Window.orderBy("day")  # one row per day from here on
    totals = per_day.select(
        "day", F.sum("week").over(order).alias("wau"), F.sum("month").over(order).alias("mau"),
        F.date_sub(F.lead("day").over(order), 1).alias("until"),
        F.max(F.when(F.col("logged"), F.col("day"))).over(Window.partitionBy()).alias("last"),
    )
    return totals.where("day <= last").select(F.explode(F.sequence("day", F.least("until", "last"))).alias("day"), "wau", "mau")


ROLLING_ACTIVE_USERS_SQL = _ACTIVE_SQL + """
SELECT spine.day, count(DISTINCT a.uuid) FILTER (WHERE a.day > spine.day - 7) AS wau, count(DISTINCT a.uuid) AS mau
FROM spine LEFT JOIN active a ON a.day BETWEEN spine.day - 29 AND spine.day GROUP BY spine.day
"""


def active_user_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Of each day's active users, how many topped up or sent gifts that day, and the amount paid."""
    tables = inputs(spark, root).tables
    kinds = ("active", "pays", "gives")
    flags = lambda own: [F.lit(k == own).alias(k) for k in kinds]
    no_money = F.lit(None).cast("decimal(18,2)").alias("money")
    payers = tables.payment_history.where("complete_time is not null and uuid is not null")
    givers = tables.income_log.where("send_time is not null and uuid is not null")
    rows = (
        _active(spark, root).select("day", "user", no_money, *flags("active"))
        .unionByName(payers.select(day_of("complete_time").alias("day"), F.col("uuid").alias("user"), "money", *flags("pays")))
        .unionByName(givers.select(day_of("send_time").alias("day"), F.col("uuid").alias("user"), no_money, *flags("gives")))
    )
    users = rows.groupBy("day", "user").agg(F.sum("money").alias("money"), *[F.bool_or(k).alias(k) for k in kinds]).where("active")
    named = F.col("user").isNotNull()
    per_day = users.groupBy("day").agg(
        F.count("user").alias("active"), F.count(F.when(named & F.col("pays"), 1)).alias("paying"),
        F.sum("money").cast(MONEY_SUM).alias("amount"), F.count(F.when(named & F.col("gives"), 1)).alias("gifting"),
    )
    share = F.when(F.col("active") > 0, F.col("paying") / F.col("active"))
    return fill_gaps(per_day, "active", "paying", "amount", "gifting").withColumn("paying_share", share)


ACTIVE_USER_CONVERSION_SQL = _ACTIVE_SQL + """
, p AS (SELECT CAST(complete_time AS DATE) AS day, uuid, coalesce(sum(money), 0) AS money FROM payment_history GROUP BY ALL),
g AS (SELECT DISTINCT CAST(send_time AS DATE) AS day, uuid FROM income_log)
SELECT spine.day, count(a.uuid) AS active, count(p.uuid) AS paying, CAST(coalesce(sum(p.money), 0) AS DECIMAL(28,2)) AS amount,
       count(g.uuid) AS gifting, CASE WHEN count(a.uuid) > 0 THEN count(p.uuid) / count(a.uuid) END AS paying_share
FROM spine LEFT JOIN active a ON a.day = spine.day LEFT JOIN p ON p.day = a.day AND p.uuid = a.uuid
LEFT JOIN g ON g.day = a.day AND g.uuid = a.uuid GROUP BY spine.day
"""


def log_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per host and day: whether the day has an archive, its lines, and those in files the daily report reads."""
    logs = inputs(spark, root).logs
    files = logs.files()
    counts = L.valid_log(logs.lines()).groupBy("host", "file", "log_date").agg(F.count("*").alias("n"))
    per_day = chosen_for_own_day(counts, files).groupBy("host", F.col("log_date").alias("day")).agg(
        F.sum("n").alias("lines"), F.sum(F.when(F.col("chosen"), F.col("n")).otherwise(0)).alias("chosen")
    )
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("host").orderBy("day")), 1), "day")
    each = per_day.withColumn("until", until).select("*", F.explode(F.sequence("day", "until")).alias("each"))
    own = lambda c: F.when(F.col("each") == F.col("day"), F.col(c)).otherwise(0).alias(c)
    days = each.select("host", own("lines"), own("chosen"), F.col("each").alias("day"))
    archives = files.select("host", archive_day("file").alias("day"), F.lit(True).alias("archived")).where("day is not null").distinct()
    return days.join(archives, ["host", "day"], "left").select(
        "host", "day", F.coalesce("archived", F.lit(False)).alias("archived"), "lines", "chosen",
        (F.col("lines") - F.col("chosen")).alias("missed"),
    )


LOG_COVERAGE_SQL = LOG_LINES_SQL + """, files AS (SELECT DISTINCT host, file FROM access_lines),
b AS (SELECT host, min(log_date) lo, max(log_date) hi FROM valid GROUP BY host),
days AS (SELECT host, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
named AS (SELECT *, 'access.log-' || strftime(day, '%Y%m%d') || '.gz' AS own,
                 'access.log-' || strftime(day + 1, '%Y%m%d') || '.gz' AS later FROM days),
flags AS (SELECT n.*, (n.host, n.own) IN (SELECT (host, file) FROM files) AS archived,
                 (n.host, n.later) IN (SELECT (host, file) FROM files) AS followed FROM named n),
counts AS (SELECT f.host, f.day, f.archived, count(v.host) AS lines,
                  count(v.host) FILTER (WHERE v.file IN (f.own, f.later)
                                        OR v.file = 'access.log' AND NOT (f.archived AND f.followed)) AS chosen
           FROM flags f LEFT JOIN valid v ON v.host = f.host AND v.log_date = f.day GROUP BY f.host, f.day, f.archived)
SELECT host, day, archived, lines, chosen, lines - chosen AS missed FROM counts
"""


def daily_report_every_day(spark: SparkSession, root: str) -> DataFrame:
    """The daily report's row of every day, upserted into a fresh daily_statistics table."""
    rows = R.report_rows_all_days(inputs(spark, root), quarantine=work_path(spark, "quarantine"))
    return sinks.upsert_days(spark, rows, work_path(spark, "daily_statistics"))
