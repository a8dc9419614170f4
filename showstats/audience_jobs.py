"""Jobs that follow users and clients over time: funnels, cohorts, reach of any range of days, heavy clients."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showstats.functions.logfields import identity
from showstats.jobs import LOG_LINES_SQL, access_lines, inputs
from showstats.operators.heavy import heavy_values
from showstats.plans import logs as L
from showstats.plans import metrics as M
from showstats.plans import sinks
from showstats.plans.reach import DailyReach
from showstats.schemas import MONEY_SUM
from showstats.session import work_path


def heavy_clients(spark: SparkSession, root: str, share: Decimal = Decimal("0.01")) -> DataFrame:
    """Addresses that made more than ``share`` of a day's log lines, and how many users stand behind each."""
    log = L.valid_log(inputs(spark, root).logs.lines())
    # The lines are read twice, so they are parsed into a table first.
    lines = sinks.pinned(log.select(F.col("log_date").alias("day"), "ip_addr", F.nullif(identity("remote_user"), F.lit("")).alias("user")))
    found, totals = heavy_values(lines, "day", "ip_addr", share)
    clients = lines.join(found, ["day", "ip_addr"]).groupBy("day", "ip_addr").agg(
        F.count("*").alias("lines"), F.count_distinct("user").alias("identities")
    )
    return clients.join(totals, "day").where(F.col("lines") > F.col("total") * F.lit(share)).select(
        "day", "ip_addr", "lines", (F.col("lines") / F.col("total")).alias("share"), "identities"
    )


HEAVY_CLIENTS_SQL = LOG_LINES_SQL + """, days AS (SELECT log_date AS day, count(*) AS total FROM valid GROUP BY 1)
SELECT day, ip_addr, count(*) AS lines, count(*) / any_value(total) AS share, count(DISTINCT nullif(identity, '')) AS identities
FROM valid JOIN days ON log_date = day WHERE ip_addr IS NOT NULL GROUP BY day, ip_addr HAVING 100 * count(*) > any_value(total)
"""


def new_user_funnel(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Each day's new users, and how many of them logged in, topped up and sent a gift, in that order, within ``days``.

    Every step takes a user's earliest event at or after the step before it, as
    one minimum per user: no task gathers the events of a busy user.
    """
    source = inputs(spark, root)
    seen = M.log_identities(L.valid_log(source.logs.lines()), keep=("log_time",)).where("login is not null or device is not null")
    seen = sinks.pinned(seen.select("login", "device", "log_time").distinct())
    users = seen.where("device is not null").groupBy(F.col("device").alias("user")).agg(F.min("log_time").alias("started"))
    reached, within = users.withColumn("at", F.col("started")), F.make_dt_interval(F.lit(days))
    tables = source.tables
    steps = {
        "logged_in": (seen, "login", "log_time"), "topped_up": (tables.payment_history, "uuid", "complete_time"),
        "gifted": (tables.income_log, "uuid", "send_time"),
    }
    for name, (events, who, when) in steps.items():
        events = events.select(F.col(who).alias("user"), F.col(when).alias("_when")).dropna()
        due = events.join(reached.where("at is not null"), "user").where((F.col("_when") >= F.col("at")) & (F.col("_when") < F.col("started") + within))
        done = due.groupBy("user").agg(F.min("_when").alias(name))
        reached = reached.join(done, "user", "left").withColumn("at", F.col(name))
    return reached.groupBy(F.to_date("started").alias("day")).agg(F.count("*").alias("started"), *[F.count(s).alias(s) for s in steps])


NEW_USER_FUNNEL_SQL = LOG_LINES_SQL + """, r AS (
  SELECT identity AS u, min(log_time) AS r FROM valid
  WHERE status = '200' AND identity <> '' AND starts_with(request, 'POST /v1/passport/reg_device') GROUP BY 1),
l AS (SELECT u, r, min(log_time) AS l FROM r JOIN valid ON identity = u
      WHERE status = '200' AND starts_with(request, 'POST /v1/passport/login') AND log_time >= r AND log_time < r + INTERVAL 7 DAY GROUP BY ALL),
p AS (SELECT u, r, min(complete_time) AS p FROM l JOIN payment_history ON uuid = u
      WHERE complete_time >= l AND complete_time < r + INTERVAL 7 DAY GROUP BY ALL),
g AS (SELECT u, min(send_time) AS g FROM p JOIN income_log ON uuid = u WHERE send_time >= p AND send_time < r + INTERVAL 7 DAY GROUP BY ALL)
SELECT CAST(r.r AS DATE) AS day, count(*) AS started, count(l.l) AS logged_in, count(p.p) AS topped_up, count(g.g) AS gifted
FROM r LEFT JOIN l USING (u) LEFT JOIN p USING (u) LEFT JOIN g USING (u) GROUP BY 1
"""


def payer_cohort_value(spark: SparkSession, root: str) -> DataFrame:
    """First-time payers of each week: how many top up in every later week, and what they have paid so far."""
    payments = inputs(spark, root).tables.payment_history.where("uuid is not null and complete_time is not null")
    weekly = payments.groupBy("uuid", F.to_date(F.date_trunc("week", "complete_time")).alias("at")).agg(
        F.coalesce(F.sum("money"), F.lit(0)).cast(MONEY_SUM).alias("amount")
    )
    # A window holds one row for each week of a payer.
    cohort = F.min("at").over(Window.partitionBy("uuid"))
    found = weekly.withColumn("cohort", cohort).groupBy("cohort", "at").agg(F.count("*").alias("paying"), F.sum("amount").alias("amount"))
    # One row per cohort and week from here on.
    own, order = Window.partitionBy("cohort"), Window.partitionBy("cohort").orderBy("at")
    last = F.max("at").over(Window.partitionBy())
    until = F.coalesce(F.date_sub(F.lead("at").over(order), 7), last)
    rows = found.select(
        "*", F.max(F.when(F.col("at") == F.col("cohort"), F.col("paying"))).over(own).alias("payers"),
        F.sum("amount").over(order).alias("total_amount"), until.alias("_until"),
    )
    every = rows.select("*", F.explode(F.sequence("at", "_until", F.expr("interval 7 days"))).alias("_week"))
    here = lambda c: F.when(F.col("_week") == F.col("at"), F.col(c)).otherwise(0)
    return every.select(
        "cohort", (F.datediff("_week", "cohort") / 7).cast("int").alias("week"), "payers", here("paying").cast("long").alias("paying"),
        here("amount").cast(MONEY_SUM).alias("amount"), F.col("total_amount").cast(MONEY_SUM).alias("total_amount"),
    )


PAYER_COHORT_VALUE_SQL = """
WITH p AS (SELECT uuid, CAST(date_trunc('week', complete_time) AS DATE) AS monday, money FROM payment_history
           WHERE uuid IS NOT NULL AND complete_time IS NOT NULL),
c AS (SELECT uuid, min(monday) AS cohort FROM p GROUP BY uuid),
size AS (SELECT cohort, count(*) AS payers FROM c GROUP BY cohort),
weeks AS (SELECT cohort, payers, CAST(unnest(generate_series(cohort, (SELECT max(monday) FROM p), INTERVAL 7 DAY)) AS DATE) AS monday FROM size)
SELECT w.cohort, CAST((w.monday - w.cohort) // 7 AS INTEGER) AS week, w.payers,
       count(DISTINCT p.uuid) FILTER (WHERE p.monday = w.monday) AS paying,
       CAST(coalesce(sum(money) FILTER (WHERE p.monday = w.monday), 0) AS DECIMAL(28,2)) AS amount,
       CAST(coalesce(sum(money), 0) AS DECIMAL(28,2)) AS total_amount
FROM weeks w JOIN c USING (cohort) JOIN p ON p.uuid = c.uuid AND p.monday <= w.monday GROUP BY w.cohort, w.monday, w.payers
"""


def active_users_in_range(spark: SparkSession, root: str) -> DataFrame:
    """About how many users were active in each range of days, from one stored summary per day."""
    reach = DailyReach(spark, work_path(spark, "daily-reach"))
    reach.add(L.valid_log(access_lines(spark, root)))
    return reach.ranges()


ACTIVE_USERS_IN_RANGE_SQL = LOG_LINES_SQL + """, days AS (SELECT DISTINCT log_date AS day FROM valid),
active AS (SELECT DISTINCT log_date AS day, identity AS uuid FROM valid
           WHERE status = '200' AND starts_with(request, 'POST /v1/passport/reg_device') AND identity <> '')
SELECT a.day AS first_day, b.day AS last_day, count(DISTINCT uuid) AS users
FROM days a JOIN days b ON a.day <= b.day LEFT JOIN active ON active.day BETWEEN a.day AND b.day GROUP BY a.day, b.day
"""
