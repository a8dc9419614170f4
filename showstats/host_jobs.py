"""Jobs about hosts: whether they come back, what each show earned, and the monthly settlement."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showstats.functions.days import day_of, wall_micros
from showstats.jobs import inputs
from showstats.operators.asof import credited
from showstats.operators.calendar import day_range
from showstats.operators.concurrency import daily_peaks
from showstats.operators.intervals import totals_inside
from showstats.operators.series import zero_fill
from showstats.plans.metrics import currency_sum
from showstats.schemas import MONEY_SUM


def host_retention(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Hosts of each day, and how many of them have a show exactly ``days`` days later.

    returned and retention are null where that later day lies past the history.
    """
    starts = inputs(spark, root).tables.live_histories.where("start_time is not null").select("rid", day_of("start_time").alias("day"))
    # A show marks its own day, and tells the day before by `days` that its host came back.
    marks = F.array(
        F.struct("day", F.lit(True).alias("own")), F.struct(F.date_sub("day", days).alias("day"), F.lit(False).alias("own"))
    )
    marked = starts.select("rid", F.explode(marks).alias("mark")).select("rid", "mark.*")
    hosts = marked.groupBy("rid", "day").agg(F.bool_or("own").alias("here"), F.bool_or(~F.col("own")).alias("again"))
    here = F.col("here") & F.col("rid").isNotNull()
    per_day = hosts.groupBy("day").agg(
        F.count(F.when(here, 1)).alias("active"),
        F.count(F.when(here & F.col("again"), 1)).alias("back"),
        F.max(F.when(F.col("here"), F.col("day"))).alias("last"),
    )
    known = F.date_add("day", days) <= F.max("last").over(Window.partitionBy())  # one row per day
    return per_day.withColumn("known", known).where("active > 0").select(
        "day", "active", F.when(F.col("known"), F.col("back")).alias("returned"),
        F.when(F.col("known"), F.col("back") / F.col("active")).alias("retention"),
    )


HOST_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT rid, CAST(start_time AS DATE) AS day FROM live_histories
           WHERE rid IS NOT NULL AND start_time IS NOT NULL),
b AS (SELECT max(CAST(start_time AS DATE)) AS last FROM live_histories),
c AS (SELECT a.day, count(*) AS active, count(n.rid) AS back
      FROM a LEFT JOIN a n ON n.rid = a.rid AND n.day = a.day + 7 GROUP BY a.day)
SELECT day, active, CASE WHEN day + 7 <= last THEN back END AS returned,
       CASE WHEN day + 7 <= last THEN back / active END AS retention FROM c, b
"""


def gift_per_show(spark: SparkSession, root: str) -> DataFrame:
    """Gifts sent during each closed show: number, senders and value per reported currency."""
    tables, key = inputs(spark, root).tables, ["rid", "start_time", "close_time"]
    shows = tables.live_histories.select(*key).dropna().distinct()
    cents = {c: F.when(F.col("money_type") == c, F.col("t_price") * 100) for c in ("vcy", "vfc")}
    found = totals_inside(shows, tables.income_log, "compere_id", "send_time", "uuid", cents).select(
        *key, F.col("events").cast("long").alias("gifts"), F.col("uuid").cast("long").alias("senders"),
        *((F.col(c) * F.lit(Decimal("0.01"))).cast(MONEY_SUM).alias(c) for c in cents),
    )
    return zero_fill(shows.join(found, key, "left"), ["gifts", "senders", "vcy", "vfc"])


GIFT_PER_SHOW_SQL = """
WITH s AS (SELECT DISTINCT rid, start_time, close_time FROM live_histories
           WHERE rid IS NOT NULL AND start_time IS NOT NULL AND close_time IS NOT NULL)
SELECT s.rid, s.start_time, s.close_time, count(g.compere_id) AS gifts, count(DISTINCT g.uuid) AS senders,
       CAST(coalesce(sum(g.t_price) FILTER (WHERE g.money_type = 'vcy'), 0) AS DECIMAL(28,2)) AS vcy,
       CAST(coalesce(sum(g.t_price) FILTER (WHERE g.money_type = 'vfc'), 0) AS DECIMAL(28,2)) AS vfc
FROM s LEFT JOIN income_log g ON g.compere_id = s.rid AND g.send_time BETWEEN s.start_time AND s.close_time
GROUP BY s.rid, s.start_time, s.close_time
"""


def host_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Shows, days and seconds on air, gift income and senders of each room and month.

    Time covered by several shows counts once.
    """
    tables, key = inputs(spark, root).tables, ["rid", "month"]
    closed = F.when(F.col("close_time") >= F.col("start_time"), wall_micros("close_time"))
    starts = (
        tables.live_histories.where("rid is not null and start_time is not null")
        .groupBy("rid", "start_time")
        .agg(F.max(closed).alias("until"))
        .withColumns({"month": F.trunc("start_time", "month"), "since": wall_micros("start_time")})
    )
    # A window holds one room's month.
    earlier = Window.partitionBy(*key).orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    added = F.col("until") - F.greatest("since", F.max("until").over(earlier))
    shows = starts.withColumn("added", F.greatest(added, F.lit(0))).groupBy(*key).agg(
        F.count("*").alias("shows"), F.count_distinct(day_of("start_time")).alias("show_days"),
        F.floor(F.sum(F.when(F.col("until").isNotNull(), F.col("added"))) / 1_000_000).cast("long").alias("on_air_seconds"),
    )
    gifts = tables.income_log.where("compere_id is not null and send_time is not null").groupBy(
        F.col("compere_id").alias("rid"), F.trunc("send_time", "month").alias("month")
    ).agg(currency_sum("vcy").alias("vcy"), currency_sum("vfc").alias("vfc"), F.count_distinct("uuid").alias("senders"))
    return zero_fill(shows.join(gifts, key, "full"), ["shows", "show_days", "on_air_seconds", "vcy", "vfc", "senders"])


HOST_MONTHLY_STATEMENT_SQL = """
WITH s AS (SELECT rid, CAST(date_trunc('month', start_time) AS DATE) AS month, start_time, close_time
           FROM live_histories WHERE rid IS NOT NULL AND start_time IS NOT NULL),
spans AS (SELECT rid, month, epoch_us(start_time) AS a, epoch_us(close_time) AS b,
                 max(epoch_us(close_time)) OVER (PARTITION BY rid, month ORDER BY start_time, close_time
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
          FROM s WHERE close_time >= start_time),
air AS (SELECT rid, month, CAST(sum(greatest(b - greatest(a, coalesce(before, a)), 0)) // 1000000 AS BIGINT) AS seconds
        FROM spans GROUP BY rid, month),
h AS (SELECT rid, month, count(DISTINCT start_time) AS shows, count(DISTINCT CAST(start_time AS DATE)) AS show_days
      FROM s GROUP BY rid, month),
g AS (SELECT compere_id AS rid, CAST(date_trunc('month', send_time) AS DATE) AS month, count(DISTINCT uuid) AS senders,
             sum(t_price) FILTER (WHERE money_type = 'vcy') AS vcy, sum(t_price) FILTER (WHERE money_type = 'vfc') AS vfc
      FROM income_log WHERE compere_id IS NOT NULL AND send_time IS NOT NULL GROUP BY ALL)
SELECT rid, month, coalesce(shows, 0) AS shows, coalesce(show_days, 0) AS show_days, coalesce(seconds, 0) AS on_air_seconds,
       CAST(coalesce(vcy, 0) AS DECIMAL(28,2)) AS vcy, CAST(coalesce(vfc, 0) AS DECIMAL(28,2)) AS vfc,
       coalesce(senders, 0) AS senders
FROM h FULL JOIN g USING (rid, month) LEFT JOIN air USING (rid, month)
"""


def gift_show_credit(spark: SparkSession, root: str, grace_minutes: int = 30) -> DataFrame:
    """Every gift with the show it is credited to, also when sent shortly after the show."""
    tables = inputs(spark, root).tables
    return credited(tables.income_log, tables.live_histories, "compere_id", "send_time", grace_minutes)


GIFT_SHOW_CREDIT_SQL = """
WITH s AS (SELECT DISTINCT rid, start_time, close_time FROM live_histories WHERE rid IS NOT NULL AND close_time >= start_time),
k AS (SELECT DISTINCT compere_id, send_time FROM income_log),
c AS (SELECT k.*, s.start_time, s.close_time,
             row_number() OVER (PARTITION BY k.compere_id, k.send_time
                                ORDER BY close_time >= send_time DESC, CASE WHEN close_time >= send_time THEN start_time END DESC,
                                         close_time DESC, start_time DESC) AS place
      FROM k JOIN s ON s.rid = k.compere_id AND s.start_time <= k.send_time AND s.close_time + INTERVAL 30 MINUTE >= k.send_time)
SELECT g.*, c.start_time AS show_start, c.close_time AS show_close
FROM income_log g LEFT JOIN c ON c.compere_id = g.compere_id AND c.send_time = g.send_time AND c.place = 1
"""


def rooms_on_air_peak(spark: SparkSession, root: str) -> DataFrame:
    """The most rooms on air at one moment of each day, and when that was first reached."""
    shows = inputs(spark, root).tables.live_histories
    return daily_peaks(shows, "rid", "start_time", "close_time", day_range(shows.select(day_of("start_time").alias("day"))))


ROOMS_ON_AIR_PEAK_SQL = """
WITH s AS (SELECT rid, start_time AS a, close_time AS b FROM live_histories WHERE rid IS NOT NULL AND close_time > start_time),
bounds AS (SELECT CAST(min(start_time) AS DATE) AS lo, CAST(max(start_time) AS DATE) AS hi FROM live_histories),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
moments AS (SELECT DISTINCT a AS t FROM s UNION SELECT CAST(day AS TIMESTAMP) FROM spine),
n AS (SELECT t, count(DISTINCT rid) AS n FROM moments JOIN s ON a <= t AND t < b GROUP BY t),
best AS (SELECT CAST(t AS DATE) AS day, n, t, row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) AS place FROM n)
SELECT spine.day, coalesce(n, 0) AS peak, t AS peak_time FROM spine LEFT JOIN best ON best.day = spine.day AND place = 1
"""
