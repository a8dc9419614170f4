"""Ready-to-run jobs over a folder of source tables.

Each function takes a session and the folder that holds the source tables as
``<name>.parquet`` (``access_lines`` holding the raw log lines) and returns the
job's result as a DataFrame, without collecting it. Where a job has reference
SQL (over the same tables registered as views), it sits beside the job as a
constant named for what it computes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showstats.functions.days import day_key, day_of, epoch_to_day, shifted_day
from showstats.functions.logfields import identity as identity_of
from showstats.operators.calendar import day_range, distinct_days, fill_on_spine
from showstats.operators.firstseen import cumulative_distinct_count as cumulative_count
from showstats.operators.firstseen import first_seen_count as first_seen
from showstats.operators.intervals import containment_pairs, shows_sharing_a_game
from showstats.operators.series import align, drop_first_day, zero_fill
from showstats.plans import history as H
from showstats.plans import logs as L
from showstats.plans import metrics as M
from showstats.plans import reports as R
from showstats.plans import sinks
from showstats.schemas import ACCESS_LINES, MONEY_SUM
from showstats.session import work_path
from showstats.sources.logs import TableLogStore, day_files, file_line_counts
from showstats.sources.tables import SourceTables, read_table, table_row_counts
from showstats.spec import DEFAULT_SPEC

# The report day used by the jobs that take one, unless told otherwise.
DEFAULT_REPORT_DAY = dt.date(2024, 1, 15)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, f"{root}/{name}.parquet", name)


def access_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw log lines table ``(host, file, line_no, line)``."""
    df = spark.read.parquet(f"{root}/access_lines.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in ACCESS_LINES.fields])


def _log(spark: SparkSession, root: str) -> DataFrame:
    return L.valid_log(TableLogStore(access_lines(spark, root)).lines())


def inputs(spark: SparkSession, root: str) -> R.Inputs:
    return R.Inputs(SourceTables.from_parquet(spark, root), TableLogStore(access_lines(spark, root)))


# ---- scans -------------------------------------------------------------------

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the six source tables read with their declared types."""
    return table_row_counts(SourceTables.from_parquet(spark, root))


TABLE_SCAN_SQL = """
SELECT 'live_histories' AS table_name, count(*) AS "rows" FROM live_histories
UNION ALL SELECT 'game_bonus_stats', count(*) FROM game_bonus_stats
UNION ALL SELECT 'income_log', count(*) FROM income_log
UNION ALL SELECT 'payment_history', count(*) FROM payment_history
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'device', count(*) FROM device
"""


# ---- shows and hosts ---------------------------------------------------------

def daily_count(spark: SparkSession, root: str) -> DataFrame:
    """Shows, and closed shows, per start day."""
    shows = _t(spark, root, "live_histories").where(F.col("start_time").isNotNull())
    return shows.groupBy(day_of("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("shows"), F.count("close_time").alias("closed")
    )


DAILY_COUNT_SQL = """
SELECT CAST(start_time AS DATE) AS day, count(*) AS shows, count(close_time) AS closed
FROM live_histories WHERE start_time IS NOT NULL GROUP BY 1
"""


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Shows of each reported type per start day; 0 when a type is absent."""
    shows = _t(spark, root, "live_histories").where(F.col("start_time").isNotNull())
    return shows.groupBy(day_of("start_time").alias("day")).agg(*[
        F.count(F.when(F.col("type") == F.lit(kind), 1)).alias(kind) for kind in ("live", "paid", "private")
    ])


CATEGORY_COUNTS_SQL = """
SELECT CAST(start_time AS DATE) AS day,
       count(*) FILTER (WHERE type = 'live') AS live,
       count(*) FILTER (WHERE type = 'paid') AS paid,
       count(*) FILTER (WHERE type = 'private') AS private
FROM live_histories WHERE start_time IS NOT NULL GROUP BY 1
"""


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (start_time, rid) pairs, nulls included as values."""
    return _t(spark, root, "live_histories").select("start_time", "rid").distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT start_time, rid FROM live_histories"


def through_day_filter(spark: SparkSession, root: str, day: dt.date = DEFAULT_REPORT_DAY) -> DataFrame:
    """Shows that started on or before the report day."""
    return _t(spark, root, "live_histories").where(day_of("start_time") <= F.lit(day))


THROUGH_DAY_FILTER_SQL = """
SELECT rid, start_time, close_time, type FROM live_histories
WHERE CAST(start_time AS DATE) <= DATE '2024-01-15'
"""


def _show_days(shows: DataFrame) -> DataFrame:
    return shows.select(day_of("start_time").alias("day"))


def host_series(spark: SparkSession, root: str) -> DataFrame:
    """New, active and cumulative hosts per show day."""
    return H.host_series(_t(spark, root, "live_histories"))


HOST_SERIES_SQL = """
WITH days AS (SELECT DISTINCT CAST(start_time AS DATE) AS day FROM live_histories WHERE start_time IS NOT NULL),
firsts AS (SELECT rid, min(CAST(start_time AS DATE)) AS d FROM live_histories WHERE start_time IS NOT NULL GROUP BY rid),
new AS (SELECT d AS day, count(rid) AS new FROM firsts GROUP BY d),
active AS (SELECT CAST(start_time AS DATE) AS day, count(DISTINCT rid) AS active FROM live_histories
           WHERE start_time IS NOT NULL GROUP BY 1),
total AS (SELECT days.day, count(DISTINCT l.rid) AS total FROM days
          JOIN live_histories l ON CAST(l.start_time AS DATE) <= days.day GROUP BY days.day)
SELECT days.day, new.new, active.active, total.total FROM days
LEFT JOIN new USING (day) LEFT JOIN active USING (day) LEFT JOIN total USING (day)
"""


def through_day_join(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rooms started on or before each show day."""
    shows = _t(spark, root, "live_histories").where(F.col("start_time").isNotNull()).withColumn("day", day_of("start_time"))
    return cumulative_count(shows, "rid", distinct_days(shows), out="total")


THROUGH_DAY_JOIN_SQL = """
WITH days AS (SELECT DISTINCT CAST(start_time AS DATE) AS day FROM live_histories WHERE start_time IS NOT NULL)
SELECT days.day, count(DISTINCT l.rid) AS total FROM days
JOIN live_histories l ON CAST(l.start_time AS DATE) <= days.day GROUP BY days.day
"""


def _dense_show_metric(spark, root, metric):
    shows = _t(spark, root, "live_histories")
    return M.dense(M.show_stats(shows), metric)


def active_compere(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hosts with a show starting each day."""
    return _dense_show_metric(spark, root, "active_compere")


def normal_show(spark: SparkSession, root: str) -> DataFrame:
    """Live-type shows starting each day."""
    return _dense_show_metric(spark, root, "normal_show")


def paid_show(spark: SparkSession, root: str) -> DataFrame:
    """Paid shows starting each day."""
    return _dense_show_metric(spark, root, "paid_show")


_SHOW_SPINE = """
WITH b AS (SELECT min(CAST(start_time AS DATE)) lo, max(CAST(start_time AS DATE)) hi FROM live_histories),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
"""

ACTIVE_COMPERE_SQL = _SHOW_SPINE + """
SELECT spine.day, count(DISTINCT l.rid) AS active_compere
FROM spine LEFT JOIN live_histories l ON CAST(l.start_time AS DATE) = spine.day GROUP BY spine.day
"""

NORMAL_SHOW_SQL = _SHOW_SPINE + """
SELECT spine.day, count(*) FILTER (WHERE l.type = 'live') AS normal_show
FROM spine LEFT JOIN live_histories l ON CAST(l.start_time AS DATE) = spine.day GROUP BY spine.day
"""

PAID_SHOW_SQL = _SHOW_SPINE + """
SELECT spine.day, count(*) FILTER (WHERE l.type = 'paid') AS paid_show
FROM spine LEFT JOIN live_histories l ON CAST(l.start_time AS DATE) = spine.day GROUP BY spine.day
"""


def new_compere(spark: SparkSession, root: str) -> DataFrame:
    """Hosts (rid groups, null rid as one) whose first show started each day."""
    shows = _t(spark, root, "live_histories")
    firsts = M.host_first_day_counts(shows).select("day", F.col("new_groups").alias("new_compere"))
    return M.dense(firsts, "new_compere", _show_days(shows))


NEW_COMPERE_SQL = _SHOW_SPINE + """
, firsts AS (SELECT rid, min(CAST(start_time AS DATE)) AS d FROM live_histories WHERE start_time IS NOT NULL GROUP BY rid)
SELECT spine.day, count(f.d) AS new_compere FROM spine LEFT JOIN firsts f ON f.d = spine.day GROUP BY spine.day
"""


def total_compere(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hosts with a show on or before each day, carried over days without shows."""
    shows = _t(spark, root, "live_histories")
    spine = day_range(_show_days(shows))
    return M.host_counts(shows, spine).select("day", "total_compere")


TOTAL_COMPERE_SQL = _SHOW_SPINE + """
SELECT spine.day, count(DISTINCT l.rid) AS total_compere
FROM spine LEFT JOIN live_histories l ON CAST(l.start_time AS DATE) <= spine.day GROUP BY spine.day
"""


def interval_containment_join(spark: SparkSession, root: str) -> DataFrame:
    """Every (show, round) pair of one room with the round wholly inside the show."""
    return containment_pairs(
        _t(spark, root, "live_histories"), _t(spark, root, "game_bonus_stats"), DEFAULT_SPEC.interval_bucket_hours
    )


INTERVAL_CONTAINMENT_JOIN_SQL = """
SELECT l.rid, l.start_time, l.close_time, l.type, g.game_start, g.game_end, g.game_id
FROM live_histories l JOIN game_bonus_stats g
  ON l.rid = g.room_id AND g.game_start >= l.start_time AND g.game_end <= l.close_time
"""


def composite_semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Shows whose (start_time, rid) pair belongs to a show that contains a round."""
    return shows_sharing_a_game(
        _t(spark, root, "live_histories"), _t(spark, root, "game_bonus_stats"), DEFAULT_SPEC.interval_bucket_hours
    )


COMPOSITE_SEMI_JOIN_SQL = """
SELECT rid, start_time, close_time, type FROM live_histories
WHERE (start_time, rid) IN (
  SELECT (l.start_time, l.rid) FROM live_histories l JOIN game_bonus_stats g
    ON l.rid = g.room_id AND g.game_start >= l.start_time AND g.game_end <= l.close_time)
"""


def interactive_show(spark: SparkSession, root: str) -> DataFrame:
    """Shows starting each day whose (start, room) pair holds a round."""
    shows = _t(spark, root, "live_histories")
    sparse = M.interactive_stats(shows, _t(spark, root, "game_bonus_stats"))
    return M.dense(sparse, "interactive_show", _show_days(shows))


INTERACTIVE_SHOW_SQL = _SHOW_SPINE + """
, pairs AS (SELECT DISTINCT l.start_time, l.rid FROM live_histories l JOIN game_bonus_stats g
    ON l.rid = g.room_id AND g.game_start >= l.start_time AND g.game_end <= l.close_time),
kept AS (SELECT l.start_time FROM live_histories l JOIN pairs p ON l.start_time = p.start_time AND l.rid = p.rid)
SELECT spine.day, count(k.start_time) AS interactive_show
FROM spine LEFT JOIN kept k ON CAST(k.start_time AS DATE) = spine.day GROUP BY spine.day
"""


def day_key_of_show_days(spark: SparkSession, root: str) -> DataFrame:
    """Each show day with the epoch-second key of its midnight at +08:00."""
    shows = _t(spark, root, "live_histories")
    return distinct_days(_show_days(shows)).select("day", day_key("day").alias("id"))


DAY_KEY_SQL = """
SELECT DISTINCT CAST(start_time AS DATE) AS day,
       CAST(date_diff('day', DATE '1970-01-01', CAST(start_time AS DATE)) AS BIGINT) * 86400 - 28800 AS id
FROM live_histories WHERE start_time IS NOT NULL
"""


# ---- games -------------------------------------------------------------------

def daily_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rooms that started a round each day."""
    games = _t(spark, root, "game_bonus_stats").where(F.col("game_start").isNotNull())
    return games.groupBy(day_of("game_start").alias("day")).agg(F.count_distinct("room_id").alias("rooms"))


DAILY_DISTINCT_COUNT_SQL = """
SELECT CAST(game_start AS DATE) AS day, count(DISTINCT room_id) AS rooms
FROM game_bonus_stats WHERE game_start IS NOT NULL GROUP BY 1
"""


def _dense_game_metric(spark, root, metric):
    games = _t(spark, root, "game_bonus_stats")
    return M.dense(M.game_stats(games), metric)


def cheating_dice(spark: SparkSession, root: str) -> DataFrame:
    """Cheating-dice rounds (game 1) starting each day."""
    return _dense_game_metric(spark, root, "cheating_dice")


def qna(spark: SparkSession, root: str) -> DataFrame:
    """Question-and-answer rounds (game 2) starting each day."""
    return _dense_game_metric(spark, root, "qna")


_GAME_SPINE = """
WITH b AS (SELECT min(CAST(game_start AS DATE)) lo, max(CAST(game_start AS DATE)) hi FROM game_bonus_stats),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
"""

CHEATING_DICE_SQL = _GAME_SPINE + """
SELECT spine.day, count(g.game_id) FILTER (WHERE g.game_id = 1) AS cheating_dice
FROM spine LEFT JOIN game_bonus_stats g ON CAST(g.game_start AS DATE) = spine.day GROUP BY spine.day
"""

QNA_SQL = _GAME_SPINE + """
SELECT spine.day, count(g.game_id) FILTER (WHERE g.game_id = 2) AS qna
FROM spine LEFT JOIN game_bonus_stats g ON CAST(g.game_start AS DATE) = spine.day GROUP BY spine.day
"""


# ---- gifts ---------------------------------------------------------------------

def multi_distinct_agg(spark: SparkSession, root: str) -> DataFrame:
    """Per gift day: distinct receiving hosts, distinct senders and the total value, one pass."""
    gifts = _t(spark, root, "income_log").where(F.col("send_time").isNotNull())
    return gifts.groupBy(day_of("send_time").alias("day")).agg(
        F.count_distinct("compere_id").alias("recipients"),
        F.count_distinct("uuid").alias("presenters"),
        F.coalesce(F.sum("t_price"), F.lit(0)).cast(MONEY_SUM).alias("total"),
    )


MULTI_DISTINCT_AGG_SQL = """
SELECT CAST(send_time AS DATE) AS day, count(DISTINCT compere_id) AS recipients,
       count(DISTINCT uuid) AS presenters, CAST(coalesce(sum(t_price), 0) AS DECIMAL(28,2)) AS total
FROM income_log WHERE send_time IS NOT NULL GROUP BY 1
"""


def null_safe_sum(spark: SparkSession, root: str, currency: str = "vcy") -> DataFrame:
    """Per receiving host: the value received in one currency, 0 when none."""
    gifts = _t(spark, root, "income_log").where(F.col("compere_id").isNotNull())
    return gifts.groupBy("compere_id").agg(M.currency_sum(currency).alias("total"))


NULL_SAFE_SUM_SQL = """
SELECT compere_id, CAST(coalesce(sum(t_price) FILTER (WHERE money_type = 'vcy'), 0) AS DECIMAL(28,2)) AS total
FROM income_log WHERE compere_id IS NOT NULL GROUP BY compere_id
"""


def cumulative_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct senders with a gift on or before each gift day."""
    gifts = _t(spark, root, "income_log").withColumn("day", day_of("send_time"))
    return cumulative_count(gifts, "uuid", distinct_days(gifts), out="senders")


CUMULATIVE_DISTINCT_COUNT_SQL = """
WITH days AS (SELECT DISTINCT CAST(send_time AS DATE) AS day FROM income_log WHERE send_time IS NOT NULL)
SELECT days.day, count(DISTINCT i.uuid) AS senders FROM days
LEFT JOIN income_log i ON CAST(i.send_time AS DATE) <= days.day GROUP BY days.day
"""


def value_predicates(spark: SparkSession, root: str) -> DataFrame:
    """Gifts in vcy with a non-zero value and a receiving host."""
    gifts = _t(spark, root, "income_log")
    return gifts.where(
        (F.col("money_type") == "vcy") & F.col("t_price").isNotNull() & (F.col("t_price") != 0)
        & F.col("compere_id").isNotNull()
    )


VALUE_PREDICATES_SQL = """
SELECT * FROM income_log
WHERE money_type = 'vcy' AND t_price IS NOT NULL AND t_price <> 0 AND compere_id IS NOT NULL
"""


def day_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each gift with its calendar day."""
    return _t(spark, root, "income_log").select("send_time", day_of("send_time").alias("send_day"))


DAY_BUCKET_SQL = "SELECT send_time, CAST(send_time AS DATE) AS send_day FROM income_log"


def gift_series(spark: SparkSession, root: str) -> DataFrame:
    """Recipients, senders and the two reported currency totals per gift day."""
    return H.gift_series(_t(spark, root, "income_log"))


GIFT_SERIES_SQL = """
SELECT CAST(send_time AS DATE) AS day, count(DISTINCT compere_id) AS recipient, count(DISTINCT uuid) AS presenter,
       CAST(sum(t_price) FILTER (WHERE money_type = 'vcy') AS DECIMAL(28,2)) AS vcy,
       CAST(sum(t_price) FILTER (WHERE money_type = 'vfc') AS DECIMAL(28,2)) AS vfc
FROM income_log WHERE send_time IS NOT NULL GROUP BY 1
"""


def _dense_gift_metric(spark, root, metric):
    gifts = _t(spark, root, "income_log")
    return M.dense(M.gift_stats(gifts), metric)


def recipient(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hosts receiving a gift each day."""
    return _dense_gift_metric(spark, root, "recipient")


def presenter(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users sending a gift each day."""
    return _dense_gift_metric(spark, root, "presenter")


def vcy_received(spark: SparkSession, root: str) -> DataFrame:
    """Value of gifts paid in vcy each day."""
    return _dense_gift_metric(spark, root, "vcy_received")


def vfc_received(spark: SparkSession, root: str) -> DataFrame:
    """Value of gifts paid in vfc each day."""
    return _dense_gift_metric(spark, root, "vfc_received")


_GIFT_SPINE = """
WITH b AS (SELECT min(CAST(send_time AS DATE)) lo, max(CAST(send_time AS DATE)) hi FROM income_log),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
"""

RECIPIENT_SQL = _GIFT_SPINE + """
SELECT spine.day, count(DISTINCT i.compere_id) AS recipient
FROM spine LEFT JOIN income_log i ON CAST(i.send_time AS DATE) = spine.day GROUP BY spine.day
"""

PRESENTER_SQL = _GIFT_SPINE + """
SELECT spine.day, count(DISTINCT i.uuid) AS presenter
FROM spine LEFT JOIN income_log i ON CAST(i.send_time AS DATE) = spine.day GROUP BY spine.day
"""

VCY_RECEIVED_SQL = _GIFT_SPINE + """
SELECT spine.day, CAST(coalesce(sum(i.t_price) FILTER (WHERE i.money_type = 'vcy'), 0) AS DECIMAL(28,2)) AS vcy_received
FROM spine LEFT JOIN income_log i ON CAST(i.send_time AS DATE) = spine.day GROUP BY spine.day
"""

VFC_RECEIVED_SQL = _GIFT_SPINE + """
SELECT spine.day, CAST(coalesce(sum(i.t_price) FILTER (WHERE i.money_type = 'vfc'), 0) AS DECIMAL(28,2)) AS vfc_received
FROM spine LEFT JOIN income_log i ON CAST(i.send_time AS DATE) = spine.day GROUP BY spine.day
"""


def presenter_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct senders per gift day (HyperLogLog++, relative error 1%).

    The sketch is mergeable, so each task keeps one small register array per
    day instead of the set of senders; repeats never raise the estimate.
    """
    gifts = _t(spark, root, "income_log")
    sparse = gifts.where(F.col("send_time").isNotNull()).groupBy(day_of("send_time").alias("day")).agg(
        F.approx_count_distinct("uuid", 0.01).alias("presenter_estimate")
    )
    return M.dense(sparse, "presenter_estimate")


# ---- payments -------------------------------------------------------------------

def day_filter(spark: SparkSession, root: str, day: dt.date = DEFAULT_REPORT_DAY) -> DataFrame:
    """Top-ups completed on the report day (reaches the scan as a time range)."""
    return _t(spark, root, "payment_history").where(day_of("complete_time") == F.lit(day))


DAY_FILTER_SQL = """
SELECT complete_time, uuid, money FROM payment_history WHERE CAST(complete_time AS DATE) = DATE '2024-01-15'
"""


def first_seen_count(spark: SparkSession, root: str) -> DataFrame:
    """First-time payers per day: accounts whose earliest completed top-up falls on it."""
    pays = _t(spark, root, "payment_history").withColumn("day", day_of("complete_time"))
    return first_seen(pays, "uuid", out="payers")


FIRST_SEEN_COUNT_SQL = """
SELECT d AS day, count(*) AS payers FROM (
  SELECT uuid, min(CAST(complete_time AS DATE)) AS d FROM payment_history
  WHERE uuid IS NOT NULL AND complete_time IS NOT NULL GROUP BY uuid) GROUP BY d
"""


def shifted_day_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each completed top-up with its day after adding eight hours."""
    pays = _t(spark, root, "payment_history").where(F.col("complete_time").isNotNull())
    return pays.select("complete_time", shifted_day("complete_time", 8).alias("day"))


SHIFTED_DAY_BUCKET_SQL = """
SELECT complete_time, CAST(complete_time + INTERVAL 8 HOUR AS DATE) AS day
FROM payment_history WHERE complete_time IS NOT NULL
"""


def recharge_series(spark: SparkSession, root: str) -> DataFrame:
    """Paying users and amount per day counted eight hours ahead."""
    return H.recharge_series(_t(spark, root, "payment_history"))


RECHARGE_SERIES_SQL = """
SELECT CAST(complete_time + INTERVAL 8 HOUR AS DATE) AS day, count(DISTINCT uuid) AS "user",
       CAST(coalesce(sum(money), 0) AS DECIMAL(28,2)) AS amount
FROM payment_history WHERE complete_time IS NOT NULL GROUP BY 1
"""


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """Top-ups per completion day in ascending day order, the null day last."""
    pays = _t(spark, root, "payment_history")
    return (
        pays.groupBy(day_of("complete_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("day").asc_nulls_last())
    )


ORDERED_SERIES_SQL = """
SELECT CAST(complete_time AS DATE) AS day, count(*) AS "rows" FROM payment_history
GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


def _dense_payment_metric(spark, root, metric):
    pays = _t(spark, root, "payment_history")
    return M.dense(M.payment_stats(pays), metric)


def user_recharged(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users with a top-up completed each day."""
    return _dense_payment_metric(spark, root, "user_recharged")


def recharged_amount(spark: SparkSession, root: str) -> DataFrame:
    """Amount of top-ups completed each day."""
    return _dense_payment_metric(spark, root, "recharged_amount")


_PAY_SPINE = """
WITH b AS (SELECT min(CAST(complete_time AS DATE)) lo, max(CAST(complete_time AS DATE)) hi FROM payment_history),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
"""

USER_RECHARGED_SQL = _PAY_SPINE + """
SELECT spine.day, count(DISTINCT p.uuid) AS user_recharged
FROM spine LEFT JOIN payment_history p ON CAST(p.complete_time AS DATE) = spine.day GROUP BY spine.day
"""

RECHARGED_AMOUNT_SQL = _PAY_SPINE + """
SELECT spine.day, CAST(coalesce(sum(p.money), 0) AS DECIMAL(28,2)) AS recharged_amount
FROM spine LEFT JOIN payment_history p ON CAST(p.complete_time AS DATE) = spine.day GROUP BY spine.day
"""


def zero_fill_series(spark: SparkSession, root: str) -> DataFrame:
    """Active hosts per show day and paying users per shifted day, aligned with gaps as 0."""
    shows = _t(spark, root, "live_histories")
    active = M.show_stats(shows).select("day", F.col("active_compere").alias("active"))
    users = H.recharge_series(_t(spark, root, "payment_history")).select("day", "user")
    return zero_fill(align([active, users]), ["active", "user"])


ZERO_FILL_SQL = """
WITH a AS (SELECT CAST(start_time AS DATE) AS day, count(DISTINCT rid) AS active FROM live_histories
           WHERE start_time IS NOT NULL GROUP BY 1),
u AS (SELECT CAST(complete_time + INTERVAL 8 HOUR AS DATE) AS day, count(DISTINCT uuid) AS "user"
      FROM payment_history WHERE complete_time IS NOT NULL GROUP BY 1)
SELECT coalesce(a.day, u.day) AS day, coalesce(a.active, 0) AS active, coalesce(u."user", 0) AS "user"
FROM a FULL JOIN u ON a.day = u.day
"""


def align_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Host, gift and top-up series side by side on the day, gaps left null."""
    return align([
        H.host_series(_t(spark, root, "live_histories")),
        H.gift_series(_t(spark, root, "income_log")),
        H.recharge_series(_t(spark, root, "payment_history")),
    ])


ALIGN_DAILY_SERIES_SQL = """
WITH h AS (""" + HOST_SERIES_SQL + """), g AS (""" + GIFT_SERIES_SQL + """), r AS (""" + RECHARGE_SERIES_SQL + """)
SELECT coalesce(h.day, g.day, r.day) AS day, h.new, h.active, h.total, g.recipient, g.presenter, g.vcy, g.vfc,
       r."user", r.amount
FROM h FULL JOIN g ON h.day = g.day FULL JOIN r ON coalesce(h.day, g.day) = r.day
"""


# ---- accounts and devices -----------------------------------------------------------

def epoch_to_day_of_users(spark: SparkSession, root: str) -> DataFrame:
    """Each account's creation instant with its +08:00 business day."""
    users = _t(spark, root, "users").where(F.col("created").isNotNull())
    return users.select("created", epoch_to_day("created").alias("day"))


EPOCH_TO_DAY_SQL = """
SELECT created, CAST(DATE '1970-01-01' + CAST(floor((created + 28800) / 86400) AS INTEGER) AS DATE) AS day
FROM users WHERE created IS NOT NULL
"""


def user_registered(spark: SparkSession, root: str) -> DataFrame:
    """Accounts created per business day, robots included."""
    users = _t(spark, root, "users")
    return M.dense(M.user_stats(users), "user_registered")


USER_REGISTERED_SQL = """
WITH u AS (SELECT CAST(DATE '1970-01-01' + CAST(floor((created + 28800) / 86400) AS INTEGER) AS DATE) AS day
           FROM users WHERE created IS NOT NULL),
b AS (SELECT min(day) lo, max(day) hi FROM u),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT spine.day, count(u.day) AS user_registered FROM spine LEFT JOIN u ON u.day = spine.day GROUP BY spine.day
"""


def json_field(spark: SparkSession, root: str) -> DataFrame:
    """Each device with the app id named in its JSON description."""
    return M.device_app_ids(_t(spark, root, "device")).select("did", "app_id")


JSON_FIELD_SQL = """SELECT did, CASE WHEN json_valid(device_info) THEN json_extract_string(device_info, '$.app_id') END AS app_id
FROM device
"""


def exclusion_filter(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose app id is present and not a robot build."""
    return M.human_devices(_t(spark, root, "device"))


EXCLUSION_FILTER_SQL = """SELECT * FROM (
  SELECT did, device_info, CASE WHEN json_valid(device_info) THEN json_extract_string(device_info, '$.app_id') END AS app_id
  FROM device)
WHERE app_id IS NOT NULL AND app_id NOT IN ('com.streamapp.robot.android', 'com.streamapp.robot.ios')
"""


def user_device_join(spark: SparkSession, root: str) -> DataFrame:
    """Each account paired with its active device record."""
    users, device = _t(spark, root, "users"), _t(spark, root, "device")
    return users.join(device, users["active_device"] == device["did"]).select("created", "active_device", "device_info")


USER_DEVICE_JOIN_SQL = """
SELECT u.created, u.active_device, d.device_info FROM users u JOIN device d ON u.active_device = d.did
"""


def total_user(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose active device runs a non-robot app build, as one snapshot row."""
    return M.total_user(_t(spark, root, "users"), _t(spark, root, "device"))


# ---- access log -----------------------------------------------------------------------

# Reference SQL for the log jobs parses the lines on its own: each field takes
# its trailing separator (a quoted value up to a quote followed by a space or
# the end, else a run of non-spaces), which states the split without lookahead.
_SQL_FIELD = r'(?:"(.*?)"(?: |$)|([^ ]*)(?: |$))'
_SQL_FIELDS = ["ip_addr", "bar", "remote_user", "time", "timezone", "request", "status", "body_size",
               "http_referrer", "user_agent", "forwarded"]
LOG_LINES_SQL = (
    "WITH nonblank AS (SELECT host, file, line_no, line FROM access_lines WHERE trim(line, ' ') <> ''),\n"
    "matched AS (SELECT host, file, line_no, line, regexp_extract(line, '(?s)^" + _SQL_FIELD * 11 + "', "
    + str([f"{n}_{k}" for n in _SQL_FIELDS for k in ("q", "u")]) + ") AS m FROM nonblank),\n"
    "fields AS (SELECT host, file, line_no, line, "
    + ", ".join(f"nullif(m.{n}_q || m.{n}_u, '') AS \"{n}\"" for n in _SQL_FIELDS) + " FROM matched),\n"
    "parsed AS (SELECT *, try_strptime(\"time\", '[%d/%b/%Y:%H:%M:%S') AS log_time FROM fields),\n"
    "valid AS (SELECT *, CAST(log_time AS DATE) AS log_date,\n"
    "  CASE WHEN remote_user IS NULL THEN NULL WHEN strlen(remote_user) <= 37 THEN ''\n"
    "       WHEN contains(remote_user, '.') THEN split_part(remote_user, '.', 2)\n"
    "       WHEN contains(remote_user, '-') THEN regexp_extract(remote_user, '([^-]*)$', 1) END AS identity\n"
    "  FROM parsed WHERE log_time IS NOT NULL)\n"
)


TOTAL_USER_SQL = """SELECT count(*) AS total_user FROM users u JOIN (
  SELECT did, CASE WHEN json_valid(device_info) THEN json_extract_string(device_info, '$.app_id') END AS app_id
  FROM device) d ON u.active_device = d.did
WHERE d.app_id IS NOT NULL AND d.app_id NOT IN ('com.streamapp.robot.android', 'com.streamapp.robot.ios')
"""


def union_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line of every file of every host, repeats kept."""
    return _log(spark, root).select("host", "file", "line_no", "log_time", "remote_user", "request", "status")


UNION_LOGS_SQL = LOG_LINES_SQL + """SELECT host, file, line_no, log_time, remote_user, request, status FROM valid
"""


def parse_log_time(spark: SparkSession, root: str) -> DataFrame:
    """Each non-blank line with its parsed wall-clock time (null when not a real time)."""
    lines = access_lines(spark, root)
    return L.parse_lines(lines).select("host", "file", "line_no", "log_time")


PARSE_LOG_TIME_SQL = LOG_LINES_SQL + """SELECT host, file, line_no, log_time FROM parsed
"""


def bad_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store the non-blank lines that cannot be parsed in a table of their own, and return it."""
    path = work_path(spark, "quarantine")
    L.quarantined(access_lines(spark, root)).write.parquet(path)
    return L.read_quarantine(spark, path)


BAD_LINE_QUARANTINE_SQL = LOG_LINES_SQL + """SELECT host, file, line_no, line FROM parsed WHERE log_time IS NULL
"""


def success_filter(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines whose status is exactly 200."""
    return L.successful(_log(spark, root)).select(
        "host", "file", "line_no", "log_time", "remote_user", "request", "status"
    )


SUCCESS_FILTER_SQL = LOG_LINES_SQL + """SELECT host, file, line_no, log_time, remote_user, request, status FROM valid WHERE status = '200'
"""


def request_prefix_filter(spark: SparkSession, root: str, prefix: str = DEFAULT_SPEC.login_prefix) -> DataFrame:
    """Valid lines whose request starts with a literal prefix, any status."""
    return L.request_prefix(_log(spark, root), prefix).select(
        "host", "file", "line_no", "log_time", "remote_user", "request", "status"
    )


REQUEST_PREFIX_FILTER_SQL = LOG_LINES_SQL + """SELECT host, file, line_no, log_time, remote_user, request, status FROM valid
WHERE starts_with(request, 'POST /v1/passport/login')
"""


def request_regex_filter(spark: SparkSession, root: str,
                         pattern: str = "POST /v1/passport/(login|reg_device)") -> DataFrame:
    """Successful valid lines whose request matches a start-anchored pattern."""
    return L.request_pattern(_log(spark, root), pattern).select(
        "host", "file", "line_no", "log_time", "remote_user", "log_date"
    )


REQUEST_REGEX_FILTER_SQL = LOG_LINES_SQL + """SELECT host, file, line_no, log_time, remote_user, log_date FROM valid
WHERE status = '200' AND regexp_matches(request, '^POST /v1/passport/(login|reg_device)')
"""


def identity_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each valid line with the identity parsed from its auth token."""
    return _log(spark, root).select("host", "file", "line_no", "remote_user", identity_of("remote_user").alias("identity"))


IDENTITY_ENRICHMENT_SQL = LOG_LINES_SQL + """SELECT host, file, line_no, remote_user, identity FROM valid
"""


def auth_events(spark: SparkSession, root: str) -> DataFrame:
    """Successful registration and login requests, labelled by kind."""
    return L.auth_events(_log(spark, root))


AUTH_EVENTS_SQL = LOG_LINES_SQL + """, events AS (
  SELECT host, file, line_no, log_time, remote_user, log_date,
         CASE WHEN starts_with(request, 'POST /v1/passport/reg_user') THEN 'reg'
              WHEN starts_with(request, 'POST /v1/passport/login') THEN 'login' END AS kind
  FROM valid WHERE status = '200')
SELECT * FROM events WHERE kind IS NOT NULL
"""


def auth_series(spark: SparkSession, root: str) -> DataFrame:
    """Registrations and distinct login tokens per log day, without the first day."""
    return H.auth_series(L.auth_events(_log(spark, root)))


AUTH_SERIES_SQL = LOG_LINES_SQL + """, events AS (
  SELECT host, file, line_no, log_time, remote_user, log_date,
         CASE WHEN starts_with(request, 'POST /v1/passport/reg_user') THEN 'reg'
              WHEN starts_with(request, 'POST /v1/passport/login') THEN 'login' END AS kind
  FROM valid WHERE status = '200')
, per_day AS (
  SELECT log_date AS day, count(remote_user) FILTER (WHERE kind = 'reg') AS reg,
         count(DISTINCT remote_user) FILTER (WHERE kind = 'login') AS login
  FROM events WHERE kind IS NOT NULL GROUP BY log_date)
SELECT * FROM per_day WHERE day > (SELECT min(day) FROM per_day)
"""


def second_log_day(spark: SparkSession, root: str) -> DataFrame:
    """The second day of auth activity, where complete history starts."""
    return H.second_log_day(L.auth_events(_log(spark, root)))


SECOND_LOG_DAY_SQL = LOG_LINES_SQL + """, events AS (
  SELECT host, file, line_no, log_time, remote_user, log_date,
         CASE WHEN starts_with(request, 'POST /v1/passport/reg_user') THEN 'reg'
              WHEN starts_with(request, 'POST /v1/passport/login') THEN 'login' END AS kind
  FROM valid WHERE status = '200')
SELECT DISTINCT log_date AS start_day FROM events WHERE kind IS NOT NULL
ORDER BY start_day OFFSET 1 LIMIT 1
"""


def trim_partial_day(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines per log day without the first, partial day."""
    per_day = _log(spark, root).groupBy(F.col("log_date").alias("day")).agg(F.count(F.lit(1)).alias("lines"))
    return drop_first_day(per_day)


TRIM_PARTIAL_DAY_SQL = LOG_LINES_SQL + """, per_day AS (SELECT log_date AS day, count(*) AS lines FROM valid GROUP BY log_date)
SELECT * FROM per_day WHERE day > (SELECT min(day) FROM per_day)
"""


def _dense_log_metric(spark, root, metric):
    log = _log(spark, root)
    return M.dense(M.log_stats(log), metric)


def user_logined(spark: SparkSession, root: str) -> DataFrame:
    """Distinct identities with a successful login each day ('' counts)."""
    return _dense_log_metric(spark, root, "user_logined")


USER_LOGINED_SQL = LOG_LINES_SQL + """, b AS (SELECT min(log_date) lo, max(log_date) hi FROM valid),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT spine.day, count(DISTINCT v.identity) AS user_logined FROM spine
LEFT JOIN valid v ON v.log_date = spine.day AND v.status = '200' AND starts_with(v.request, 'POST /v1/passport/login')
GROUP BY spine.day
"""


def dau(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-empty identities registering a device session each day."""
    return _dense_log_metric(spark, root, "dau")


DAU_SQL = LOG_LINES_SQL + """, b AS (SELECT min(log_date) lo, max(log_date) hi FROM valid),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT spine.day, count(DISTINCT nullif(v.identity, '')) AS dau FROM spine
LEFT JOIN valid v ON v.log_date = spine.day AND v.status = '200' AND starts_with(v.request, 'POST /v1/passport/reg_device')
GROUP BY spine.day
"""


def dau_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated dau per log day (HyperLogLog++, relative error 1%), for very large logs."""
    log = _log(spark, root)
    ok = (F.col("status") == DEFAULT_SPEC.success_status) & L.lf.starts_with("request", DEFAULT_SPEC.reg_device_prefix)
    ident = F.when(ok, F.nullif(identity_of("remote_user"), F.lit("")))
    per_day = log.groupBy(F.col("log_date").alias("day")).agg(F.approx_count_distinct(ident, 0.01).alias("dau_estimate"))
    return M.dense(per_day, "dau_estimate")


def log_day_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per host and report day, the log files that can hold the day's lines."""
    return day_files(TableLogStore(access_lines(spark, root)).files())


LOG_DAY_SCAN_SQL = r"""WITH files AS (SELECT DISTINCT host, file FROM access_lines WHERE starts_with(file, 'access.log')),
arch AS (SELECT DISTINCT host, CAST(strptime(regexp_extract(file, '^access\.log-([0-9]{8})\.gz$', 1), '%Y%m%d') AS DATE) AS aday
         FROM files WHERE regexp_matches(file, '^access\.log-[0-9]{8}\.gz$')),
span AS (SELECT host, min(aday) lo, max(aday) hi FROM arch GROUP BY host),
days AS (SELECT host, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS report_day FROM span),
flags AS (SELECT d.host, d.report_day,
                 EXISTS (SELECT 1 FROM arch a WHERE a.host = d.host AND a.aday = d.report_day) AS has_cur,
                 EXISTS (SELECT 1 FROM arch a WHERE a.host = d.host AND a.aday = d.report_day + 1) AS has_next
          FROM days d),
chosen AS (
  SELECT host, report_day, 'access.log-' || strftime(report_day, '%Y%m%d') || '.gz' AS file FROM flags WHERE has_cur
  UNION ALL SELECT host, report_day, 'access.log-' || strftime(report_day + 1, '%Y%m%d') || '.gz' FROM flags WHERE has_next
  UNION ALL SELECT host, report_day, 'access.log' FROM flags WHERE NOT (has_cur AND has_next))
SELECT c.host, c.report_day, c.file FROM chosen c JOIN files f ON f.host = c.host AND f.file = c.file
"""


# ---- histories and jobs ----------------------------------------------------------------

def history_report(spark: SparkSession, root: str) -> DataFrame:
    """The eleven-metric daily history from the second log day on."""
    return H.history_report(
        _t(spark, root, "live_histories"), _t(spark, root, "income_log"), _t(spark, root, "payment_history"),
        _log(spark, root),
    )


HISTORY_REPORT_SQL = LOG_LINES_SQL + """, events AS (
  SELECT log_date, remote_user,
         CASE WHEN starts_with(request, 'POST /v1/passport/reg_user') THEN 'reg'
              WHEN starts_with(request, 'POST /v1/passport/login') THEN 'login' END AS kind
  FROM valid WHERE status = '200'),
auth_days AS (SELECT log_date AS day, count(remote_user) FILTER (WHERE kind = 'reg') AS reg,
                     count(DISTINCT remote_user) FILTER (WHERE kind = 'login') AS login
              FROM events WHERE kind IS NOT NULL GROUP BY log_date),
a AS (SELECT * FROM auth_days WHERE day > (SELECT min(day) FROM auth_days)),
start AS (SELECT DISTINCT day FROM auth_days ORDER BY day OFFSET 1 LIMIT 1),
sdays AS (SELECT DISTINCT CAST(start_time AS DATE) AS day FROM live_histories WHERE start_time IS NOT NULL),
firsts AS (SELECT rid, min(CAST(start_time AS DATE)) AS d FROM live_histories WHERE start_time IS NOT NULL GROUP BY rid),
hnew AS (SELECT d AS day, count(rid) AS new FROM firsts GROUP BY d),
hact AS (SELECT CAST(start_time AS DATE) AS day, count(DISTINCT rid) AS active FROM live_histories
         WHERE start_time IS NOT NULL GROUP BY 1),
htot AS (SELECT sdays.day, count(DISTINCT l.rid) AS total FROM sdays
         JOIN live_histories l ON CAST(l.start_time AS DATE) <= sdays.day GROUP BY sdays.day),
h AS (SELECT sdays.day, hnew.new, hact.active, htot.total FROM sdays
      LEFT JOIN hnew USING (day) LEFT JOIN hact USING (day) LEFT JOIN htot USING (day)),
g AS (SELECT CAST(send_time AS DATE) AS day, count(DISTINCT compere_id) AS recipient, count(DISTINCT uuid) AS presenter,
             CAST(sum(t_price) FILTER (WHERE money_type = 'vcy') AS DECIMAL(28,2)) AS vcy,
             CAST(sum(t_price) FILTER (WHERE money_type = 'vfc') AS DECIMAL(28,2)) AS vfc
      FROM income_log WHERE send_time IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(complete_time + INTERVAL 8 HOUR AS DATE) AS day, count(DISTINCT uuid) AS "user",
             CAST(coalesce(sum(money), 0) AS DECIMAL(28,2)) AS amount
      FROM payment_history WHERE complete_time IS NOT NULL GROUP BY 1),
days AS (SELECT day FROM h UNION SELECT day FROM g UNION SELECT day FROM a UNION SELECT day FROM r)
SELECT days.day, coalesce(h.new, 0) AS new, coalesce(h.active, 0) AS active, coalesce(h.total, 0) AS total,
       coalesce(g.recipient, 0) AS recipient, coalesce(g.presenter, 0) AS presenter,
       coalesce(g.vcy, 0) AS vcy, coalesce(g.vfc, 0) AS vfc, coalesce(a.reg, 0) AS reg, coalesce(a.login, 0) AS login,
       coalesce(r."user", 0) AS "user", coalesce(r.amount, 0) AS amount
FROM days LEFT JOIN h USING (day) LEFT JOIN g USING (day) LEFT JOIN a USING (day) LEFT JOIN r USING (day)
WHERE days.day >= (SELECT day FROM start)
"""


def stamp_rows(spark: SparkSession, root: str, update_time: dt.datetime | None = None) -> DataFrame:
    """The history stamped with day key, processing date and update time."""
    return R.stamp(history_report(spark, root), update_time)


def daily_report(spark: SparkSession, root: str,
                 processing_time: dt.datetime = dt.datetime.combine(DEFAULT_REPORT_DAY, dt.time(12))) -> DataFrame:
    """Run the daily report for the day of ``processing_time`` into a fresh daily_statistics table."""
    target = work_path(spark, "daily_statistics")
    return R.daily_report(inputs(spark, root), target, processing_time, quarantine=work_path(spark, "quarantine"))


def daily_statistics_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Daily-report rows for every day with data, upserted into a fresh table."""
    target = work_path(spark, "daily_statistics")
    return R.rebuild(inputs(spark, root), target, quarantine=work_path(spark, "quarantine"))


def backfill(spark: SparkSession, root: str) -> DataFrame:
    """Store the history in a fresh daily_statistics table; returns the rows written."""
    target = work_path(spark, "daily_statistics")
    return R.backfill(inputs(spark, root), target, quarantine=work_path(spark, "quarantine"))


def append_sink(spark: SparkSession, root: str) -> DataFrame:
    """Append the backfill rows twice to a fresh table; stored days are never repeated."""
    target = work_path(spark, "daily_statistics")
    rows = sinks.pinned(R.backfill_rows(inputs(spark, root)))
    sinks.append_new_days(spark, rows, target)
    sinks.append_new_days(spark, rows, target)
    return sinks.read_daily_statistics(spark, target)


def upsert_sink(spark: SparkSession, root: str) -> DataFrame:
    """Upsert daily-report rows of every day twice into a fresh table; the table keeps one row per day."""
    target = work_path(spark, "daily_statistics")
    rows = sinks.pinned(R.report_rows_all_days(inputs(spark, root)))
    sinks.upsert_days(spark, rows, target)
    return sinks.upsert_days(spark, rows, target)
