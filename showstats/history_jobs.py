"""Jobs about the whole history of the daily metrics: every day and currency, and how its two definitions differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showstats.jobs import HISTORY_REPORT_SQL, LOG_LINES_SQL, daily_statistics_rebuild, inputs
from showstats.plans import alerts
from showstats.plans import history as H
from showstats.plans import logs as L


def full_history_report(spark: SparkSession, root: str) -> DataFrame:
    """The history of every day of any source, with the gift total of every currency."""
    source = inputs(spark, root)
    t = source.tables
    return H.full_history_report(t.live_histories, t.income_log, t.payment_history, L.valid_log(source.logs.lines()))


# The history report's own query, with its cut at the second log day lifted.
_EVERY_DAY_SQL = HISTORY_REPORT_SQL.replace("WHERE days.day >= (SELECT day FROM start)", "")

FULL_HISTORY_REPORT_SQL = """WITH every AS (""" + _EVERY_DAY_SQL + """),
names AS (SELECT DISTINCT money_type FROM income_log),
sums AS (SELECT CAST(send_time AS DATE) AS day, money_type, sum(t_price) AS total FROM income_log GROUP BY ALL),
lists AS (SELECT every.day, list({'money_type': names.money_type, 'total': CAST(coalesce(sums.total, 0) AS DECIMAL(28,2))}
                                 ORDER BY names.money_type) AS received
          FROM every CROSS JOIN names LEFT JOIN sums ON sums.day = every.day AND sums.money_type = names.money_type GROUP BY every.day)
SELECT day, new, active, total, recipient, presenter, received, reg, login, "user", amount FROM every JOIN lists USING (day)
"""


def statistics_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per day and metric, the value that the backfill stores against the daily report's."""
    source = inputs(spark, root)
    t = source.tables
    return H.reconciliation(t.live_histories, t.income_log, t.payment_history, t.users, L.valid_log(source.logs.lines()))


STATISTICS_RECONCILIATION_SQL = """WITH h AS (""" + HISTORY_REPORT_SQL + """), lines AS (
""" + LOG_LINES_SQL + """SELECT log_date, identity FROM valid WHERE status = '200' AND starts_with(request, 'POST /v1/passport/login')),
firsts AS (SELECT rid, min(CAST(start_time AS DATE)) AS day FROM live_histories WHERE start_time IS NOT NULL GROUP BY rid),
d AS (SELECT h.day,
  (SELECT count(*) FROM firsts f WHERE f.day = h.day) AS new_compere,
  (SELECT count(rid) FROM firsts f WHERE f.day <= h.day) AS total_compere,
  (SELECT count(*) FROM users u WHERE DATE '1970-01-01' + CAST(floor((u.created + 28800) / 86400) AS INTEGER) = h.day) AS user_registered,
  (SELECT count(DISTINCT identity) FROM lines l WHERE l.log_date = h.day) AS user_logined,
  (SELECT count(DISTINCT uuid) FROM payment_history p WHERE CAST(p.complete_time AS DATE) = h.day) AS user_recharged,
  (SELECT coalesce(sum(money), 0) FROM payment_history p WHERE CAST(p.complete_time AS DATE) = h.day) AS recharged_amount
  FROM h),
pairs AS (SELECT h.day, unnest([
  {'m': 'new_compere', 'a': CAST(h.new AS DECIMAL(28,2)), 'b': CAST(d.new_compere AS DECIMAL(28,2))},
  {'m': 'active_compere', 'a': h.active, 'b': h.active}, {'m': 'total_compere', 'a': h.total, 'b': d.total_compere},
  {'m': 'recipient', 'a': h.recipient, 'b': h.recipient}, {'m': 'presenter', 'a': h.presenter, 'b': h.presenter},
  {'m': 'vcy_received', 'a': h.vcy, 'b': h.vcy}, {'m': 'vfc_received', 'a': h.vfc, 'b': h.vfc},
  {'m': 'user_registered', 'a': h.reg, 'b': d.user_registered}, {'m': 'user_logined', 'a': h.login, 'b': d.user_logined},
  {'m': 'user_recharged', 'a': h."user", 'b': d.user_recharged}, {'m': 'recharged_amount', 'a': h.amount, 'b': d.recharged_amount}
  ]) AS x FROM h JOIN d USING (day))
SELECT day, x.m AS metric, x.a AS history, x.b AS daily, x.a - x.b AS difference FROM pairs
"""


def statistics_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the rebuilt daily_statistics that depart strongly from their own recent weeks."""
    return alerts.alerts(daily_statistics_rebuild(spark, root))
