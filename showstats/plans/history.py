"""Backfill histories: one row per day with data, all days at once.

These keep the backfill's own definitions, which differ from the daily
report on purpose: top-ups are counted on days shifted eight hours ahead,
registrations come from the access log, logins count distinct raw tokens, and
the running host total is not carried over days without shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showstats.functions.days import day_of
from showstats.operators.calendar import distinct_days, running_total
from showstats.operators.firstseen import cumulative_distinct_count
from showstats.operators.series import align, drop_first_day, nth_day, zero_fill
from showstats.plans import logs as L
from showstats.plans import metrics as M
from showstats.schemas import MONEY_SUM
from showstats.spec import DEFAULT_SPEC, ReportSpec

HISTORY_COLUMNS = ["day", "new", "active", "total", "recipient", "presenter", "vcy", "vfc", "reg", "login", "user", "amount"]


def host_series(shows: DataFrame) -> DataFrame:
    """``(day, new, active, total)`` per distinct show day.

    new is null on a day that is no rid group's first day, and 0 when only
    the null-rid group starts then; active and total leave null rooms out.
    """
    dated = shows.where(F.col("start_time").isNotNull()).withColumn("day", day_of("start_time"))
    days = distinct_days(dated)
    firsts = M.host_first_day_counts(shows).select("day", F.col("new_rooms").alias("new"))
    active = dated.groupBy("day").agg(F.count_distinct("rid").alias("active"))
    total = cumulative_distinct_count(dated, "rid", days, out="total")
    return days.join(firsts, "day", "left").join(active, "day", "left").join(total, "day", "left").select(
        "day", "new", "active", "total"
    )


def gift_series(gifts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """``(day, recipient, presenter, vcy, vfc)``; a currency total is null on a day without it."""
    return M.gift_stats(gifts, spec, zero=False).select(
        "day", "recipient", "presenter", F.col("vcy_received").alias("vcy"), F.col("vfc_received").alias("vfc")
    )


def recharge_series(payments: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """``(day, user, amount)`` on days shifted ``spec.recharge_shift_hours`` ahead."""
    return M.payment_stats(payments, spec, shift_hours=spec.recharge_shift_hours).select(
        "day", F.col("user_recharged").alias("user"), F.col("recharged_amount").alias("amount")
    )


def second_log_day(events: DataFrame) -> DataFrame:
    """One row ``start_day``: the second earliest day of auth events; none with fewer days."""
    return nth_day(events.select(F.col("log_date").alias("day")), 2)


def auth_series(events: DataFrame) -> DataFrame:
    """``(day, reg, login)`` per event day, without the first, partial day.

    reg counts registration events with a token, repeats included; login counts
    distinct raw login tokens (not parsed identities).
    """
    per_day = events.groupBy(F.col("log_date").alias("day")).agg(
        F.count(F.when(F.col("kind") == "reg", F.col("remote_user"))).alias("reg"),
        F.count_distinct(F.when(F.col("kind") == "login", F.col("remote_user"))).alias("login"),
    )
    return drop_first_day(per_day)


def _aligned(shows: DataFrame, gifts: DataFrame, payments: DataFrame, auth: DataFrame, spec: ReportSpec) -> DataFrame:
    """The four histories side by side; ``_auth`` marks the days of the trimmed auth series."""
    return align([
        host_series(shows), gift_series(gifts, spec), auth.withColumn("_auth", F.lit(True)), recharge_series(payments, spec),
    ])


def _from_second_log_day(aligned: DataFrame) -> DataFrame:
    """Days from the earliest day of the trimmed auth series on.

    The second log day is read off the aligned rows, so the log is parsed once;
    the window holds one row per day, so one task takes the whole calendar.
    """
    start = F.min(F.when(F.col("_auth"), F.col("day"))).over(Window.partitionBy())
    return aligned.withColumn("_start", start).where(F.col("day") >= F.col("_start")).drop("_start")


def history_report(shows: DataFrame, gifts: DataFrame, payments: DataFrame, log: DataFrame,
                   spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The eleven-metric history from the second log day on, every gap filled with 0.

    Days absent from every series get no row; with fewer than two auth days
    there is no row at all.
    """
    aligned = _aligned(shows, gifts, payments, auth_series(L.auth_events(log, spec)), spec)
    return zero_fill(_from_second_log_day(aligned), HISTORY_COLUMNS[1:]).select(*HISTORY_COLUMNS)


def currency_totals(gifts: DataFrame) -> DataFrame:
    """``(day, totals)``: each day's gift value by currency, as a map.

    Gifts without a time form a row with a null day, so that no currency is missed.
    """
    per_currency = gifts.where(F.col("money_type").isNotNull()).groupBy(day_of("send_time").alias("day"), "money_type").agg(
        F.coalesce(F.sum("t_price"), F.lit(0)).cast(MONEY_SUM).alias("total")
    )
    return per_currency.groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct("money_type", "total"))).alias("totals"))


def full_history_report(shows: DataFrame, gifts: DataFrame, payments: DataFrame, log: DataFrame,
                        spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The history of every day that any source has, with the gift total of every currency found.

    ``received`` lists the same currencies in the same order on every day, 0
    where there is none, so a new currency needs no new column. Both windows
    here hold one row per day.
    """
    everyone = Window.partitionBy()
    series = _aligned(shows, gifts, payments, auth_series(L.auth_events(log, spec)), spec)
    rows = align([series.withColumn("_dated", F.lit(True)), currency_totals(gifts)])
    names = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.map_keys("totals")).over(everyone))))
    none = F.lit(0).cast(MONEY_SUM)
    received = F.transform("_names", lambda name: F.struct(
        name.alias("money_type"), F.coalesce(F.element_at("totals", name), none).alias("total")
    ))
    rows = rows.withColumn("_names", names).where("_dated").withColumn("received", received)
    columns = [c for c in HISTORY_COLUMNS if c not in ("vcy", "vfc")]
    columns.insert(columns.index("presenter") + 1, "received")
    return zero_fill(rows, [c for c in columns if c not in ("day", "received")]).select(*columns)


def token_series(log: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """``(day, reg, login, identities)``: the trimmed auth series, and distinct identities of logins beside it.

    Both ways to count logins come from one pass: events are first reduced to
    one row per day and token.
    """
    login = F.col("kind") == "login"
    tokens = L.auth_events(log, spec).groupBy(F.col("log_date").alias("day"), "remote_user").agg(
        F.count(F.when(~login, 1)).alias("registrations"), F.bool_or(login).alias("login")
    )
    used = F.when(F.col("login"), F.col("remote_user"))
    per_day = tokens.groupBy("day").agg(
        F.coalesce(F.sum(F.when(F.col("remote_user").isNotNull(), F.col("registrations"))), F.lit(0)).alias("reg"),
        F.count(used).alias("login"), F.count_distinct(L.lf.identity(used)).alias("identities"),
    )
    return drop_first_day(per_day)


def reconciliation(shows: DataFrame, gifts: DataFrame, payments: DataFrame, users: DataFrame, log: DataFrame,
                   spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """``(day, metric, history, daily, difference)``: the stored history against the daily report's definitions.

    One row per day of the history and metric that it stores. Where both
    definitions agree by construction, as for gifts, one value serves both.
    The sources are aggregated once each; all that follows has one row per day.
    """
    firsts = M.host_first_day_counts(shows)
    plain = M.payment_stats(payments, spec)
    aligned = _aligned(shows, gifts, payments, token_series(log, spec), spec)
    rows = align([aligned.withColumn("_history", F.lit(True)), firsts, M.user_stats(users, spec), plain])
    rows = running_total(rows.where("day is not null"), "new_rooms", "total_compere")
    rows = _from_second_log_day(rows).where("_history")
    pairs = [
        ("new_compere", "new", "new_groups"), ("active_compere", "active", "active"), ("total_compere", "total", "total_compere"),
        ("recipient", "recipient", "recipient"), ("presenter", "presenter", "presenter"),
        ("vcy_received", "vcy", "vcy"), ("vfc_received", "vfc", "vfc"),
        ("user_registered", "reg", "user_registered"), ("user_logined", "login", "identities"),
        ("user_recharged", "user", "user_recharged"), ("recharged_amount", "amount", "recharged_amount"),
    ]
    value = lambda c: F.coalesce(F.col(c).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))
    both = F.array(*[F.struct(F.lit(m).alias("metric"), value(h).alias("history"), value(d).alias("daily")) for m, h, d in pairs])
    difference = (F.col("history") - F.col("daily")).cast(MONEY_SUM)
    return rows.select("day", F.inline(both)).withColumn("difference", difference)
