"""Per-day metrics, one aggregate per source table.

Every function returns sparse rows ``(day, <metrics>)`` for the days on which
its source has rows. With ``day`` set to a date, the source is cut to that day
first (``to_date(ts) = D`` reaches the Parquet scan as a range), except where a
metric needs the history up to the day. Several metrics of one source share a
single scan and a single grouped aggregate through conditional aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showstats.functions.days import day_of, epoch_day_bounds, epoch_to_day, shifted_day
from showstats.functions.json import top_level_text
from showstats.operators.calendar import day_range, fill_gaps, fill_on_spine, running_total
from showstats.operators.intervals import shows_sharing_a_game
from showstats.plans import logs as L
from showstats.schemas import MONEY_SUM
from showstats.spec import DEFAULT_SPEC, ReportSpec


def _on(df: DataFrame, ts: str, day: dt.date | None) -> DataFrame:
    """Rows of ``df`` whose timestamp falls on ``day`` (all rows with a timestamp when None)."""
    d = day_of(ts)
    return df.where(d.isNotNull()) if day is None else df.where(d == F.lit(day))


def _through(df: DataFrame, ts: str, day: dt.date | None) -> DataFrame:
    d = day_of(ts)
    return df.where(d.isNotNull()) if day is None else df.where(d <= F.lit(day))


# ---- shows and hosts -------------------------------------------------------

def show_stats(shows: DataFrame, spec: ReportSpec = DEFAULT_SPEC, day: dt.date | None = None) -> DataFrame:
    """``(day, active_compere, normal_show, paid_show)`` per start day."""
    return (
        _on(shows, "start_time", day)
        .groupBy(day_of("start_time").alias("day"))
        .agg(
            F.count_distinct("rid").alias("active_compere"),
            F.count(F.when(F.col("type") == F.lit(spec.normal_show_type), 1)).alias("normal_show"),
            F.count(F.when(F.col("type") == F.lit(spec.paid_show_type), 1)).alias("paid_show"),
        )
    )


def host_first_day_counts(shows: DataFrame, day: dt.date | None = None) -> DataFrame:
    """``(day, new_groups, new_rooms)`` per first start day of a room.

    ``new_groups`` counts rid groups, the null rid forming one group as in SQL
    GROUP BY; ``new_rooms`` counts non-null rooms only. Each room's first day
    is one grouped aggregate combined map-side, so a busy room costs one row
    per task before the shuffle.
    """
    firsts = (
        _through(shows, "start_time", day)
        .groupBy("rid")
        .agg(F.min(day_of("start_time")).alias("first_day"))
    )
    return first_day_counts(firsts)


def host_counts(shows: DataFrame, spine: DataFrame, day: dt.date | None = None) -> DataFrame:
    """``(day, new_compere, total_compere)`` for each day of ``spine``.

    new_compere counts rid groups (null rid included) whose first show starts
    that day; total_compere counts non-null rooms with a start on or before it.
    """
    if day is not None:
        # One day: both counts come from the rooms' first days in one pass.
        firsts = _through(shows, "start_time", day).groupBy("rid").agg(F.min(day_of("start_time")).alias("first_day"))
        return firsts.agg(
            F.count(F.when(F.col("first_day") == F.lit(day), 1)).alias("new_compere"),
            F.count("rid").alias("total_compere"),
        ).select(F.lit(day).alias("day"), "new_compere", "total_compere")
    return host_counts_from_first_days(host_first_day_counts(shows, day), spine)


def host_counts_from_first_days(first_counts: DataFrame, spine: DataFrame) -> DataFrame:
    """``(day, new_compere, total_compere)`` on a spine from ``(day, new_groups, new_rooms)`` rows.

    Both inputs hold one row per day; the running total is a window over the
    calendar, never over the rooms.
    """
    keyed = spine.select("day").distinct().join(first_counts, "day", "full")
    totals = running_total(keyed, "new_rooms", "total_compere")
    return totals.join(spine.select("day").distinct(), "day", "left_semi").select(
        "day", F.coalesce("new_groups", F.lit(0)).cast("long").alias("new_compere"), "total_compere"
    )


def first_day_counts(firsts: DataFrame) -> DataFrame:
    """``(day, new_groups, new_rooms)`` from ``(rid, first_day)`` rows (the null rid is one group)."""
    return firsts.groupBy(F.col("first_day").alias("day")).agg(
        F.count(F.lit(1)).alias("new_groups"), F.count("rid").alias("new_rooms")
    )


def interactive_stats(shows: DataFrame, games: DataFrame, spec: ReportSpec = DEFAULT_SPEC,
                      day: dt.date | None = None) -> DataFrame:
    """``(day, interactive_show)``: shows starting that day whose (start, room) pair holds a round.

    For one day, rounds starting before the day cannot lie inside its shows
    and are cut at the scan; later rounds stay, since shows cross midnight.
    """
    day_shows = _on(shows, "start_time", day)
    if day is not None:
        games = games.where(F.col("game_start") >= F.lit(dt.datetime.combine(day, dt.time())))
    kept = shows_sharing_a_game(day_shows, games, spec.interval_bucket_hours)
    return kept.groupBy(day_of("start_time").alias("day")).agg(F.count(F.lit(1)).alias("interactive_show"))


# ---- games -----------------------------------------------------------------

def game_stats(games: DataFrame, spec: ReportSpec = DEFAULT_SPEC, day: dt.date | None = None) -> DataFrame:
    """``(day, cheating_dice, qna)`` per round start day, inside a show or not."""
    return (
        _on(games, "game_start", day)
        .groupBy(day_of("game_start").alias("day"))
        .agg(
            F.count(F.when(F.col("game_id") == F.lit(spec.cheating_dice_game), 1)).alias("cheating_dice"),
            F.count(F.when(F.col("game_id") == F.lit(spec.qna_game), 1)).alias("qna"),
        )
    )


# ---- gifts -----------------------------------------------------------------

def currency_sum(currency: str, zero: bool = True) -> F.Column:
    """Sum of ``t_price`` in one currency; 0 (or null with ``zero`` off) when none."""
    total = F.sum(F.when(F.col("money_type") == F.lit(currency), F.col("t_price")))
    return (F.coalesce(total, F.lit(0).cast(MONEY_SUM)) if zero else total).cast(MONEY_SUM)


def gift_stats(gifts: DataFrame, spec: ReportSpec = DEFAULT_SPEC, day: dt.date | None = None,
               zero: bool = True) -> DataFrame:
    """``(day, recipient, presenter, vcy_received, vfc_received)`` per send day.

    Two distinct counts in one aggregate make Spark expand each row once per
    distinct column; the partial aggregates still combine map-side, so a
    whale sender or a busy room costs one row per task before the shuffle.
    """
    vcy, vfc = spec.currencies
    return (
        _on(gifts, "send_time", day)
        .groupBy(day_of("send_time").alias("day"))
        .agg(
            F.count_distinct("compere_id").alias("recipient"),
            F.count_distinct("uuid").alias("presenter"),
            currency_sum(vcy, zero).alias("vcy_received"),
            currency_sum(vfc, zero).alias("vfc_received"),
        )
    )


# ---- accounts, payments, devices -------------------------------------------

def user_stats(users: DataFrame, spec: ReportSpec = DEFAULT_SPEC, day: dt.date | None = None) -> DataFrame:
    """``(day, user_registered)``: accounts created per business day, robots included."""
    rows = users.where(F.col("created").isNotNull())
    if day is not None:
        lo, hi = epoch_day_bounds(day, spec.offset_seconds)
        rows = rows.where((F.col("created") >= lo) & (F.col("created") < hi))
    return rows.groupBy(epoch_to_day("created", spec.offset_seconds).alias("day")).agg(
        F.count(F.lit(1)).alias("user_registered")
    )


def payment_stats(payments: DataFrame, spec: ReportSpec = DEFAULT_SPEC, day: dt.date | None = None,
                  shift_hours: int = 0) -> DataFrame:
    """``(day, user_recharged, recharged_amount)`` per completion day, optionally shifted."""
    rows = payments.where(F.col("complete_time").isNotNull())
    d = shifted_day("complete_time", shift_hours)
    if day is not None:
        rows = rows.where(d == F.lit(day))
    return rows.groupBy(d.alias("day")).agg(
        F.count_distinct("uuid").alias("user_recharged"),
        F.coalesce(F.sum("money"), F.lit(0)).cast(MONEY_SUM).alias("recharged_amount"),
    )


def device_app_ids(device: DataFrame) -> DataFrame:
    """``(did, device_info, app_id)`` with the app build named in the device's JSON."""
    return device.withColumn("app_id", top_level_text("device_info", "app_id"))


def human_devices(device: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Devices whose app id is present and not a robot build (exact compare)."""
    return device_app_ids(device).where(
        F.col("app_id").isNotNull() & ~F.col("app_id").isin(*spec.robot_app_ids)
    )


def total_user(users: DataFrame, device: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row: accounts paired with a non-robot active device, a snapshot of all days.

    The count of the inner equi-join of accounts and human devices, where a
    repeated account row or device id multiplies. Both sides are first
    reduced to one row per device id with its row count (combined map-side,
    so a device shared by a third of all accounts costs one row per task),
    and the join sums the products.
    """
    per_device = users.where(F.col("active_device").isNotNull()).groupBy(F.col("active_device").alias("did")).agg(
        F.count(F.lit(1)).alias("accounts")
    )
    humans = human_devices(device, spec).groupBy("did").agg(F.count(F.lit(1)).alias("rows"))
    return per_device.join(humans, "did").agg(
        F.coalesce(F.sum(F.col("accounts") * F.col("rows")), F.lit(0)).cast("long").alias("total_user")
    )


# ---- access log ------------------------------------------------------------

def log_identities(log: DataFrame, spec: ReportSpec = DEFAULT_SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(day, login, device)`` per valid line: the identity a line adds to each count, or null.

    login is the identity of a successful login (the empty identity
    included); device the non-empty identity of a successful device
    registration. Every valid line keeps its day, so days without any match
    remain. ``keep`` names further columns to carry along.
    """
    ok = F.col("status") == F.lit(spec.success_status)
    ident = L.lf.identity("remote_user")
    return log.select(
        *keep,
        F.col("log_date").alias("day"),
        F.when(ok & L.lf.starts_with("request", spec.login_prefix), ident).alias("login"),
        F.when(ok & L.lf.starts_with("request", spec.reg_device_prefix), F.nullif(ident, F.lit(""))).alias("device"),
    )


def identity_counts(identities: DataFrame) -> DataFrame:
    """``(day, user_logined, dau)`` from :func:`log_identities` rows.

    Distinct counts: repeated lines change nothing, and the busy automated
    client collapses in the map-side partial aggregate.
    """
    return identities.groupBy("day").agg(
        F.count_distinct("login").alias("user_logined"),
        F.count_distinct("device").alias("dau"),
    )


def log_stats(log: DataFrame, spec: ReportSpec = DEFAULT_SPEC, day: dt.date | None = None) -> DataFrame:
    """``(day, user_logined, dau)`` per log day, over every valid line of the day."""
    rows = log if day is None else log.where(F.col("log_date") == F.lit(day))
    return identity_counts(log_identities(rows, spec))


# ---- dense single-metric series ---------------------------------------------

def dense(sparse: DataFrame, metric: str, spine_source: DataFrame | None = None) -> DataFrame:
    """One metric on every day from the earliest to the latest day; 0 when absent.

    The range comes from ``spine_source`` when given, else from the per-day
    rows themselves.
    """
    if spine_source is None:
        return fill_gaps(sparse, metric)
    return fill_on_spine(day_range(spine_source), sparse.select("day", metric), {metric: 0})
