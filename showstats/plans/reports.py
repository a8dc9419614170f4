"""The jobs: daily report, backfill and rebuild of ``daily_statistics``."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showstats.functions.days import day_key, day_of, epoch_to_day
from showstats.operators.calendar import running_total
from showstats.plans import history as H
from showstats.plans import logs as L
from showstats.plans import metrics as M
from showstats.plans import sinks
from showstats.schemas import DAILY_STATISTICS_COLUMNS, METRIC_COLUMNS
from showstats.sources.logs import LogStore, chosen_for_own_day, day_files, names_for_day
from showstats.sources.tables import SourceTables
from showstats.spec import DEFAULT_SPEC, ReportSpec


def business_now(spec: ReportSpec = DEFAULT_SPEC) -> dt.datetime:
    """The current wall-clock time in business time."""
    zone = dt.timezone(dt.timedelta(seconds=spec.offset_seconds))
    return dt.datetime.now(zone).replace(tzinfo=None)


def report_day(processing_time: dt.datetime | None = None, now: dt.datetime | None = None,
               spec: ReportSpec = DEFAULT_SPEC) -> dt.date:
    """The day a run reports on: the date one hour before ``processing_time`` (default now).

    The first run after midnight thus completes yesterday. Times in an hour that
    has not begun yet are rejected.
    """
    now = now or business_now(spec)
    time = processing_time or now
    if time >= now.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1):
        raise ValueError(f"processing time {time} lies in an hour after {now}")
    return (time - dt.timedelta(hours=1)).date()


@dataclass(frozen=True)
class Inputs:
    """Tables plus access logs."""

    tables: SourceTables
    logs: LogStore


def stamp(rows: DataFrame, update_time=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``id`` (day key), ``update_time`` and ``processing_date`` to per-day rows."""
    t = F.current_timestamp() if update_time is None else F.lit(update_time).cast("timestamp")
    return rows.select(
        day_key("day", spec.offset_seconds).alias("id"),
        t.alias("update_time"),
        F.col("day").alias("processing_date"),
        *[c for c in rows.columns if c != "day"],
    )


def metrics_on(inputs_tables: SourceTables, log: DataFrame | None, spine: DataFrame | None = None,
               spec: ReportSpec = DEFAULT_SPEC, day: dt.date | None = None,
               log_counts: DataFrame | None = None) -> DataFrame:
    """All eighteen metrics for every day of ``spine``; 0 where nothing qualifies.

    Each source is aggregated once per day. With a spine (the daily report's
    one day) the aggregates are joined onto it. Without one, the days are
    those on which any source has a row: the per-day aggregates, each one row
    per day, are stacked and grouped by day in one shuffle, so every source is
    read once and no spine is computed apart from them. total_compere is a
    running total over the days and total_user is one row joined to every day.
    ``log_counts`` replaces the log aggregate with precomputed ``(day,
    user_logined, dau)``.
    """
    t = inputs_tables
    sparse = [
        M.show_stats(t.live_histories, spec, day),
        M.game_stats(t.game_bonus_stats, spec, day),
        M.gift_stats(t.income_log, spec, day),
        M.user_stats(t.users, spec, day),
        M.log_stats(log, spec, day) if log_counts is None else log_counts,
        M.payment_stats(t.payment_history, spec, day),
        M.interactive_stats(t.live_histories, t.game_bonus_stats, spec, day),
    ]
    if spine is None:
        joined = _all_days(sparse, M.host_first_day_counts(t.live_histories))
    else:
        per_day = _merge_days([*sparse, M.host_counts(t.live_histories, spine, day)])
        # The spine is the report's days (one row for the daily report).
        joined = spine.select("day").distinct().join(per_day, "day", "left")
    users = M.total_user(t.users, t.device, spec)
    # total_user is one row: the join against it is constant size.
    joined = joined.join(F.broadcast(users), F.lit(True), "left")
    return joined.select(
        "day",
        *[F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name) for name, dtype in METRIC_COLUMNS],
    )


def _merge_days(parts: list[DataFrame]) -> DataFrame:
    """Stack per-day frames with disjoint columns and keep one row per non-null day, in one shuffle.

    Every input has at most one row per day, so the maximum of a column over
    a day's stacked rows is that input's value (null when it has none).
    """
    names = [c for p in parts for c in p.columns if c != "day"]
    names = list(dict.fromkeys(names))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.where(F.col("day").isNotNull()).groupBy("day").agg(*[F.max(c).alias(c) for c in names])


def _all_days(sparse: list[DataFrame], first_counts: DataFrame) -> DataFrame:
    """Per-day aggregates merged into one row per day with data.

    ``first_counts`` (rooms' first days) feeds the running host total but
    adds no day of its own.
    """
    per_day = _merge_days([s.withColumn("_has_data", F.lit(True)) for s in sparse] + [first_counts])
    totals = running_total(per_day, "new_rooms", "total_compere")
    return totals.where(F.col("_has_data")).withColumn("new_compere", F.coalesce("new_groups", F.lit(0)).cast("long"))


def _log(inputs: Inputs, lines: DataFrame, quarantine: str | None) -> DataFrame:
    """The valid log of the lines; with a quarantine path, bad lines are stored there from the same parse."""
    return L.parse_apart(lines.sparkSession, lines, quarantine) if quarantine else L.valid_log(lines)


def daily_report_rows(inputs: Inputs, day: dt.date, spec: ReportSpec = DEFAULT_SPEC, update_time=None,
                      quarantine: str | None = None) -> DataFrame:
    """The daily_statistics row of one day, reading only the log files chosen for the day."""
    spark = inputs.tables.live_histories.sparkSession
    listed = inputs.logs.files(names_for_day(day, spec.log_base_name))
    files = day_files(listed, day, spec.log_base_name).select("host", "file")
    log = _log(inputs, inputs.logs.lines_of(files), quarantine).where(F.col("log_date") == F.lit(day))
    spine = spark.createDataFrame([(day,)], "day date")
    return stamp(metrics_on(inputs.tables, log, spine, spec, day), update_time, spec)


def daily_report(inputs: Inputs, target: str, processing_time: dt.datetime | None = None,
                 spec: ReportSpec = DEFAULT_SPEC, now: dt.datetime | None = None, update_time=None,
                 quarantine: str | None = None) -> DataFrame:
    """Compute the eighteen metrics of the report day and upsert its row into ``target``.

    Log lines that cannot be parsed are stored in the table at ``quarantine``.

    A rerun of a day replaces all columns of that day's row and leaves other
    days untouched. Returns the stored row.
    """
    spark = inputs.tables.live_histories.sparkSession
    day = report_day(processing_time, now, spec)
    rows = daily_report_rows(inputs, day, spec, update_time, quarantine)
    stored = sinks.upsert_days(spark, rows, target)
    return stored.where(F.col("processing_date") == F.lit(day))


def rebuild_rows(inputs: Inputs, spec: ReportSpec = DEFAULT_SPEC, update_time=None,
                 quarantine: str | None = None) -> DataFrame:
    """Daily-report definitions for every day with data; logs count whatever file holds the line."""
    log = _log(inputs, inputs.logs.lines(), quarantine)
    return stamp(metrics_on(inputs.tables, log, None, spec), update_time, spec)


def report_rows_all_days(inputs: Inputs, spec: ReportSpec = DEFAULT_SPEC, update_time=None,
                         quarantine: str | None = None) -> DataFrame:
    """The daily report's row of every day with data, all days in one job.

    As in the daily report, a day's logins and active devices come only from
    the log files chosen for that day on each host. The log is parsed once:
    each valid line is flagged by whether its file is chosen for its own day,
    and every valid line still marks its day as one with data.
    """
    log = _log(inputs, inputs.logs.lines(), quarantine)
    # Reduce lines to distinct identities per file and day before the file
    # choice is joined: the choice needs only (host, file, day).
    ids = M.log_identities(log, spec, keep=("host", "file")).withColumnRenamed("day", "log_date").distinct()
    flagged = chosen_for_own_day(ids, inputs.logs.files(), spec.log_base_name)
    counts = flagged.groupBy(F.col("log_date").alias("day")).agg(
        F.count_distinct(F.when(F.col("chosen"), F.col("login"))).alias("user_logined"),
        F.count_distinct(F.when(F.col("chosen"), F.col("device"))).alias("dau"),
    )
    return stamp(metrics_on(inputs.tables, None, None, spec, log_counts=counts), update_time, spec)


def rebuild(inputs: Inputs, target: str, spec: ReportSpec = DEFAULT_SPEC, update_time=None,
            quarantine: str | None = None) -> DataFrame:
    """Upsert every day's daily-report row into ``target``; running it twice leaves the same rows."""
    spark = inputs.tables.live_histories.sparkSession
    return sinks.upsert_days(spark, rebuild_rows(inputs, spec, update_time, quarantine), target)


BACKFILL_NAMES = {
    "new": "new_compere", "active": "active_compere", "total": "total_compere",
    "recipient": "recipient", "presenter": "presenter", "vcy": "vcy_received", "vfc": "vfc_received",
    "reg": "user_registered", "login": "user_logined", "user": "user_recharged", "amount": "recharged_amount",
}


def backfill_rows(inputs: Inputs, spec: ReportSpec = DEFAULT_SPEC, update_time=None,
                  quarantine: str | None = None) -> DataFrame:
    """history_report stamped and named as daily_statistics columns; unreported metrics null."""
    t = inputs.tables
    log = _log(inputs, inputs.logs.lines(), quarantine)
    hist = H.history_report(t.live_histories, t.income_log, t.payment_history, log, spec)
    renamed = hist.select("day", *[F.col(k).alias(v) for k, v in BACKFILL_NAMES.items()])
    return sinks.conform(stamp(renamed, update_time, spec))


def backfill(inputs: Inputs, target: str, spec: ReportSpec = DEFAULT_SPEC, overwrite: bool = False,
             update_time=None, quarantine: str | None = None) -> DataFrame:
    """Store the history in ``target``; stored days stay unless ``overwrite``. Returns the rows written."""
    spark = inputs.tables.live_histories.sparkSession
    return sinks.append_new_days(spark, backfill_rows(inputs, spec, update_time, quarantine), target, overwrite)


__all__ = [
    "Inputs", "report_day", "stamp", "metrics_on", "daily_report_rows", "daily_report",
    "rebuild_rows", "rebuild", "backfill_rows", "backfill", "DAILY_STATISTICS_COLUMNS",
]
