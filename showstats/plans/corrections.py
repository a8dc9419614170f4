"""``daily_statistics`` that stays right when counted source rows are corrected or deleted.

A distinct count can't be lowered from the number alone: a host's last show of a day
may be gone, or only one of several. So a ledger keeps how often each entity occurs
per day. A correction adds its own rows to the ledger, with -1 for each row that is
gone, and only the days it touches are counted again. Hosts' first days, which may
move, come from the ledger too.

Shows, gifts and top-ups can be corrected. Each correction has a number, under which
its ledger rows are stored, so one that arrives twice counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showstats.functions.days import day_of, epoch_to_day
from showstats.operators.intervals import flag_shows_with_game
from showstats.plans import logs as L
from showstats.plans import metrics as M
from showstats.plans import sinks
from showstats.plans.reports import Inputs, metrics_on, stamp
from showstats.schemas import METRIC_COLUMNS, MONEY_SUM
from showstats.spec import DEFAULT_SPEC, ReportSpec
from showstats.streaming.landing import land, read_landed

#: kind is what is counted, entity whose rows they are, n their number and amount a sum over them.
LEDGER = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("kind", T.StringType()), T.StructField("entity", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("amount", MONEY_SUM),
])
#: Metrics that corrections can change, apart from the hosts' totals.
_RECOUNTED = [
    "active_compere", "normal_show", "paid_show", "interactive_show", "recipient", "presenter", "vcy_received", "vfc_received",
    "user_recharged", "recharged_amount",
]


def _entry(kind: str, entity: F.Column | None = None, amount: F.Column | None = None) -> F.Column:
    """What one source row adds to the ledger."""
    return F.struct(
        F.lit(kind).alias("kind"), (F.lit(None) if entity is None else entity).cast("string").alias("entity"),
        F.coalesce(F.lit(0) if amount is None else amount, F.lit(0)).cast(MONEY_SUM).alias("amount"),
    )


def _ledger_rows(rows: DataFrame, at: str, sign: int, entries: list[F.Column]) -> DataFrame:
    dated = rows.where(F.col(at).isNotNull()).select(day_of(at).alias("day"), F.inline(F.array_compact(F.array(*entries))))
    return dated.select("day", "kind", "entity", F.lit(sign).cast("long").alias("n"), (F.col("amount") * sign).cast(MONEY_SUM).alias("amount"))


class CorrectedStatistics:
    """A ``daily_statistics`` table and its ledger under ``state``."""

    def __init__(self, spark: SparkSession, state: str, spec: ReportSpec = DEFAULT_SPEC):
        self.spark, self.state, self.spec = spark, state.rstrip("/"), spec
        self.table = f"{self.state}/daily_statistics"

    def result(self) -> DataFrame:
        return sinks.read_daily_statistics(self.spark, self.table)

    def start(self, inputs: Inputs) -> None:
        """Store the daily report's row of every day and open the ledger."""
        log = L.parse_apart(self.spark, inputs.logs.lines(), f"{self.state}/quarantine")
        sinks.upsert_days(self.spark, stamp(metrics_on(inputs.tables, log, None, self.spec), None, self.spec), self.table)
        t = inputs.tables
        # Days with rows of other sources keep their row whatever is corrected.
        others = [log.select(F.col("log_date").alias("day")), t.game_bonus_stats.select(day_of("game_start").alias("day")),
                  t.users.select(epoch_to_day("created", self.spec.offset_seconds).alias("day"))]
        days = reduce(DataFrame.union, others).where("day is not null").distinct()
        rows = {n: getattr(t, n) for n in ("live_histories", "income_log", "payment_history")}
        marks = days.select("day", F.lit("other").alias("kind"), F.lit(None).cast("string").alias("entity"),
                            F.lit(1).cast("long").alias("n"), F.lit(0).cast(MONEY_SUM).alias("amount"))
        entries = self._entries(rows, t.game_bonus_stats, 1).unionByName(marks)
        self._land(entries, 0)

    def correct(self, number: int, removed: dict[str, DataFrame], added: dict[str, DataFrame], games: DataFrame) -> None:
        """Take in a correction: rows that no longer hold and rows that hold in their place, by table name.

        ``number``, from 1, is the correction's own. ``games`` are all game rounds. Rows of
        days whose metrics stay the same are not written again, and a day without any source row loses its own.
        """
        if number < 1:
            raise ValueError("corrections are numbered from 1")
        entries = self._entries(removed, games, -1).unionByName(self._entries(added, games, 1))
        self._land(entries, number)
        ledger = self._ledger()
        # At most one row per calendar day; as constants they let the scan skip all other days' row groups.
        touched = [r["day"] for r in ledger.where(F.col("batch_id") == number).select("day").distinct().collect()]
        # One row per day from here on, used several times.
        fresh = sinks.pinned(self._recounted(ledger.where(F.col("day").isin(touched)))).withColumn("_fresh", F.lit(True))
        firsts = sinks.pinned(M.first_day_counts(self._first_days()))

        stored = self.result().withColumnRenamed("processing_date", "day")
        names = [n for n, _ in METRIC_COLUMNS]
        old = stored.select("day", F.struct(*names).alias("_old"))
        both = sinks.pinned(old.join(fresh, "day", "full"))
        rows = both.where("_fresh is null or _rows > 0")
        hosts = M.host_counts_from_first_days(firsts, rows.select("day"))
        snapshot = stored.agg(F.max("total_user").alias("total_user"))  # the same on every day
        rows = rows.join(hosts, "day").join(F.broadcast(snapshot), F.lit(True))

        def value(name: str, kind: T.DataType) -> F.Column:
            if name in ("new_compere", "total_compere", "total_user"):
                found = F.col(name)
            elif name in _RECOUNTED:
                found = F.when(F.col("_fresh"), F.col(name)).otherwise(F.col(f"_old.{name}"))
            else:
                found = F.col(f"_old.{name}")
            return F.coalesce(found, F.lit(0)).cast(kind).alias(name)

        rows = rows.select("day", "_old", *[value(n, k) for n, k in METRIC_COLUMNS])
        changed = rows.where(~F.struct(*names).eqNullSafe(F.col("_old"))).drop("_old")
        emptied = both.where("_old is not null and _rows = 0").select("day")
        gone = sinks.retired(stamp(emptied, None, self.spec))
        sinks.upsert_days(self.spark, sinks.conform(stamp(changed, None, self.spec)).unionByName(gone), self.table)

    # ---- ledger ----------------------------------------------------------------

    def _land(self, entries: DataFrame, number: int) -> None:
        summed = entries.groupBy("day", "kind", "entity").agg(F.sum("n").alias("n"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
        ordered = summed.where("n != 0 or amount != 0").repartitionByRange("day", "kind", "entity").sortWithinPartitions("day")
        land(ordered.select(*LEDGER.fieldNames()), f"{self.state}/ledger", number, day=None)

    def _ledger(self) -> DataFrame:
        return read_landed(self.spark, f"{self.state}/ledger", LEDGER, day=False)

    def _entries(self, rows: dict[str, DataFrame], games: DataFrame, sign: int) -> DataFrame:
        """The ledger rows of source rows; sign is -1 for rows that are gone. Each source is read once."""
        found = [self.spark.createDataFrame([], LEDGER)]
        if "live_histories" in rows:
            shows = rows["live_histories"].where("start_time is not null")
            rooms = shows.select(F.col("rid").alias("room_id")).distinct()
            flagged = flag_shows_with_game(shows, games.join(rooms, "room_id", "left_semi"), self.spec.interval_bucket_hours)
            found.append(_ledger_rows(flagged, "start_time", sign, [
                _entry("host", F.col("rid")),
                F.when(F.col("type") == self.spec.normal_show_type, _entry("normal_show")),
                F.when(F.col("type") == self.spec.paid_show_type, _entry("paid_show")),
                # Shows of one room and start count together if one of them holds a round.
                F.when(F.col("rid").isNotNull(), _entry("start", F.concat_ws(" ", "start_time", "rid"), F.col("has_game").cast("int"))),
            ]))
        if "income_log" in rows:
            totals = zip(self.spec.currencies, ("vcy_received", "vfc_received"))
            found.append(_ledger_rows(rows["income_log"], "send_time", sign, [
                _entry("recipient", F.col("compere_id")), _entry("presenter", F.col("uuid")),
                *[F.when(F.col("money_type") == name, _entry(kind, amount=F.col("t_price"))) for name, kind in totals],
            ]))
        if "payment_history" in rows:
            found.append(_ledger_rows(rows["payment_history"], "complete_time", sign, [_entry("payer", F.col("uuid"), F.col("money"))]))
        return reduce(DataFrame.unionByName, found)

    def _recounted(self, ledger: DataFrame) -> DataFrame:
        """``(day, _rows, ...)``: source rows and corrected metrics of the ledger's days."""
        held = ledger.groupBy("day", "kind", "entity").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
        of = lambda kind: F.col("kind") == kind
        entities = lambda kind: F.count(F.when(of(kind) & F.col("entity").isNotNull() & (F.col("n") > 0), 1))
        total = lambda kind, column: F.coalesce(F.sum(F.when(of(kind), F.col(column))), F.lit(0))
        return held.groupBy("day").agg(
            F.sum("n").alias("_rows"),
            entities("host").alias("active_compere"), total("normal_show", "n").alias("normal_show"), total("paid_show", "n").alias("paid_show"),
            F.coalesce(F.sum(F.when(of("start") & (F.col("amount") > 0), F.col("n"))), F.lit(0)).alias("interactive_show"),
            entities("recipient").alias("recipient"), entities("presenter").alias("presenter"),
            total("vcy_received", "amount").alias("vcy_received"), total("vfc_received", "amount").alias("vfc_received"),
            entities("payer").alias("user_recharged"), total("payer", "amount").alias("recharged_amount"),
        )

    def _first_days(self) -> DataFrame:
        """``(rid, first_day)`` of every room that still has a show; shows without a room form one group."""
        days = self._ledger().where("kind = 'host'").groupBy("entity", "day").agg(F.sum("n").alias("n")).where("n > 0")
        return days.groupBy(F.col("entity").alias("rid")).agg(F.min("day").alias("first_day"))
