"""Streaming upkeep of per-day results.

Every job reads its sources as file streams and handles each micro-batch in
``foreachBatch``: the batch is landed under its batch id, then only the days
the batch touches are recomputed from everything landed for those days and
written back. Exact distinct counts, which streaming aggregation does not
offer, stay exact this way, late rows count for their own day, and a replayed
batch or a restart from the checkpoint neither loses nor double counts rows.

Where a row can change days other than its own (a late first show of a room
moves ``new_compere`` and ``total_compere`` on later days; a late round can
make an earlier show interactive), the affected days are derived as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showstats import schemas
from showstats.functions.days import day_of, epoch_to_day
from showstats.operators.intervals import flag_shows_with_game
from showstats.plans import logs as L
from showstats.plans import metrics as M
from showstats.plans import sinks
from showstats.plans.reports import stamp
from showstats.schemas import METRIC_COLUMNS
from showstats.spec import DEFAULT_SPEC, ReportSpec
from showstats.streaming.landing import land, of_days, read_landed, run_available

IDENTITIES = T.StructType([T.StructField("login", T.StringType()), T.StructField("device", T.StringType())])
FIRST_DAYS = T.StructType([T.StructField("rid", T.LongType()), T.StructField("first_day", T.DateType())])


def _result_schema(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns])


class RoomFirstDays:
    """Each room's first show day, kept as small versions: one per batch, holding the rooms it changed.

    The current first day of a room is the minimum over all versions. A
    version is computed from the versions before it only, so a replayed
    batch rewrites the same version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _versions(self) -> DataFrame:
        return read_landed(self.spark, self.path, FIRST_DAYS, day=False)

    def update(self, shows: DataFrame, batch_id: int) -> None:
        """Record rooms of a batch whose first day is new or earlier than known (null rid is one room)."""
        prior = (
            self._versions().where(F.col("batch_id") < batch_id)
            .groupBy("rid").agg(F.min("first_day").alias("known"))
        )
        batch = shows.groupBy("rid").agg(F.min("day").alias("first_day"))
        changed = batch.join(prior, batch["rid"].eqNullSafe(prior["rid"]), "left").where(
            prior["known"].isNull() | (batch["first_day"] < prior["known"])
        ).select(batch["rid"], batch["first_day"])
        land(changed, self.path, batch_id, day=None)

    def current(self) -> DataFrame:
        return self._versions().groupBy("rid").agg(F.min("first_day").alias("first_day"))


class _DailyStream:
    """Shared plumbing: a source folder, a checkpoint and a state folder."""

    schema: T.StructType

    def __init__(self, spark: SparkSession, state: str, spec: ReportSpec = DEFAULT_SPEC):
        self.spark, self.state, self.spec = spark, state.rstrip("/"), spec
        self.result_path = f"{self.state}/result"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file that has arrived in ``source`` since the last run."""
        run_available(self.spark, source, self.schema, f"{self.state}/checkpoint", self.process,
                      max_files_per_trigger)


class GiftTotals(_DailyStream):
    """Per-day gift recipients, senders and currency totals from the gift log as a stream."""

    schema = schemas.INCOME_LOG
    SCHEMA = _result_schema([("day", T.DateType()), ("recipient", T.LongType()), ("presenter", T.LongType()),
                             ("vcy_received", schemas.MONEY_SUM), ("vfc_received", schemas.MONEY_SUM)])

    def process(self, batch, batch_id):
        rows = batch.where(F.col("send_time").isNotNull()).withColumn("day", day_of("send_time"))
        landed = f"{self.state}/landed"
        land(rows, landed, batch_id)
        touched = rows.select("day").distinct()
        gifts = of_days(read_landed(self.spark, landed, self.schema), touched).drop("day", "batch_id")
        sinks.upsert_rows(self.spark, M.gift_stats(gifts, self.spec), self.result_path, ["day"], "day")

    def result(self) -> DataFrame:
        return sinks.read_rows(self.spark, self.result_path, self.SCHEMA)


class PaymentTotals(_DailyStream):
    """Per-day paying users and top-up amounts from payment history as a stream."""

    schema = schemas.PAYMENT_HISTORY
    SCHEMA = _result_schema([("day", T.DateType()), ("user_recharged", T.LongType()),
                             ("recharged_amount", schemas.MONEY_SUM)])

    def process(self, batch, batch_id):
        rows = batch.where(F.col("complete_time").isNotNull()).withColumn("day", day_of("complete_time"))
        landed = f"{self.state}/landed"
        land(rows, landed, batch_id)
        touched = rows.select("day").distinct()
        pays = of_days(read_landed(self.spark, landed, self.schema), touched).drop("day", "batch_id")
        sinks.upsert_rows(self.spark, M.payment_stats(pays, self.spec), self.result_path, ["day"], "day")

    def result(self) -> DataFrame:
        return sinks.read_rows(self.spark, self.result_path, self.SCHEMA)


class LogMetrics(_DailyStream):
    """Per-day logins and active devices from raw log lines as a stream; bad lines quarantined."""

    schema = schemas.ACCESS_LINES
    SCHEMA = _result_schema([("log_date", T.DateType()), ("user_logined", T.LongType()), ("dau", T.LongType())])

    def process(self, batch, batch_id):
        parsed = L.parse_lines(batch)
        bad = parsed.where(F.col("log_time").isNull()).select("host", "file", "line_no", "line")
        land(bad, f"{self.state}/quarantine", batch_id, day=None)
        good = parsed.where(F.col("log_time").isNotNull())
        # Only what the distinct counts need is kept: one row per day and identity pair.
        ids = M.log_identities(good, self.spec).distinct()
        landed = f"{self.state}/landed"
        land(ids, landed, batch_id)
        touched = ids.select("day").distinct()
        counts = M.identity_counts(of_days(read_landed(self.spark, landed, IDENTITIES), touched))
        sinks.upsert_rows(self.spark, counts.withColumnRenamed("day", "log_date"), self.result_path,
                          ["log_date"], "log_date")

    def quarantined(self) -> DataFrame:
        return read_landed(self.spark, f"{self.state}/quarantine", schemas.ACCESS_LINES, day=False).drop("batch_id")

    def result(self) -> DataFrame:
        return sinks.read_rows(self.spark, self.result_path, self.SCHEMA)


class ShowCounts(_DailyStream):
    """Per-day host and show counts from show history as a stream, first-seen and running totals included."""

    schema = schemas.LIVE_HISTORIES
    SCHEMA = _result_schema([("day", T.DateType())] + [(n, T.LongType()) for n in (
        "new_compere", "active_compere", "total_compere", "normal_show", "paid_show")])
    COLUMNS = SCHEMA.fieldNames()

    def __init__(self, spark, state, spec=DEFAULT_SPEC):
        super().__init__(spark, state, spec)
        self.rooms = RoomFirstDays(spark, f"{self.state}/rooms")

    def process(self, batch, batch_id):
        rows = batch.where(F.col("start_time").isNotNull()).withColumn("day", day_of("start_time"))
        landed = f"{self.state}/landed"
        land(rows, landed, batch_id)
        self.rooms.update(rows, batch_id)
        touched = rows.select("day").distinct()
        shows = of_days(read_landed(self.spark, landed, self.schema), touched).drop("day", "batch_id")
        fresh = M.show_stats(shows, self.spec)
        per_day = fresh
        old = sinks.read_rows(self.spark, self.result_path, self.SCHEMA)
        if old is not None:
            old = old.select("day", "active_compere", "normal_show", "paid_show")
            per_day = fresh.unionByName(old.join(F.broadcast(touched), "day", "left_anti"))
        # New and running host counts move on any day after a late first show,
        # so they are recomputed for every day from the rooms' first days.
        hosts = M.host_counts_from_first_days(M.first_day_counts(self.rooms.current()), per_day.select("day"))
        rows = per_day.join(hosts, "day").select(*self.COLUMNS)
        sinks.upsert_rows(self.spark, rows, self.result_path, ["day"], "day")

    def result(self) -> DataFrame:
        return sinks.read_rows(self.spark, self.result_path, self.SCHEMA)


class DailyStatisticsRefresh:
    """Keeps ``daily_statistics`` current as source rows and log lines arrive.

    Sources are read as file streams unioned into one query with one
    checkpoint; devices are a static table. After each batch the days it
    touches are recomputed from everything landed, ``new_compere`` and
    ``total_compere`` are recomputed for all days from the rooms' first days,
    and ``total_user`` is the snapshot at that batch on every row.
    """

    STREAMED = ("live_histories", "game_bonus_stats", "income_log", "payment_history", "users", "access_lines")

    def __init__(self, spark: SparkSession, state: str, device: DataFrame, spec: ReportSpec = DEFAULT_SPEC):
        self.spark, self.state, self.device, self.spec = spark, state.rstrip("/"), device, spec
        self.table = f"{self.state}/daily_statistics"
        self.rooms = RoomFirstDays(spark, f"{self.state}/rooms")

    def _landed(self, name: str) -> DataFrame:
        schema = IDENTITIES if name == "access_lines" else schemas.TABLES[name]
        return read_landed(self.spark, f"{self.state}/landed/{name}", schema)

    def _prepare(self, name: str, batch: DataFrame) -> DataFrame:
        if name == "live_histories":
            return batch.where(F.col("start_time").isNotNull()).withColumn("day", day_of("start_time"))
        if name == "game_bonus_stats":
            return batch.where(F.col("game_start").isNotNull()).withColumn("day", day_of("game_start"))
        if name == "income_log":
            return batch.where(F.col("send_time").isNotNull()).withColumn("day", day_of("send_time"))
        if name == "payment_history":
            return batch.where(F.col("complete_time").isNotNull()).withColumn("day", day_of("complete_time"))
        if name == "users":
            # Accounts without a creation time still count in total_user.
            return batch.withColumn("day", epoch_to_day("created", self.spec.offset_seconds))
        raise ValueError(name)

    def _land_source(self, name: str, batch: DataFrame, batch_id: int) -> DataFrame:
        """Land one source's rows of a batch; returns the days they touch."""
        if name == "access_lines":
            parsed = L.parse_lines(batch)
            bad = parsed.where(F.col("log_time").isNull()).select("host", "file", "line_no", "line")
            land(bad, f"{self.state}/quarantine", batch_id, day=None)
            rows = M.log_identities(parsed.where(F.col("log_time").isNotNull()), self.spec).distinct()
        else:
            rows = self._prepare(name, batch)
        land(rows, f"{self.state}/landed/{name}", batch_id)
        touched = rows.where(F.col("day").isNotNull()).select("day").distinct()
        if name == "live_histories":
            self.rooms.update(rows, batch_id)
        if name == "game_bonus_stats":
            touched = touched.unionByName(self._days_of_shows_holding(rows)).distinct()
        return touched

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Land every source's rows of the batch, then recompute the days they touch once."""
        parts = []
        # Shows land first, so rounds of the same batch find the shows around them.
        for name in self.STREAMED:
            if name in batch.columns:
                rows = batch.where(F.col("source") == F.lit(name)).select(f"{name}.*")
                parts.append(self._land_source(name, rows, batch_id))
        touched = reduce(lambda a, b: a.unionByName(b), parts).distinct()
        # One row per calendar day touched: bounded by the calendar, held as a
        # local frame so the batch is not read again for every use.
        days = [r["day"] for r in touched.collect()]
        if days:
            self.refresh(self.spark.createDataFrame([(d,) for d in days], "day date"))

    def _days_of_shows_holding(self, games: DataFrame) -> DataFrame:
        """Start days of landed shows that contain one of the given rounds."""
        rooms = games.select(F.col("room_id").alias("rid")).where(F.col("rid").isNotNull()).distinct()
        shows = self._landed("live_histories").join(rooms, "rid", "left_semi").drop("day", "batch_id")
        flagged = flag_shows_with_game(shows, games.drop("day"), self.spec.interval_bucket_hours)
        return flagged.where("has_game").select(day_of("start_time").alias("day"))

    def refresh(self, touched: DataFrame) -> None:
        """Recompute the touched days and the all-day counts, then rewrite the (small) table."""
        shows = self._landed("live_histories")
        games = self._landed("game_bonus_stats")
        spec = self.spec

        def only(df):
            return of_days(df, touched).drop("day", "batch_id")

        sparse = [
            M.show_stats(only(shows), spec),
            M.interactive_stats(only(shows), games.drop("day", "batch_id"), spec),
            M.game_stats(only(games), spec),
            M.gift_stats(only(self._landed("income_log")), spec),
            M.user_stats(only(self._landed("users")), spec),
            M.identity_counts(of_days(self._landed("access_lines"), touched)),
            M.payment_stats(only(self._landed("payment_history")), spec),
        ]
        per_day_cols = [n for n, _ in METRIC_COLUMNS if n not in ("new_compere", "total_compere", "total_user")]
        fresh = reduce(lambda a, b: a.join(b, "day", "left"), sparse, touched.select("day"))
        fresh = fresh.select("day", *[
            F.coalesce(F.col(n), F.lit(0).cast(t)).alias(n) for n, t in METRIC_COLUMNS if n in per_day_cols
        ])
        per_day = fresh
        stored = sinks.read_rows(self.spark, self.table, schemas.DAILY_STATISTICS)
        if stored is not None:
            old = stored.select(F.col("processing_date").alias("day"), *per_day_cols)
            per_day = fresh.unionByName(old.join(F.broadcast(touched), "day", "left_anti"))
        hosts = M.host_counts_from_first_days(M.first_day_counts(self.rooms.current()), per_day.select("day"))
        users = M.total_user(self._landed("users").drop("day", "batch_id"), self.device, spec)
        rows = per_day.join(hosts, "day").join(F.broadcast(users), F.lit(True), "left")
        rows = rows.select("day", *[F.coalesce(F.col(n), F.lit(0).cast(t)).alias(n) for n, t in METRIC_COLUMNS])
        sinks.upsert_days(self.spark, stamp(rows, None, spec), self.table)

    def stream(self, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
        """All source streams as one: a ``source`` tag and one struct column per source.

        Each source keeps its own file stream; the union lets one micro-batch
        carry rows of every source, so the touched days are recomputed once
        per batch. Selecting one source back out of a batch prunes the other
        branches of the union.
        """
        names = [n for n in self.STREAMED if n in sources]
        types = {n: schemas.ACCESS_LINES if n == "access_lines" else schemas.TABLES[n] for n in names}
        frames = []
        for name in names:
            reader = self.spark.readStream.schema(types[name])
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
            df = reader.parquet(sources[name])
            frames.append(df.select(F.lit(name).alias("source"), *[
                (F.struct(*[F.col(c) for c in types[n].fieldNames()]) if n == name
                 else F.lit(None).cast(types[n])).alias(n)
                for n in names
            ]))
        return reduce(lambda a, b: a.unionByName(b), frames)

    def run(self, sources: dict[str, str], max_files_per_trigger: int | None = None) -> None:
        """Process what has arrived in the source folders since the last run, then stop."""
        query = (
            self.stream(sources, max_files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.state}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def result(self) -> DataFrame:
        return sinks.read_daily_statistics(self.spark, self.table)

    def quarantined(self) -> DataFrame:
        return read_landed(self.spark, f"{self.state}/quarantine", schemas.ACCESS_LINES, day=False).drop("batch_id")


__all__ = ["GiftTotals", "PaymentTotals", "LogMetrics", "ShowCounts", "DailyStatisticsRefresh", "RoomFirstDays"]
