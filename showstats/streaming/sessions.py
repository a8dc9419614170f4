"""User sessions from access log lines read as a stream.

A session is a run of one identity's requests without a longer silence. Each
micro-batch is reduced to the sessions within it, which are landed under the
batch's id: one row stands for all requests of a visit, and a replayed batch
replaces what its first attempt wrote. Sessions that continue in another batch,
or that a late line joins, are united when the result is read. No line is too
late, and nothing has to be held in the stream's state for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from showstats import schemas
from showstats.functions.logfields import identity
from showstats.plans import logs as L
from showstats.streaming.landing import land, read_landed, run_available

SESSIONS = T.StructType([
    T.StructField("identity", T.StringType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("requests", T.LongType()),
])


def sessions(rows: DataFrame, gap: Column) -> DataFrame:
    """Unite ``(identity, session_start, session_end, requests)`` rows that lie at most ``gap`` apart.

    Rows may overlap and come in any order. A window holds the rows of one
    identity, so callers reduce them first.
    """
    order = Window.partitionBy("identity").orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > before + gap, F.lit(True)).cast("int")
    numbered = rows.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("identity", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("requests").alias("requests")
    ).drop("_session")


class UserSessions:
    """Sessions of every identity in the access log, kept under ``state``; lines that can't be parsed are set apart."""

    def __init__(self, spark: SparkSession, state: str, gap_minutes: int = 30):
        self.spark, self.state = spark, state.rstrip("/")
        self.gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Land the sessions within one micro-batch."""
        parsed = L.parse_lines(batch).select(
            "host", "file", "line_no", "log_time", identity("remote_user").alias("identity"),
            F.when(F.col("log_time").isNull(), F.col("line")).alias("line"),
        ).persist(StorageLevel.DISK_ONLY)  # each line is parsed once for both tables
        bad = parsed.where("log_time is null").select("host", "file", "line_no", "line")
        land(bad, f"{self.state}/quarantine", batch_id, day=None)
        # One row per identity and second first, which also tames automated clients.
        times = parsed.where("log_time is not null and identity <> ''").groupBy("identity", "log_time").agg(F.count("*").alias("requests"))
        spans = times.select("identity", F.col("log_time").alias("session_start"), F.col("log_time").alias("session_end"), "requests")
        land(sessions(spans, self.gap), f"{self.state}/sessions", batch_id, day=None)
        parsed.unpersist()

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file that has arrived in ``source`` since the last run."""
        run_available(self.spark, source, schemas.ACCESS_LINES, f"{self.state}/checkpoint", self.process, max_files_per_trigger)

    def result(self) -> DataFrame:
        """``(identity, session_start, session_end, requests)`` of all lines so far."""
        return sessions(read_landed(self.spark, f"{self.state}/sessions", SESSIONS, day=False).drop("batch_id"), self.gap)

    def quarantined(self) -> DataFrame:
        return read_landed(self.spark, f"{self.state}/quarantine", schemas.ACCESS_LINES, day=False).drop("batch_id")
