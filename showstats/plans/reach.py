"""Distinct active users of any range of days, from one small stored summary per day.

Exact distinct counts of several days can't be added up, and keeping all users per
day costs as much as the log. A HyperLogLog sketch of a day takes a few kilobytes,
and sketches unite without counting anybody twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showstats.plans import metrics as M
from showstats.plans import sinks
from showstats.spec import DEFAULT_SPEC, ReportSpec

#: A sketch has 2**SIZE registers, which puts the standard error near 0.8 %.
SIZE = 14
SCHEMA = "day date, users binary"


class DailyReach:
    """A table of one sketch of active users per day, kept at ``path``."""

    def __init__(self, spark: SparkSession, path: str, spec: ReportSpec = DEFAULT_SPEC):
        self.spark, self.path, self.spec = spark, path, spec
        self.schema = spark.createDataFrame([], SCHEMA).schema

    def stored(self) -> DataFrame:
        """``(day, users)``: each day's sketch."""
        rows = sinks.read_rows(self.spark, self.path, self.schema)
        return self.spark.createDataFrame([], self.schema) if rows is None else rows

    def add(self, log: DataFrame) -> None:
        """Unite the users of new log lines with their days' sketches; other days stay as they are.

        Lines that were added before change nothing.
        """
        fresh = M.log_identities(log, self.spec).groupBy("day").agg(F.hll_sketch_agg("device", F.lit(SIZE)).alias("users"))
        known = self.stored().withColumnRenamed("users", "known")
        both = fresh.join(known, "day", "left")
        united = F.when(F.col("known").isNull(), F.col("users")).otherwise(F.hll_union("users", "known"))
        sinks.upsert_rows(self.spark, both.select("day", united.alias("users")), self.path, ["day"], "day")

    def ranges(self) -> DataFrame:
        """``(first_day, last_day, users_estimate)`` of every range between two stored days.

        Ranges with the same first day grow day by day, so each one adds a
        single sketch to the one before it.
        """
        days = self.stored()
        firsts = days.select(F.col("day").alias("first_day"))
        pairs = firsts.join(days, F.col("first_day") <= F.col("day"))
        growing = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        estimate = F.hll_sketch_estimate(F.hll_union_agg("users").over(growing))
        return pairs.select("first_day", F.col("day").alias("last_day"), estimate.alias("users_estimate"))
