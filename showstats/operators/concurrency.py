"""The largest number of intervals that hold at the same moment, per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showstats.functions.days import wall_micros

_TICK_MINUTES = 5


def daily_peaks(intervals: DataFrame, entity: str, start: str, end: str, days: DataFrame) -> DataFrame:
    """``(day, peak, peak_time)`` for each of ``days``: most entities at one moment, and the earliest such moment.

    An interval holds from start (inclusive) to end (exclusive); overlapping
    intervals of one entity count once. Intervals are cut at midnight, joined per
    entity and day, and turned into steps of +1 and -1. Running totals have two
    levels, the steps within a few minutes and the totals of those, so that no
    task holds a whole day.
    """
    bounds = days.agg(F.min("day").alias("_from"), F.max("day").alias("_to"))  # one row
    held = intervals.where(F.col(entity).isNotNull() & (F.col(end) > F.col(start)))
    dated = held.join(F.broadcast(bounds), (F.to_date(end) >= F.col("_from")) & (F.to_date(start) <= F.col("_to")))
    touched = F.sequence(F.greatest(F.to_date(start), "_from"), F.least(F.to_date(end), "_to"))
    midnight = lambda day: F.col(day).cast("timestamp_ntz")
    pieces = dated.select(F.col(entity).alias("_entity"), start, end, F.explode(touched).alias("day")).withColumn("_next", F.date_add("day", 1))
    pieces = pieces.select(
        "_entity", "day", F.greatest(start, midnight("day")).alias("_start"), F.least(end, midnight("_next")).alias("_end")
    ).where("_start < _end").groupBy("_entity", "day", "_start").agg(F.max("_end").alias("_end"))

    earlier = Window.partitionBy("_entity", "day").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    # What an earlier interval of the entity covers already is left out.
    own = pieces.withColumn("_start", F.greatest("_start", F.max("_end").over(earlier))).where("_start < _end")
    steps = own.select("day", F.inline(F.array(
        F.struct(F.col("_start").alias("moment"), F.lit(1).alias("step")), F.struct(F.col("_end").alias("moment"), F.lit(-1).alias("step"))
    ))).groupBy("day", "moment").agg(F.sum("step").alias("step"))
    steps = steps.where(F.to_date("moment") == F.col("day"))

    tick = F.floor(wall_micros("moment") / (_TICK_MINUTES * 60_000_000))
    steps = steps.withColumn("_tick", tick)
    ticks = steps.groupBy("day", "_tick").agg(F.sum("step").alias("_sum"))
    before = Window.partitionBy("day").orderBy("_tick").rowsBetween(Window.unboundedPreceding, -1)
    ticks = ticks.select("day", "_tick", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("day", "_tick").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.withColumn("_here", F.sum("step").over(within)).join(ticks, ["day", "_tick"])
    best = F.max(F.struct((F.col("_before") + F.col("_here")).alias("peak"), (-wall_micros("moment")).alias("first"), "moment"))
    peaks = totals.groupBy("day").agg(best.alias("best")).select("day", "best.peak", F.col("best.moment").alias("peak_time"))
    return days.select("day").distinct().join(peaks, "day", "left").select("day", F.coalesce("peak", F.lit(0)).cast("long").alias("peak"), "peak_time")
