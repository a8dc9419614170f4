"""Give each event to one show of its room: the one it falls into, or one that closed shortly before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showstats.operators.intervals import events_inside, in_buckets, time_bucket


def credited(events: DataFrame, shows: DataFrame, room: str, at: str, grace_minutes: int = 30,
             bucket_hours: int = 1) -> DataFrame:
    """Add ``show_start`` and ``show_close`` to every event row; null where no show qualifies.

    Of the shows around an event, bounds included, the latest to start wins,
    then the latest to close. Otherwise the latest to close before the event
    wins, then the latest to start, if that was at most ``grace_minutes``
    earlier.

    Shows and events of a room and time bucket are read once in time order, and
    no pairs are formed: the last show to start either holds the event, or every
    show is over and the last to close is the one. Only events left in between,
    inside a longer show after a shorter one has ended, are looked up by an
    interval join. Buckets keep a busy room from meeting in one task.
    """
    span = ["start_time", "close_time"]
    held = shows.select(F.col("rid").alias("_room"), *span).dropna().where("close_time >= start_time").distinct()
    grace = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(grace_minutes))
    known = F.col(room).isNotNull() & F.col(at).isNotNull()
    rows = events.select(F.struct(*events.columns).alias("_event"), F.col(room).alias("_room"), F.col(at).alias("_at")).where(known)
    rows = rows.withColumn("_b", time_bucket("_at", bucket_hours))
    reach = in_buckets(held.withColumn("_until", F.col("close_time") + grace), "_room", "start_time", "_until", rows.select("_room", "_b"), bucket_hours)

    both = reach.select("_room", "_b", F.col("start_time").alias("_at"), *span).unionByName(rows, allowMissingColumns=True)
    so_far = Window.partitionBy("_room", "_b").orderBy("_at", F.col("_event").isNotNull(), "close_time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    show = F.when(F.col("start_time").isNotNull(), F.struct(*span))
    over = F.when(F.col("start_time").isNotNull(), F.struct("close_time", "start_time"))
    ordered = both.select("*", F.last(show, ignorenulls=True).over(so_far).alias("_last"), F.max(over).over(so_far).alias("_over"))
    recent = F.when(F.col("_over.close_time") + grace >= F.col("_at"), F.struct("_over.start_time", "_over.close_time"))
    found = ordered.where("_event is not null").select(
        "_event", "_room", "_at",
        F.when(F.col("_last.close_time") >= F.col("_at"), F.col("_last")).when(F.col("_over.close_time") < F.col("_at"), recent).alias("_show"),
        F.coalesce((F.col("_last.close_time") < F.col("_at")) & (F.col("_over.close_time") >= F.col("_at")), F.lit(False)).alias("_nested"),
    )
    between = found.where("_nested").select("_room", "_at").distinct()
    around = events_inside(held.withColumnRenamed("_room", "rid"), between, "_room", "_at", bucket_hours)
    longer = around.groupBy(F.col("rid").alias("_room"), "_at").agg(F.max(F.struct(*span)).alias("_longer"))
    chosen = found.join(longer, ["_room", "_at"], "left").select("_event.*", F.coalesce("_show", "_longer").alias("_show"))
    none = F.lit(None).cast("timestamp_ntz")
    return chosen.select(
        *events.columns, F.col("_show.start_time").alias("show_start"), F.col("_show.close_time").alias("show_close")
    ).union(events.where(~known).select("*", none, none))
