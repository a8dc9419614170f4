"""Day spines: one row per calendar day of a range.

A spine has one row per day, so its size is bounded by the date span (about
365 rows a year), never by the data; joins against it are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_range(df: DataFrame, day_col: str = "day") -> DataFrame:
    """Every calendar day from the earliest to the latest non-null day of ``df``."""
    bounds = df.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))


def distinct_days(df: DataFrame, day_col: str = "day") -> DataFrame:
    """The distinct non-null days of ``df``."""
    return df.where(F.col(day_col).isNotNull()).select(F.col(day_col).alias("day")).distinct()


def fill_on_spine(spine: DataFrame, sparse: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Left-join per-day values onto a spine; a day without a value gets its default."""
    joined = spine.join(sparse, "day", "left")
    return joined.select(
        "day",
        *[F.coalesce(F.col(c), F.lit(v).cast(sparse.schema[c].dataType)).alias(c) for c, v in defaults.items()],
    )


def fill_gaps(per_day: DataFrame, *values: str) -> DataFrame:
    """Every day from the earliest to the latest of a per-day frame; days that it lacks get 0.

    Each day expands to those up to the next one, so the frame is computed once.
    The window holds one row per day.
    """
    known = per_day.where(F.col("day").isNotNull()).select("day", *values)
    following = F.lead("day").over(Window.orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), "day")
    days = known.withColumn("_until", until).select("*", F.explode(F.sequence("day", "_until")).alias("_each"))
    known_day, schema = F.col("_each") == F.col("day"), per_day.schema
    filled = [F.coalesce(F.when(known_day, F.col(v)), F.lit(0).cast(schema[v].dataType)).alias(v) for v in values]
    return days.select(F.col("_each").alias("day"), *filled)


def running_total(df: DataFrame, value: str, out: str, day_col: str = "day") -> DataFrame:
    """Add the running sum of ``value`` in day order.

    The window has no partition key, so it runs in one task; callers apply it
    to one row per day only.
    """
    w = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("long"))
