"""Daily series: alignment on the day, zero fill and trimming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def align(series: list[DataFrame], day: str = "day") -> DataFrame:
    """Full outer alignment of daily series on the day; gaps stay null.

    Each series has one row per day, so every join here is between frames
    the size of the calendar.
    """
    return reduce(lambda a, b: a.join(b, day, "full"), series)


def zero_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace nulls in the given columns with zero of the column's type."""
    return df.select(*[
        F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])


def nth_day(df: DataFrame, n: int, day: str = "day", out: str = "start_day") -> DataFrame:
    """The n-th earliest distinct non-null day (1-based) as one row; no row when there are fewer days."""
    days = df.where(F.col(day).isNotNull()).select(F.col(day).alias(out)).distinct()
    return days.orderBy(out).offset(n - 1).limit(1)


def drop_first_day(df: DataFrame, day: str = "day") -> DataFrame:
    """Drop the rows of the earliest day of a series."""
    # A series has one row per day, so one task can hold it; the source is read once.
    first = F.min(day).over(Window.partitionBy())
    return df.withColumn("_first", first).where(F.col(day) > F.col("_first")).drop("_first")
