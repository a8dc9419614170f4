"""First-seen and cumulative distinct counts.

Spark has no distinct window aggregate, so "distinct entities seen on or
before day d" is computed as: each entity's first day (one grouped
aggregate, combined map-side so a hot entity costs one row per task), then
the number of entities per first day, then a running sum over days. Only
the last step is a global window and it sees one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showstats.operators.calendar import running_total


def first_days(df: DataFrame, entity: str, day: str = "day", keep_null_entity: bool = False) -> DataFrame:
    """``(entity, first_day)``: each entity's earliest non-null day.

    With ``keep_null_entity`` the rows with a null entity form one group of
    their own, as SQL GROUP BY does; otherwise they are dropped.
    """
    rows = df.where(F.col(day).isNotNull())
    if not keep_null_entity:
        rows = rows.where(F.col(entity).isNotNull())
    return rows.groupBy(entity).agg(F.min(day).alias("first_day"))


def first_seen_count(df: DataFrame, entity: str, day: str = "day", out: str = "n",
                     keep_null_entity: bool = False) -> DataFrame:
    """``(day, out)``: the number of entities whose first day is that day."""
    return (
        first_days(df, entity, day, keep_null_entity)
        .groupBy(F.col("first_day").alias("day"))
        .agg(F.count(F.lit(1)).alias(out))
    )


def cumulative_distinct_count(df: DataFrame, entity: str, days: DataFrame, day: str = "day",
                              out: str = "n") -> DataFrame:
    """``(day, out)`` for each day of ``days``: distinct non-null entities seen on or before it.

    ``days`` is a one-column ``day`` frame (a spine or the distinct days).
    Days before any entity get 0; days after the last keep the total.
    """
    firsts = first_seen_count(df, entity, day, out="_new")
    keyed = days.select("day").distinct().join(firsts, "day", "full")
    totals = running_total(keyed, "_new", out)
    return totals.join(days.select("day").distinct(), "day", "left_semi").select("day", out)
