"""Daily metrics that depart strongly from their own recent weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showstats.schemas import METRIC_COLUMNS, MONEY_SUM

#: Exact medians of money sums: the mean of two cents' worth needs more digits.
_EXACT = "decimal(32,4)"


def _median(values: Column) -> Column:
    """The middle of an ascending array, the mean of both middle values for an even number."""
    size = F.size(values)
    middle = lambda k: F.get(values, F.floor(k / 2).cast("int")).cast(_EXACT)
    return ((middle(size - 1) + middle(size)) / 2).cast(_EXACT)


def alerts(statistics: DataFrame, days: int = 28, times: int = 5, least: int = 7) -> DataFrame:
    """``(day, metric, value, expected, spread, alert)`` for each metric from its first day with a value on.

    expected is the median of the ``days`` before, and spread the median of
    their distances from it, so that single outliers move neither. A value more
    than ``times`` the spread away raises an alert. With fewer than ``least``
    earlier values all three are null. total_user is left out, as it is the same
    on every day. Windows hold one row per day.
    """
    names = [n for n, _ in METRIC_COLUMNS if n != "total_user"]
    value = lambda n: F.coalesce(F.col(n), F.lit(0)).cast(MONEY_SUM).alias("value")
    rows = statistics.select(
        F.col("processing_date").alias("day"), F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), value(n)) for n in names]))
    )
    begins = F.min(F.when(F.col("value") != 0, F.col("day"))).over(Window.partitionBy("metric"))
    rows = rows.withColumn("_begins", begins).where(F.col("day") >= F.col("_begins"))
    recent = Window.partitionBy("metric").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    based = rows.withColumn("_base", F.array_sort(F.collect_list("value").over(recent)))
    known = F.size("_base") >= least
    based = based.withColumn("expected", F.when(known, _median(F.col("_base"))))
    distances = F.array_sort(F.transform("_base", lambda x: F.abs(x - F.col("expected")).cast(_EXACT)))
    based = based.withColumn("spread", F.when(known, _median(distances)))
    alert = F.abs(F.col("value") - F.col("expected")) > F.col("spread") * times
    return based.select("day", "metric", "value", "expected", "spread", alert.alias("alert"))
