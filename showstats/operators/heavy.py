"""Values that make up more than a given share of a group's rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_values(rows: DataFrame, group: str, value: str, share: Decimal) -> tuple[DataFrame, DataFrame]:
    """Candidates ``(group, value)`` that hold every value above ``share``, and ``(group, total)`` row counts.

    Each task keeps a summary of bounded size per group, whatever the number of
    distinct values, and only summaries are shuffled and merged. A summary of m
    counters overstates a value by less than 4/m of the rows. With m well above
    8/share, fewer than 2/share values can seem to reach the share, so as many
    candidates miss none. They still have to be counted exactly.
    """
    most = int(2 / share)
    counters = 1 << (16 * most).bit_length()
    summary = rows.groupBy(group).agg(
        F.count("*").alias("total"), F.call_function("approx_top_k", F.col(value), F.lit(most), F.lit(counters)).alias("top")
    )
    found = summary.select(group, F.explode("top").alias("top")).select(group, F.col("top.item").alias(value)).where(F.col(value).isNotNull())
    return found, summary.select(group, "total")
