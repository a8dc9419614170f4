"""Connected components of links that never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showstats.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """id and component (its smallest id) of every id that has a link.

    links has two columns of ids. In each round every id is tied to the
    smallest id around it, first from its larger, then from its smaller
    neighbours, until every id is tied to its component's smallest. The number
    of rounds grows with the logarithm of the longest chain, and no round holds
    more links than the first.
    """
    spark = links.sparkSession
    a, b = links.columns
    ties = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()
    ties = stored(spark, ties, "links")
    state = None
    while True:
        found = ties.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")), F.count_distinct("high")).first()
        if found == state or found[0] == found[2] and _is_star(ties):
            return ties.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                ties.select("low", "low").distinct()
            )
        state = found
        both = ties.union(ties.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        larger = larger.distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        ties = stored(spark, smaller.union(least.toDF("high", "low")).distinct(), "links")


def _is_star(ties: DataFrame) -> bool:
    """Whether no id is both tied to a smaller one and the smallest around others."""
    return ties.select(F.col("low").alias("high")).join(ties.select("high"), "high", "left_semi").isEmpty()
