"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showstats.session import work_path


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write df under the shared checkpoint folder and read it back.

    The result no longer depends on df's lineage, survives the loss of
    executors, and is computed once however often it is read.
    """
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
