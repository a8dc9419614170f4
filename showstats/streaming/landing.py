"""Landed copies of streamed rows and small versioned state tables.

Each micro-batch is written under its batch id (``.../day=D/batch_id=N``)
with dynamic partition overwrite, so a batch that Spark replays after a
failure replaces exactly what its first attempt wrote: rows are never lost
and never counted twice. Day partitioning lets a recompute of some days read
only those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showstats.plans.sinks import read_or_empty


FILES_PER_DAY = 8


def land(rows: DataFrame, path: str, batch_id: int, day: str | None = "day") -> None:
    """Write a batch's rows under its batch id (and day), replacing an earlier attempt."""
    parts = [day, "batch_id"] if day else ["batch_id"]
    if day:
        # A day's rows go to a few tasks by a hash of the row, so that today's rows do not all meet in one.
        rows = rows.repartition(day, F.pmod(F.xxhash64(*rows.columns), F.lit(FILES_PER_DAY)))
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def landed_schema(schema: T.StructType, day: bool = True) -> T.StructType:
    fields = list(schema.fields)
    if day:
        fields.append(T.StructField("day", T.DateType()))
    fields.append(T.StructField("batch_id", T.LongType()))
    return T.StructType(fields)


def read_landed(spark: SparkSession, path: str, schema: T.StructType, day: bool = True) -> DataFrame:
    """All landed rows (empty with the right columns when nothing has landed)."""
    full = landed_schema(schema, day)
    stored = read_or_empty(spark, path, full)
    return spark.createDataFrame([], full) if stored is None else stored


def of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of the given days; ``days`` is one row per day, so it is broadcast."""
    return rows.join(F.broadcast(days.select("day").distinct()), "day", "left_semi")


def run_available(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, handler,
                  max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``source`` through ``handler`` and stop.

    The checkpoint records which files each batch took, so a later run picks
    up exactly the files that arrived since.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
