"""Small per-day result tables such as ``daily_statistics``: upsert by key and append of new days.

A per-day table holds one row per day, a few hundred rows a year, so it is
stored in monthly partitions (``month``, the first day of the month) rather
than one tiny file per day. An upsert reads only the months its rows fall in,
replaces the stored rows with the same key, pins the merged rows in the shared
working folder, and writes those months back with
dynamic partition overwrite: every other month is untouched. Each write is one
Spark job whose files appear at job commit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from showstats.schemas import DAILY_STATISTICS, DAILY_STATISTICS_COLUMNS
from showstats.session import work_path

MONTH = "month"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a Parquet table, or None when nothing is stored at the path yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if not df.inputFiles():
            return None
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _with_month(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(MONTH, T.DateType())])


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored rows of a per-day table without its month column, or None."""
    stored = read_or_empty(spark, path, _with_month(schema))
    return None if stored is None else stored.select(*schema.fieldNames())


def _write_months(rows: DataFrame, path: str, day: str, mode: str) -> None:
    (
        rows.withColumn(MONTH, F.trunc(day, "month"))
        .repartition(MONTH)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path)
    )


def pinned(rows: DataFrame) -> DataFrame:
    """Rows computed once, however often they are used, and kept in the shared working folder.

    Unlike a checkpoint, a stored table is written in the pass that computes it, and has a size that Spark can plan with.
    """
    path = work_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def upsert_rows(spark: SparkSession, rows: DataFrame, path: str, key: list[str], day: str) -> DataFrame:
    """Insert rows, replacing stored rows with the same key; months without new rows stay as they are.

    Returns the rows as pinned for the write (the merged months).
    """
    schema = rows.schema
    merged = rows = pinned(rows)
    stored = read_rows(spark, path, schema)
    if stored is not None:
        # One row per month touched: the calendar bounds it.
        months = rows.select(F.trunc(day, "month").alias(MONTH)).distinct()
        kept = (
            stored.withColumn(MONTH, F.trunc(day, "month"))
            .join(F.broadcast(months), MONTH, "left_semi")
            .drop(MONTH)
            .join(rows.select(*key), key, "left_anti")
        )
        # Pinned before the write: evaluated afterwards it would read the
        # months it replaces.
        merged = pinned(rows.unionByName(kept))
    _write_months(merged, path, day, "overwrite")
    return merged


def conform(rows: DataFrame) -> DataFrame:
    """Select the table's columns by name, cast to the table's types; missing metrics are null."""
    have = set(rows.columns)
    return rows.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in DAILY_STATISTICS.fields
    ])


def retired(rows: DataFrame) -> DataFrame:
    """Rows that, once upserted, take their days out of the table.

    Partitions can only be replaced, not emptied, so such a day keeps a row
    without an update time, which readers leave out.
    """
    return conform(rows.select("id", "processing_date"))


def read_daily_statistics(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with its declared column order and types (empty when nothing is stored)."""
    stored = read_rows(spark, path, DAILY_STATISTICS)
    if stored is None:
        return spark.createDataFrame([], DAILY_STATISTICS)
    return stored.where("update_time is not null").select(*DAILY_STATISTICS_COLUMNS)


def upsert_days(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Insert each row, replacing every column of a stored row with the same id.

    Rows of other days are untouched. Upserting the same rows twice gives the
    same table as upserting them once. Returns the stored table.
    """
    upsert_rows(spark, conform(rows), path, ["id"], "processing_date")
    return read_daily_statistics(spark, path)


def append_new_days(spark: SparkSession, rows: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Append rows by column name, keeping every day already stored.

    A row whose id is stored already is skipped, so no id is ever stored
    twice; with ``overwrite`` set such rows replace the stored ones instead.
    Returns the rows that were written.
    """
    rows = conform(rows)
    if overwrite:
        # Pinned, so that what is returned is what was stored.
        rows = pinned(rows)
        upsert_rows(spark, rows, path, ["id"], "processing_date")
        return rows
    stored = read_rows(spark, path, DAILY_STATISTICS)
    if stored is not None:
        rows = rows.join(stored.where("update_time is not null").select("id"), "id", "left_anti")
    # Pin the rows before the write: evaluated again afterwards, the
    # anti join would see the new rows as stored ones.
    rows = pinned(rows)
    _write_months(rows, path, "processing_date", "append")
    return rows
