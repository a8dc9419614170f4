"""The six relational source tables, read with their declared types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showstats import schemas


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source table from Parquet with its declared schema.

    The declared schema keeps column types stable (timestamps without zone,
    money as decimal(18,2)) whatever the writer inferred, and lets the scan
    prune columns and push filters down.
    """
    schema = schemas.TABLES[name]
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class SourceTables:
    """The relational inputs of the reports."""

    live_histories: DataFrame
    game_bonus_stats: DataFrame
    income_log: DataFrame
    payment_history: DataFrame
    users: DataFrame
    device: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "SourceTables":
        """Read ``<root>/<table>.parquet`` for each of the six tables."""
        return cls(**{name: read_table(spark, f"{root}/{name}.parquet", name) for name in schemas.TABLES})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.TABLES}


def table_row_counts(tables: SourceTables) -> DataFrame:
    """One row per table: its name and the count of all its rows, nothing filtered."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.as_dict().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
