"""Relational database tables over JDBC: replace a table, read it back in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace the database table's contents with ``df`` (truncate keeps its definition)."""
    (df.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))


def read_table(spark: SparkSession, url: str, table: str, key: str = "id",
               partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read the table split into ``partitions`` ranges of ``key``, one query each.

    Bounds come from one MIN/MAX query pushed to the database; rows outside
    them (none) and NULL keys still land in the first or last range.
    """
    props = properties or {}
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=props).first())
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)


def round_trip(df: DataFrame, url: str, table: str, key: str = "id", partitions: int = 8,
               properties: dict | None = None) -> DataFrame:
    """Write ``df`` to the table, then return it read back by ranges of ``key``."""
    write_table(df, url, table, properties)
    back = read_table(df.sparkSession, url, table, key, partitions, properties)
    return back.select(*[F.col(c) for c in df.columns])
