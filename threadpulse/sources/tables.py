"""Reading the forum tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse import schema as S

FORUM_TABLES = ("users", "topics", "messages", "logs")
DICTIONARY_TABLES = ("action_type", "target_types")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, ``<tables_dir>/<name>.parquet``, with the declared column types."""
    df = spark.read.parquet(table_path(tables_dir, name))
    declared = S.TABLE_SCHEMAS.get(name)
    if declared is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def read_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "logs")
