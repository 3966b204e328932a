"""The history of a table over successive full loads, as rows with a span of validity.

A store holds ``rows/load=<n>``: after the n-th load the rows valid since then or
longer (``is_open``), and those whose validity this load ended.  Rows closed by
earlier loads are never read or written again.  A load counts once it has its row
in ``loads``; one that stopped midway is repeated and replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.dates import to_date_value
from threadpulse.session import path_exists

LOADS = "load bigint, loaded_on date"


def read_loads(spark: SparkSession, store: str) -> list:
    """Number and date of each load, in order."""
    if not path_exists(spark, f"{store}/loads"):
        return []
    return sorted(tuple(r) for r in spark.read.schema(LOADS).parquet(f"{store}/loads").collect())


def add_load(table: DataFrame, key: str, loaded_on, store: str) -> None:
    """Add a full load of a table whose ``key`` is unique and not NULL.

    Loads are added in order of date.  Taking the last one again changes nothing.
    """
    spark, loaded_on = table.sparkSession, to_date_value(loaded_on)
    loads = read_loads(spark, store)
    number, last = loads[-1] if loads else (0, None)
    if last == loaded_on:
        return
    if last and last > loaded_on:
        raise ValueError(f"the load of {loaded_on} comes after that of {last}")
    columns = table.columns
    new = table.select(F.col(key).alias("_key"), F.struct(*columns).alias("_new"))
    if loads:
        old = (spark.read.parquet(f"{store}/rows/load={number}").where("is_open")
               .select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"), F.col("valid_from").alias("_since")))
        both = new.join(old, "_key", "full")
    else:
        both = new.withColumns({"_old": F.lit(None).cast(new.schema["_new"].dataType), "_since": F.lit(None).cast("date")})
    same = F.col("_new").eqNullSafe(F.col("_old"))
    today, never = F.lit(loaded_on), F.lit(None).cast("date")
    version = lambda row, since, until, is_open: F.struct(row.alias("row"), since.alias("valid_from"), until.alias("valid_to"), F.lit(is_open).alias("is_open"))
    kept = version(F.col("_new"), F.when(same, F.col("_since")).otherwise(today), never, True)
    ended = version(F.col("_old"), F.col("_since"), today, False)
    versions = F.array(F.when(F.col("_new").isNotNull(), kept), F.when(F.col("_old").isNotNull() & ~same, ended))
    (both.select(F.explode(F.array_compact(versions)).alias("v")).select("v.row.*", "v.valid_from", "v.valid_to", "v.is_open")
     .write.mode("overwrite").parquet(f"{store}/rows/load={number + 1}"))
    spark.createDataFrame([(number + 1, loaded_on)], LOADS).coalesce(1).write.mode("append").parquet(f"{store}/loads")


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """All rows ever loaded with ``valid_from`` and ``valid_to``, the dates of the first load with the row as it is and of the first without."""
    number = read_loads(spark, store)[-1][0]
    rows = spark.read.parquet(f"{store}/rows")
    return rows.where((F.col("load") <= number) & (~F.col("is_open") | (F.col("load") == number))).drop("is_open", "load")


def rebuild_load(spark: SparkSession, store: str, loaded_on) -> DataFrame:
    """The table as the load of that date brought it."""
    day = F.lit(to_date_value(loaded_on))
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    return read_history(spark, store).where(valid).drop("valid_from", "valid_to")
