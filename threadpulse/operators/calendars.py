"""Dense day series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.dates import to_date_value


def check_period(start, end) -> tuple[dt.date, dt.date]:
    """Parse and check a report period; a start after the end is an error."""
    first, last = to_date_value(start), to_date_value(end)
    if first > last:
        raise ValueError(f"period start {first} is after its end {last}")
    return first, last


def calendar_range(spark: SparkSession, start, end) -> DataFrame:
    """One row per date from start to end inclusive (``day``)."""
    first, last = check_period(start, end)
    n_days = (last - first).days + 1
    return spark.range(0, n_days, numPartitions=1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))


def calendar_between(bounds: DataFrame, lo: str = "first_day", hi: str = "last_day") -> DataFrame:
    """Expand a one-row frame of bounds into every date between them.

    NULL bounds (no data) give no rows.
    """
    return (bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull())
            .select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias("day")))
