"""As-of lookups: for each row the latest value of its key so far, without one task per key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)


def time_slot(micros: Column, length: dt.timedelta) -> Column:
    """The number of the time slot of ``length`` that an instant in microseconds lies in."""
    size = length // dt.timedelta(microseconds=1)
    return ((micros - F.pmod(micros, F.lit(size))) / size).cast("bigint")


def with_latest(rows: DataFrame, key: str, slot: str, order: list[str], value: str, name: str, own: bool = True) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of a row's ``key`` up to that row in ``order``.

    ``slot`` must never fall along ``order``.  Rows are ordered only within a key's
    slot, so the rows of a hot key spread over as many tasks as it has slots; what
    earlier slots hand on is found from one row per key and slot.  ``own`` says
    whether a row's own value counts.
    """
    inside = Window.partitionBy(key, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    earlier = Window.partitionBy(key).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value"))))
    handed_on = (rows.groupBy(key, slot).agg(last.alias("_last"))
                 .select(F.col(key).alias("_key"), F.col(slot).alias("_in"), F.last("_last._value", ignorenulls=True).over(earlier).alias("_before"))
                 .where("_before is not null"))
    found = rows.withColumn("_own", F.last(value, ignorenulls=True).over(inside))
    joined = found.join(handed_on, (found[key] == handed_on["_key"]) & (found[slot] == handed_on["_in"]), "left")
    return joined.withColumn(name, F.coalesce("_own", "_before")).drop("_own", "_key", "_in", "_before")
