"""Dense, gap-free ids in a global order without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_dense_index(df: DataFrame, order: list[Column], start, name: str = "id",
                     num_partitions: int | None = None,
                     keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order``.

    Rows are range-partitioned on the order (sampled boundaries split a hot day
    or file across tasks) and sorted inside each partition; each row's position
    in its partition comes from ``monotonically_increasing_id``.  The tagged
    rows are checkpointed to reliable storage so positions never change on a
    retry, then a per-partition count (one row per partition) gives each
    partition's offset.  Rows equal in every order column are interchangeable.
    ``keep`` may store the tagged rows in another way that holds on a retry.
    """
    # Without an explicit count, adaptive execution may merge small neighbouring
    # ranges; merged partitions stay in range order, so positions remain exact.
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order)).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = keep(tagged) if keep else tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _SHIFT)
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _SHIFT)
    # offsets has one row per partition, so broadcasting it is always safe.
    return (tagged.withColumn("_pid", part)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(name, (start_col + F.col("_off") + local + F.lit(1)).cast("bigint"))
            .drop("_pid", "_off", "_mid"))


def log_order(prefix: list[str] | None = None) -> list[Column]:
    """The canonical log order: event time, then every other column, NULLs last."""
    cols = (prefix or []) + ["event_time", "action", "user_id", "target_type", "target_id", "success"]
    return [F.col(c).asc_nulls_last() for c in cols]
