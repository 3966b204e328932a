"""The daily activity report and its two calendar joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.functions.dates import event_time_in_days
from threadpulse.operators.calendars import calendar_range, check_period
from threadpulse.operators.metrics import daily_stats, pct_or_zero
from threadpulse.operators.topics import topic_growth_series

# Per-day frames restricted to a period hold at most one row per day of it, so
# they may be broadcast when the period is no longer than this; longer periods
# fall back to a shuffle join planned by Spark.
MAX_BROADCAST_DAYS = 200_000


def _maybe_broadcast(df: DataFrame, n_days: int) -> DataFrame:
    return F.broadcast(df) if n_days <= MAX_BROADCAST_DAYS else df


def calendar_join_stats(logs: DataFrame, from_date, to_date) -> DataFrame:
    """The report's daily counts on every date of the period, zeros on quiet days.

    The period becomes a range predicate on the raw event time, so the Parquet
    scan skips row groups outside it; the aggregate then has at most one row per
    day of the period and is joined to the calendar by broadcast.
    """
    first, last = check_period(from_date, to_date)
    n_days = (last - first).days + 1
    spark = logs.sparkSession
    in_period = event_time_in_days("event_time", first, last)
    if "day" in logs.columns:
        # a log stored by day: the same period as a partition filter prunes folders
        in_period = in_period & F.col("day").between(F.lit(first), F.lit(last))
    stats = daily_stats(logs.where(in_period))
    zero = F.lit(0).cast("bigint")
    return (calendar_range(spark, first, last)
            .join(_maybe_broadcast(stats, n_days), "day", "left")
            .select("day",
                    F.coalesce("new_accounts", zero).alias("new_accounts"),
                    pct_or_zero(F.col("anon_messages"), F.col("total_messages"))
                    .alias("anon_messages_pct"),
                    F.coalesce("total_messages", zero).alias("total_messages"),
                    F.coalesce("new_topics", zero).alias("new_topics")))


def calendar_join_growth(calendar: DataFrame, growth: DataFrame) -> DataFrame:
    """Stored growth on every calendar date; 0.00 outside the series or where undefined.

    The growth series has one row per day of history; Spark's adaptive planner
    broadcasts it once its real size is known.
    """
    return (calendar.join(growth.select("day", "topic_growth_pct"), "day", "left")
            .select("day", F.coalesce("topic_growth_pct", F.lit(0).cast(S.PCT_TYPE))
                    .alias("topic_growth_pct")))


def daily_report(logs: DataFrame, from_date, to_date, growth: DataFrame | None = None) -> DataFrame:
    """One row per date of the period with the five report figures.

    ``growth`` is the stored growth series; without it the series is computed
    from the whole log (never only the period, since growth needs every earlier
    day's running total).
    """
    first, last = check_period(from_date, to_date)
    spark = logs.sparkSession
    if growth is None:
        growth = topic_growth_series(logs)
    stats = calendar_join_stats(logs, first, last)
    with_growth = calendar_join_growth(calendar_range(spark, first, last), growth)
    return (stats.join(with_growth, "day")
            .select(*S.REPORT_COLUMNS)
            .orderBy("day"))
