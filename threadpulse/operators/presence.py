"""How many accounts are online at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.functions.dates import MICROS_PER_DAY, utc_day, utc_midnight
from threadpulse.operators.asof import DAY, time_slot, with_latest
from threadpulse.operators.calendars import calendar_range, check_period

SLOT = dt.timedelta(minutes=15)


def accounts_online(logs: DataFrame, from_date, to_date, longest: dt.timedelta = dt.timedelta(hours=12)) -> DataFrame:
    """Per UTC date of the period the most accounts online at one instant, and the first such instant.

    A successful login puts an account online until its next login or logout, for
    ``longest`` at most.  Each visit adds one at its start and takes it away at its
    end.  These changes are summed up per instant, then in order within short
    slots of time; what earlier slots add up to comes from one row per slot, so
    no task sees all instants of a day.
    """
    first, last = check_period(from_date, to_date)
    spark = logs.sparkSession
    start, end = utc_midnight(first) - longest, utc_midnight(last) + DAY
    # Of a login and a logout at the same time the logout, with the greater code, counts.
    events = (logs.where(F.col("success") & F.col("action").isin(S.LOGIN, S.LOGOUT) & F.col("user_id").isNotNull()
                         & (F.col("event_time") > F.lit(start)) & (F.col("event_time") < F.lit(end)))
              .groupBy("user_id", F.unix_micros("event_time").alias("at")).agg(F.max("action").alias("action"))
              .withColumns({"back": -F.col("at"), "slot": time_slot(-F.col("at"), DAY)}))
    visits = with_latest(events, "user_id", "slot", ["back"], "at", "next", own=False).where(F.col("action") == S.LOGIN)
    ends = F.least("next", F.col("at") + longest // dt.timedelta(microseconds=1))
    changes = visits.select(F.inline(F.array(F.struct(F.col("at").alias("at"), F.lit(1).alias("change")),
                                             F.struct(ends.alias("at"), F.lit(-1).alias("change")))))
    midnights = calendar_range(spark, first, last).select((F.unix_date("day").cast("bigint") * MICROS_PER_DAY).alias("at"), F.lit(0).alias("change"))
    instants = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("slot", time_slot(F.col("at"), SLOT))
    inside = Window.partitionBy("slot").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = (instants.withColumn("online", F.sum("change").over(inside)).groupBy("slot")
             .agg(F.max(F.struct("online", (-F.col("at")).alias("back"))).alias("peak"), F.sum("change").alias("change")))
    # One row per slot of the period.
    before = F.coalesce(F.sum("change").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = (peaks.select((before + F.col("peak.online")).alias("online"), F.col("peak.back").alias("back"))
             .withColumn("at", F.timestamp_micros(-F.col("back"))).withColumn("day", utc_day("at"))
             .where(F.col("day").between(F.lit(first), F.lit(last))))
    return found.groupBy("day").agg(F.max(F.struct("online", "back")).alias("peak")).select(
        "day", F.col("peak.online").cast("bigint").alias("peak_accounts"), F.timestamp_micros(-F.col("peak.back")).alias("peak_at"))
