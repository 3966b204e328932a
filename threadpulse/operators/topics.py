"""Topic balance over time: daily change, running total, previous total and growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.functions.dates import utc_day
from threadpulse.functions.numeric import exact_pct
from threadpulse.operators.asof import DAY, time_slot, with_latest
from threadpulse.operators.calendars import calendar_between
from threadpulse.operators.events import event_flags, filter_topic_events, with_utc_day


def _topic_events(logs: DataFrame) -> DataFrame:
    return with_utc_day(filter_topic_events(logs).where(F.col("event_time").isNotNull()))


def daily_topic_change(logs: DataFrame) -> DataFrame:
    """Successful creations minus successful deletions, per day with a topic event."""
    flags = event_flags()
    return (_topic_events(logs).groupBy("day")
            .agg((F.count_if(flags["is_topic_created"]) - F.count_if(flags["is_topic_deleted"]))
                 .alias("change")))


def topic_day_bounds(logs: DataFrame) -> DataFrame:
    """First and last UTC day with a topic event; one row, NULLs when there is none."""
    return bounds_of(daily_topic_change(logs))


def bounds_of(changes: DataFrame) -> DataFrame:
    return changes.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def calendar_from_data(logs: DataFrame) -> DataFrame:
    """Every date from the first to the last day with a topic event."""
    return calendar_between(topic_day_bounds(logs))


def gap_fill_topic_changes(logs: DataFrame) -> DataFrame:
    """Daily change on every date between the first and last topic event, 0 when quiet.

    Each day with events expands to itself plus the quiet days before the next
    event day, so the log is scanned once and no separate bounds are needed.
    The series has one row per event day, ordered by a window without a
    partition key: a bounded number of rows whatever the size of the log.
    """
    return fill_changes(daily_topic_change(logs))


def fill_changes(changes: DataFrame) -> DataFrame:
    """(day, change) on every date from the first to the last day of ``changes``."""
    following = F.lead("day").over(_by_day())
    last = F.coalesce(F.date_sub(following, 1), F.col("day"))
    return (changes.select("day", "change", last.alias("_last"))
            .select(F.explode(F.sequence("day", "_last")).alias("_d"), "day", "change")
            .select(F.col("_d").alias("day"),
                    F.when(F.col("_d") == F.col("day"), F.col("change"))
                    .otherwise(F.lit(0).cast("bigint")).alias("change")))


def _by_day():
    return Window.orderBy("day")


def with_running_total(changes: DataFrame) -> DataFrame:
    running = _by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn("total_topics", F.sum("change").over(running))


def with_previous_total(totals: DataFrame) -> DataFrame:
    return totals.withColumn("previous_total", F.lag("total_topics").over(_by_day()))


def with_growth_pct(totals: DataFrame) -> DataFrame:
    """100 * change / previous_total, NULL on the first day and when that total is 0."""
    return totals.withColumn("topic_growth_pct",
                             exact_pct(F.col("change"), F.col("previous_total")))


def running_topic_total(logs: DataFrame) -> DataFrame:
    return with_running_total(gap_fill_topic_changes(logs))


def previous_topic_total(logs: DataFrame) -> DataFrame:
    return with_previous_total(running_topic_total(logs))


def topic_growth_pct(logs: DataFrame) -> DataFrame:
    return with_growth_pct(previous_topic_total(logs)).select(
        "day", "change", "previous_total", "topic_growth_pct")


def topic_growth_series(logs: DataFrame) -> DataFrame:
    """(day, topic_growth_pct) over the whole history of the log."""
    return series_from_changes(daily_topic_change(logs))


def series_from_changes(changes: DataFrame) -> DataFrame:
    """(day, topic_growth_pct) from per-day changes (days with a topic event)."""
    totals = with_previous_total(with_running_total(fill_changes(changes)))
    return with_growth_pct(totals).select("day", "topic_growth_pct")


def topic_lifetimes(logs: DataFrame) -> DataFrame:
    """Per topic its first successful creation and deletion, and the UTC days between them.

    Topics come from the log alone; a time that the log lacks is NULL.
    """
    def first(action: int) -> Column:
        return F.min(F.when(F.col("action") == action, F.col("event_time")))

    events = logs.where(F.col("success") & F.col("action").isin(S.CREATE_TOPIC, S.DELETE_TOPIC) & (F.col("target_type") == S.TARGET_TOPIC)
                        & F.col("target_id").isNotNull() & F.col("event_time").isNotNull())
    times = events.groupBy(F.col("target_id").alias("topic_id")).agg(
        first(S.CREATE_TOPIC).alias("created_at"), first(S.DELETE_TOPIC).alias("deleted_at"))
    return times.withColumn("days_alive", F.datediff(utc_day("deleted_at"), utc_day("created_at")))


def message_topic_state(messages: DataFrame, logs: DataFrame) -> DataFrame:
    """Per message whether its topic was open, deleted or not yet created (``none``) when it was written, and since when.

    Of a creation and a deletion at the same time the deletion is the later one.
    """
    events = (logs.where(F.col("success") & F.col("action").isin(S.CREATE_TOPIC, S.DELETE_TOPIC) & (F.col("target_type") == S.TARGET_TOPIC)
                         & F.col("target_id").isNotNull() & F.col("event_time").isNotNull())
              .select(F.lit(None).cast("bigint").alias("id"), F.col("target_id").alias("topic"), F.col("event_time").alias("created_at"),
                      F.when(F.col("action") == S.CREATE_TOPIC, F.lit(0)).otherwise(F.lit(1)).alias("rank"),
                      F.struct(F.when(F.col("action") == S.CREATE_TOPIC, F.lit("open")).otherwise(F.lit("deleted")).alias("state"),
                               F.col("event_time").alias("since")).alias("event")))
    written = messages.where("id is not null").select("id", "topic", "created_at").dropDuplicates(["id"])
    rows = (written.withColumns({"rank": F.lit(2), "event": F.lit(None).cast(events.schema["event"].dataType)}).unionByName(events)
            .withColumn("slot", time_slot(F.unix_micros("created_at"), DAY)))
    found = with_latest(rows, "topic", "slot", ["created_at", "rank"], "event", "latest").where("id is not null")
    return found.select("id", "topic", "created_at", F.coalesce("latest.state", F.lit("none")).alias("state"), F.col("latest.since").alias("since"))
