"""Row-level operators on the action log: UTC day, topic-event filter, classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.functions.dates import utc_day


def with_utc_day(logs: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Add ``day``, the UTC calendar date of the event (NULL for a NULL time)."""
    return logs.withColumn("day", utc_day(time_column))


def topic_event_predicate() -> Column:
    return F.col("action").isin(S.CREATE_TOPIC, S.DELETE_TOPIC)


def filter_topic_events(logs: DataFrame) -> DataFrame:
    """Keep create and delete topic events, failed ones included."""
    return logs.where(topic_event_predicate())


def _succeeded() -> Column:
    # A NULL success is not a success.
    return F.coalesce(F.col("success"), F.lit(False))


def event_flags() -> dict[str, Column]:
    """The five never-NULL flags the metrics are built from."""
    action = F.col("action")
    is_message = F.coalesce(action == S.WRITE_MESSAGE, F.lit(False))
    return {
        "is_register": F.coalesce(action == S.REGISTER, F.lit(False)),
        "is_message": is_message,
        "is_anon_message": is_message & F.col("user_id").isNull(),
        "is_topic_created": F.coalesce(action == S.CREATE_TOPIC, F.lit(False)) & _succeeded(),
        "is_topic_deleted": F.coalesce(action == S.DELETE_TOPIC, F.lit(False)) & _succeeded(),
    }


def classify_events(logs: DataFrame) -> DataFrame:
    """Mark registrations, messages, anonymous messages and successful topic changes."""
    return logs.withColumns(event_flags())
