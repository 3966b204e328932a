"""Daily counts of the report, all from the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.functions.numeric import exact_pct
from threadpulse.operators.events import event_flags, with_utc_day


def _dated(logs: DataFrame) -> DataFrame:
    return with_utc_day(logs.where(F.col("event_time").isNotNull()))


def daily_stats(logs: DataFrame) -> DataFrame:
    """new_accounts, anon_messages, total_messages and new_topics per UTC day.

    One pass, one grouping: a partial aggregate per task before the shuffle on
    day, and the distinct registration count shuffles (day, user) pairs only
    for registration rows.  Days with any log row get a row.
    """
    flags = event_flags()
    return (_dated(logs)
            .groupBy("day")
            .agg(F.count_distinct(F.when(F.col("action") == S.REGISTER, F.col("user_id")))
                  .alias("new_accounts"),
                 F.count_if(flags["is_anon_message"]).alias("anon_messages"),
                 F.count_if(flags["is_message"]).alias("total_messages"),
                 F.count_if(flags["is_topic_created"]).alias("new_topics")))


def daily_new_accounts(logs: DataFrame) -> DataFrame:
    return (_dated(logs).groupBy("day")
            .agg(F.count_distinct(F.when(F.col("action") == S.REGISTER, F.col("user_id")))
                 .alias("new_accounts")))


def approx_daily_new_accounts(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct registering accounts per day.

    The sketch is merged map-side, so no (day, user) pairs are shuffled; with
    rsd 0.01 the estimate stays well inside 5% and small counts are exact.
    """
    est = F.approx_count_distinct(
        F.when(F.col("action") == S.REGISTER, F.col("user_id")), rsd)
    return _dated(logs).groupBy("day").agg(est.cast("double").alias("approx_new_accounts"))


def _single_count(logs: DataFrame, flag: str, name: str) -> DataFrame:
    return _dated(logs).groupBy("day").agg(F.count_if(event_flags()[flag]).alias(name))


def daily_anon_messages(logs: DataFrame) -> DataFrame:
    return _single_count(logs, "is_anon_message", "anon_messages")


def daily_total_messages(logs: DataFrame) -> DataFrame:
    return _single_count(logs, "is_message", "total_messages")


def daily_new_topics(logs: DataFrame) -> DataFrame:
    return _single_count(logs, "is_topic_created", "new_topics")


def anon_messages_pct(logs: DataFrame) -> DataFrame:
    """Share of anonymous message events per day, 0.00 on days without messages."""
    flags = event_flags()
    counts = (_dated(logs).groupBy("day")
              .agg(F.count_if(flags["is_anon_message"]).alias("anon"),
                   F.count_if(flags["is_message"]).alias("total")))
    return counts.select("day", pct_or_zero(F.col("anon"), F.col("total"))
                         .alias("anon_messages_pct"))


def pct_or_zero(n, d):
    return F.coalesce(exact_pct(n, d), F.lit(0).cast(S.PCT_TYPE))
