"""Activity views beyond the report: active accounts and busiest topics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.functions.dates import event_time_in_days, utc_day
from threadpulse.functions.numeric import exact_pct
from threadpulse.operators.calendars import calendar_range, check_period
from threadpulse.operators.events import with_utc_day

ROWS_PER_TASK = 1_000_000


def daily_active_accounts(logs: DataFrame) -> DataFrame:
    """Per UTC day with any dated log row: distinct accounts that acted and the
    number of rows made by an account (anonymous rows count in neither)."""
    dated = with_utc_day(logs.where(F.col("event_time").isNotNull()))
    return dated.groupBy("day").agg(
        F.count_distinct("user_id").alias("active_accounts"),
        F.count_if(F.col("user_id").isNotNull()).alias("account_actions"))


def top_topics_by_messages(logs: DataFrame, messages: DataFrame, from_date, to_date,
                           k: int = 20) -> DataFrame:
    """The k topics with the most message events in the period.

    Message events name a message; the message names its topic.  Messages are
    reduced to one row per id (repeated rows are copies) and joined on message
    id, which spreads evenly; the hot topic only meets the partial aggregate.
    Ties are broken by topic id.
    """
    first, last = check_period(from_date, to_date)
    events = (logs.where((F.col("action") == S.WRITE_MESSAGE) & (F.col("target_type") == S.TARGET_MESSAGE) & F.col("target_id").isNotNull()
                         & event_time_in_days("event_time", first, last))
              .groupBy(F.col("target_id").alias("message_id"))
              .agg(F.count(F.lit(1)).alias("n")))
    topics_of = (messages.where(F.col("id").isNotNull() & F.col("topic").isNotNull())
                 .select(F.col("id").alias("message_id"), "topic").dropDuplicates(["message_id"]))
    per_topic = (events.join(topics_of, "message_id")
                 .groupBy("topic").agg(F.sum("n").alias("message_events"),
                                       F.count(F.lit(1)).alias("messages_touched")))
    return per_topic.orderBy(F.col("message_events").desc(), F.col("topic")).limit(k)


def account_retention(logs: DataFrame) -> DataFrame:
    """Per UTC registration day: accounts registering that day and how many act
    again on a later day within 7 and within 30 days, NULL while the log doesn't
    cover all of these days.

    Registration and activity are reduced to distinct (account, day) rows; one
    window per account then finds, for each registration day, the next day the
    account was active.  The window holds one row per account and day, so even
    the busiest account is bounded by the calendar, and no registration is
    paired with every later action.
    """
    dated = with_utc_day(logs.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull()))
    regs = dated.where(F.col("action") == S.REGISTER).select("user_id", "day").distinct()
    active = dated.select("user_id", "day").distinct()
    marked = (regs.withColumn("_reg", F.lit(1))
              .unionByName(active.withColumn("_reg", F.lit(0))))
    later = Window.partitionBy("user_id").orderBy("day", "_reg") \
        .rowsBetween(1, Window.unboundedFollowing)
    nxt = marked.withColumn("_next", F.min(F.when(F.col("_reg") == 0, F.col("day"))).over(later)) \
        .where(F.col("_reg") == 1)
    last = logs.agg(F.max("event_time").alias("_t")).select(utc_day("_t")).first()[0]

    def within(n: int) -> Column:
        over = F.date_add("day", n) <= F.lit(last).cast("date")
        return F.when(F.first(over), F.count_if(F.col("_next") <= F.date_add("day", n)))

    counts = nxt.groupBy("day").agg(F.count(F.lit(1)).alias("new_accounts"),
                                    within(7).alias("retained_7d"),
                                    within(30).alias("retained_30d"))
    return counts.select("day", "new_accounts", "retained_7d", "retained_30d",
                         exact_pct(F.col("retained_7d"), F.col("new_accounts")).alias("retention_7d_pct"))


def active_accounts_in_days(logs: DataFrame, from_date, to_date, days: int = 30) -> DataFrame:
    """Per date of the period, the exact number of accounts active in the ``days`` dates that end with it.

    An account counts from each of its active dates until ``days`` later or, if that is
    sooner, its next active date.  These changes add up over the calendar, so an
    account is shuffled once per active date and never compared with other days.
    """
    first, last = check_period(from_date, to_date)
    active = (with_utc_day(logs.where(F.col("user_id").isNotNull() & event_time_in_days("event_time", first - dt.timedelta(days=days - 1), last)))
              .select("user_id", "day").distinct())
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = active.select("day", F.least(F.date_add("day", days), following).alias("until"))
    changes = (spans.select(F.inline(F.array(F.struct(F.col("day").alias("day"), F.lit(1).alias("change")),
                                             F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))))
               .groupBy(F.greatest("day", F.lit(first)).alias("day")).agg(F.sum("change").alias("change")))
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return calendar_range(logs.sparkSession, first, last).join(changes, "day", "left").select("day", running.cast("bigint").alias("active_accounts"))


def session_slots(logs: DataFrame, gap: dt.timedelta, n_rows: int = 0) -> DataFrame:
    """Per account and slot of the length of ``gap``: first and last action and their number.

    Actions in one slot always belong to the same visit.
    """
    at = F.unix_micros("event_time")
    actions = (logs.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
               .select("user_id", (at - F.pmod(at, F.lit(_micros(gap)))).alias("slot"), "event_time"))
    return (_dealt(actions, n_rows, "user_id", "slot").groupBy("user_id", "slot")
            .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n")))


def _micros(gap: dt.timedelta) -> int:
    return max(gap // dt.timedelta(microseconds=1), 1)


def _dealt(df: DataFrame, n_rows: int, *columns: str) -> DataFrame:
    """Rows with equal columns side by side, in more partitions for a larger table, so that no task needs more memory."""
    tasks = n_rows // ROWS_PER_TASK
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, *columns)
    return df.repartition(*columns)


def join_slots(slots: DataFrame, gap: dt.timedelta, n_rows: int = 0) -> DataFrame:
    """Visits made of slots that follow each other within ``gap``.

    A slot may come in several parts.  A visit ends where the account's next one
    starts, so its end and size are read off running totals of the sorted parts.
    """
    by_account = Window.partitionBy("user_id").orderBy("first")
    before = by_account.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_account.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pause = F.unix_micros("first") - F.unix_micros("_reached")
    starts = (_dealt(slots, n_rows, "user_id")
              .select("user_id", "first", F.max("last").over(before).alias("_reached"), F.sum("n").over(before).alias("_n"),
                      F.max("last").over(whole).alias("_last"), F.sum("n").over(whole).alias("_all"))
              .where(F.col("_reached").isNull() | (pause > gap // dt.timedelta(microseconds=1))))
    return starts.select(
        "user_id", F.col("first").alias("started_at"),
        F.coalesce(F.lead("_reached").over(by_account), "_last").alias("ended_at"),
        (F.coalesce(F.lead("_n").over(by_account), "_all") - F.coalesce("_n", F.lit(0))).alias("n_events"))


def account_sessions(logs: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Visits of each account: runs of actions that follow each other within ``gap``.

    Actions are first counted per slot, so even the busiest account has at most one row a slot.
    """
    n_rows = logs.count()
    return join_slots(session_slots(logs, gap, n_rows), gap, n_rows)
