"""Synthetic forum tables of any size, built on the executors.

Rows come from ``spark.range`` and ``explode(sequence(...))``; every random
value is a hash of (seed, table, row key, field), so a seed gives the same
rows on any cluster.  Picks "uniform over a pool" index the pool's distinct
ids densely and join on a uniform index; a pool is broadcast only when its
counted size is small enough, otherwise picks and pool are shuffled by index.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.functions.dates import to_date_value, utc_midnight
from threadpulse.functions.random import chance, uniform_int
from threadpulse.operators.delete_cap import delete_cap_plan
from threadpulse.operators.ids import with_dense_index

MAX_BROADCAST_POOL = 100_000
SECONDS_PER_DAY = 86_400


def _epoch(start) -> int:
    return int(utc_midnight(to_date_value(start)).timestamp())


def _at(start_epoch: int, day: Column, hour: Column, minute: Column | None = None,
        second: Column | None = None) -> Column:
    total = F.lit(start_epoch) + day * SECONDS_PER_DAY + hour * 3600
    if minute is not None:
        total = total + minute * 60
    if second is not None:
        total = total + second
    return F.timestamp_seconds(total)


class Pool:
    """Distinct non-NULL ids of a table, densely indexed 0..size-1 for uniform picks."""

    def __init__(self, ids: DataFrame, column: str = "id"):
        distinct = ids.select(F.col(column).cast("bigint").alias("_value")) \
            .where(F.col("_value").isNotNull()).distinct()
        self.frame = with_dense_index(distinct, [F.col("_value")], -1, name="_idx")
        self.size = self.frame.count()
        if self.size == 0:
            raise ValueError("cannot pick from an empty pool")

    def pick(self, df: DataFrame, index: Column, out: str) -> DataFrame:
        pool = self.frame.select(F.col("_idx").alias(f"_{out}_idx"), F.col("_value").alias(out))
        # The size of the picks is unknown to the planner, so it must not broadcast them either.
        pool = F.broadcast(pool) if self.size <= MAX_BROADCAST_POOL else pool.hint("merge")
        return df.withColumn(f"_{out}_idx", index).join(pool, f"_{out}_idx", "left") \
            .drop(f"_{out}_idx")


def synth_users(spark: SparkSession, n: int, start, days: int, seed: int) -> DataFrame:
    """Accounts 1..n named ``user_<id>``, created at a random whole minute of the period."""
    start_epoch = _epoch(start)
    ids = spark.range(1, n + 1).select(F.col("id").cast("bigint"))
    key = F.col("id")
    return ids.select(
        "id", F.concat(F.lit("user_"), F.col("id").cast("string")).alias("username"),
        _at(start_epoch, uniform_int(seed, "users", "day", days, key),
            uniform_int(seed, "users", "hour", 24, key),
            uniform_int(seed, "users", "minute", 60, key)).alias("created_at"))


def synth_topics(users: DataFrame, start, days: int, seed: int, n: int = 200) -> DataFrame:
    """Topics 1..n by random authors from ``users``; a tenth flagged deleted."""
    spark = users.sparkSession
    start_epoch = _epoch(start)
    authors = Pool(users)
    key = F.col("id")
    base = spark.range(1, n + 1).select(F.col("id").cast("bigint"))
    picked = authors.pick(base, uniform_int(seed, "topics", "author", authors.size, key), "author")
    return picked.select(
        "id", F.concat(F.lit("Topic "), key.cast("string")).alias("title"),
        F.concat(F.lit("Content of topic "), key.cast("string")).alias("text"), "author",
        chance(seed, "topics", "deleted", 0.1, key).alias("deleted"),
        _at(start_epoch, uniform_int(seed, "topics", "day", days, key),
            uniform_int(seed, "topics", "hour", 24, key)).alias("created_at"))


def synth_messages(topics: DataFrame, users: DataFrame, start, days: int, seed: int,
                   n: int = 500) -> DataFrame:
    """Messages 1..n in random topics, half anonymous."""
    spark = users.sparkSession
    start_epoch = _epoch(start)
    topic_pool, author_pool = Pool(topics), Pool(users)
    key = F.col("id")
    base = spark.range(1, n + 1).select(F.col("id").cast("bigint"))
    base = topic_pool.pick(base, uniform_int(seed, "messages", "topic", topic_pool.size, key), "topic")
    base = author_pool.pick(base, uniform_int(seed, "messages", "author", author_pool.size, key),
                            "author")
    anonymous = chance(seed, "messages", "anonymous", 0.5, key)
    return base.select(
        "id", F.concat(F.lit("Message "), key.cast("string")).alias("text"), "topic",
        F.when(anonymous, F.lit(None).cast("bigint")).otherwise(F.col("author")).alias("author"),
        _at(start_epoch, uniform_int(seed, "messages", "day", days, key),
            uniform_int(seed, "messages", "hour", 24, key)).alias("created_at"))


def synth_logs(users: DataFrame, topics: DataFrame, messages: DataFrame, action_codes: list[int],
               start, days: int, seed: int, shards: int = 1) -> DataFrame:
    """An action log: per shard, day and action max(5, U{0..20}) attempts.

    Topic events succeed with probability 0.95 (a failure has no account);
    messages are anonymous half the time; first visits are anonymous; other
    actions have an account.  Delete attempts are then capped per shard by the
    topics alive that day, so no shard's day ends below zero topics.  The attempts
    are stored before that, so each pool is joined once.
    """
    spark = users.sparkSession
    start_epoch = _epoch(start)
    user_pool, topic_pool, message_pool = Pool(users), Pool(topics), Pool(messages)
    grid = spark.range(0, shards * days).select(
        (F.col("id") / days).cast("int").alias("shard"), (F.col("id") % days).cast("int").alias("d"))
    grid = grid.withColumn("action", F.explode(F.array(*[F.lit(int(c)) for c in action_codes])))
    count = F.greatest(F.lit(5), uniform_int(seed, "logs", "count", 21,
                                             F.col("shard"), F.col("d"), F.col("action")))
    events = grid.withColumn("k", F.explode(F.sequence(F.lit(1), count.cast("int"))))
    key = [F.col("shard"), F.col("d"), F.col("action"), F.col("k")]
    action = F.col("action")
    is_topic = action.isin(S.CREATE_TOPIC, S.DELETE_TOPIC)
    ok = chance(seed, "logs", "success", 0.95, *key)
    events = events.withColumns({
        "event_time": _at(start_epoch, F.col("d"), uniform_int(seed, "logs", "hour", 24, *key),
                          uniform_int(seed, "logs", "minute", 60, *key),
                          uniform_int(seed, "logs", "second", 60, *key)),
        "success": F.when(is_topic, ok).otherwise(F.lit(True)),
        "_anon": chance(seed, "logs", "anonymous", 0.5, *key),
    })
    events = user_pool.pick(events, uniform_int(seed, "logs", "user", user_pool.size, *key), "_user")
    events = topic_pool.pick(events, uniform_int(seed, "logs", "topic", topic_pool.size, *key), "_topic")
    events = message_pool.pick(events, uniform_int(seed, "logs", "message", message_pool.size, *key),
                               "_message")
    none = F.lit(None).cast("bigint")
    logs = events.select(
        "shard", "d", "k",
        action.alias("action"),
        F.when(is_topic, F.when(F.col("success"), F.col("_user")).otherwise(none))
        .when(action == S.WRITE_MESSAGE, F.when(F.col("_anon"), none).otherwise(F.col("_user")))
        .when(action == S.FIRST_VISIT, none)
        .otherwise(F.col("_user")).alias("user_id"),
        "event_time",
        F.when(is_topic, F.lit(S.TARGET_TOPIC))
        .when(action == S.WRITE_MESSAGE, F.lit(S.TARGET_MESSAGE)).cast("int").alias("target_type"),
        F.when(is_topic, F.col("_topic")).when(action == S.WRITE_MESSAGE, F.col("_message"))
        .otherwise(none).alias("target_id"),
        "success").checkpoint()
    topic_events = logs.where(is_topic).withColumn("day", F.date_add(F.lit(to_date_value(start)), F.col("d")))
    _, kept = delete_cap_plan(topic_events, stream="shard")
    kept_deletes = kept.where(F.col("action") == S.DELETE_TOPIC).select(*S.LOG_COLUMNS)
    return logs.where(action != S.DELETE_TOPIC).select(*S.LOG_COLUMNS).unionByName(kept_deletes)
