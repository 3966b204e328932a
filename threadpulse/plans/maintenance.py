"""Deletes with the schema's referential rules, erasure and default filling.

Parquet tables cannot delete rows in place, so each operation writes new
versions of the changed tables to a new output folder (never over existing
data) and returns row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.operators.integrity import delete_blockers
from threadpulse.operators.joins import join_keys, key_set
from threadpulse.plans import report as R
from threadpulse.plans import snapshot as SN

class DeleteRefused(RuntimeError):
    """A delete would break a foreign key that does not cascade or set NULL."""


def _count(df: DataFrame, table: str, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(table).alias("table_name"), name)


def delete_topics_cascade(topics: DataFrame, messages: DataFrame, logs: DataFrame,
                          topic_ids: DataFrame, out_dir: str) -> DataFrame:
    """Remove the topics and their messages; the action log keeps its rows.

    Writes ``topics`` and ``messages`` under ``out_dir`` and returns
    (table_name, n_before, n_after) for topics, messages and logs.
    """
    ids, n_ids = key_set(topic_ids, "_tid")
    new_topics = join_keys(topics, "id", ids, n_ids, "left_anti")
    new_messages = join_keys(messages, "topic", ids, n_ids, "left_anti")
    out = out_dir.rstrip("/")
    new_topics.write.mode("errorifexists").parquet(f"{out}/topics")
    new_messages.write.mode("errorifexists").parquet(f"{out}/messages")
    spark = topics.sparkSession
    after = {"topics": spark.read.parquet(f"{out}/topics"),
             "messages": spark.read.parquet(f"{out}/messages"), "logs": logs}
    before = {"topics": topics, "messages": messages, "logs": logs}
    frames = [_count(before[t], t, "n_before").join(_count(after[t], t, "n_after"), "table_name")
              for t in ("topics", "messages", "logs")]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def _blank(df: DataFrame, column: str, ids: DataFrame, n_ids: int) -> DataFrame:
    """Set ``column`` to NULL where it names one of ``ids``."""
    joined = join_keys(df, column, ids, n_ids, "left")
    hit = F.col("_uid").isNotNull()
    return joined.withColumn(column, F.when(hit, F.lit(None).cast("bigint"))
                             .otherwise(F.col(column))).select(*df.columns)


def delete_users_set_null(users: DataFrame, topics: DataFrame, messages: DataFrame,
                          logs: DataFrame, user_ids: DataFrame, out_dir: str) -> DataFrame:
    """Remove accounts, blanking them in messages and logs; refuse if one authors a topic.

    Writes ``users``, ``messages`` and ``logs`` under ``out_dir`` and returns
    (table_name, n_after, n_set_null).
    """
    blockers = delete_blockers(topics, logs, user_ids)
    blocked = blockers.limit(1).collect()
    if blocked:
        raise DeleteRefused(f"account {blocked[0]['parent_id']} still authors "
                            f"{blocked[0]['n_blocking']} topic(s)")
    ids, n_ids = key_set(user_ids, "_uid")
    out = out_dir.rstrip("/")
    join_keys(users, "id", ids, n_ids, "left_anti") \
        .write.mode("errorifexists").parquet(f"{out}/users")
    _blank(messages, "author", ids, n_ids) \
        .write.mode("errorifexists").parquet(f"{out}/messages")
    _blank(logs, "user_id", ids, n_ids) \
        .write.mode("errorifexists").parquet(f"{out}/logs")
    spark = users.sparkSession
    rows = [spark.read.parquet(f"{out}/users").agg(F.count(F.lit(1)).alias("n_after"))
            .select(F.lit("users").alias("table_name"), "n_after",
                    F.lit(0).cast("bigint").alias("n_set_null"))]
    for t, source, column in (("messages", messages, "author"), ("logs", logs, "user_id")):
        n_after = (spark.read.parquet(f"{out}/{t}").agg(F.count(F.lit(1)).alias("n_after"))
                   .withColumn("table_name", F.lit(t)))
        n_null = (join_keys(source, column, ids, n_ids, "left_semi")
                  .agg(F.count(F.lit(1)).alias("n_set_null"))
                  .withColumn("table_name", F.lit(t)))
        rows.append(n_after.join(n_null, "table_name")
                    .select("table_name", "n_after", "n_set_null"))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def erase_users_report(users: DataFrame, topics: DataFrame, messages: DataFrame,
                       logs: DataFrame, user_ids: DataFrame, out_dir: str,
                       from_date, to_date) -> DataFrame:
    """Erase accounts, refresh the growth snapshot and report over the changed log."""
    delete_users_set_null(users, topics, messages, logs, user_ids, out_dir)
    spark = logs.sparkSession
    new_logs = spark.read.parquet(f"{out_dir.rstrip('/')}/logs")
    growth = SN.refresh_by_last_day(new_logs, f"{out_dir.rstrip('/')}/snapshot")
    return R.daily_report(new_logs, from_date, to_date, growth)


def fill_defaults(batch: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Give omitted columns their declared defaults (load time, or false), others NULL.

    A column that is present keeps its NULLs; they are left to the not-null check.
    """
    schema = S.TABLE_SCHEMAS[table]
    filled = batch
    defaults = S.DEFAULTED_COLUMNS.get(table, {})
    for column in schema.names:
        if column not in batch.columns:
            default = defaults.get(column)
            filled = filled.withColumn(column, F.lit(now if default == "now" else default))
    return filled.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
