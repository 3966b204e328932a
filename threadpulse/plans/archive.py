"""Archiving old log rows while the daily report stays right.

The first call writes ``archive/v=1`` (the rows moved) and the others to ``log/v=1``,
by UTC date.  Each later call copies the dates that it moves to ``archive/v=<n>``.  A row
in ``versions``, with the cutoff and the topic total that all archived rows reach
together, makes this count: readers skip the dates of the log that lie before the
cutoff.  A call that stops before it has moved nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.functions.dates import to_date_value, utc_midnight
from threadpulse.operators.topics import daily_topic_change, series_from_changes
from threadpulse.plans.ingest import write_log_by_day
from threadpulse.plans.report import daily_report
from threadpulse.session import path_exists

LOG_FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.LOGS)
VERSIONS = "version bigint, cutoff date, topic_total bigint"


def _current(spark: SparkSession, store: str):
    """The last committed (version, cutoff, topic_total), or None."""
    if not path_exists(spark, f"{store}/versions"):
        return None
    return spark.read.schema(VERSIONS).parquet(f"{store}/versions").orderBy(F.desc("version")).first()


def read_remaining(spark: SparkSession, store: str) -> DataFrame:
    cutoff = _current(spark, store)["cutoff"]
    log = spark.read.schema(f"{LOG_FIELDS}, day date").parquet(f"{store}/log/v=1")
    return log.where(F.col("day").isNull() | (F.col("day") >= F.lit(cutoff))).drop("day")


def read_archive(spark: SparkSession, store: str) -> DataFrame:
    archive = spark.read.schema(f"{LOG_FIELDS}, v bigint")
    return archive.parquet(f"{store}/archive").where(F.col("v") <= _current(spark, store)["version"]).drop("v")


def archive_old_log(logs: DataFrame, store: str, cutoff) -> int:
    """Move rows before ``cutoff`` (a UTC date) to the archive; return the topic total they reach.

    A store that holds a log already goes on with that one, and ``logs`` isn't read.
    A cutoff that isn't later than the one before moves nothing.
    """
    spark, cutoff = logs.sparkSession, to_date_value(cutoff)
    last = _current(spark, store)
    if last and last["cutoff"] >= cutoff:
        return last["topic_total"]
    version, total = (last["version"] + 1, last["topic_total"]) if last else (1, 0)
    rows = (read_remaining(spark, store) if last else logs).select(*S.LOG_COLUMNS)
    old = F.coalesce(F.col("event_time") < F.lit(utc_midnight(cutoff)), F.lit(False))
    rows.where(old).write.mode("overwrite").parquet(f"{store}/archive/v={version}")
    if not last:
        write_log_by_day(rows.where(~old), f"{store}/log/v=1")
    moved = spark.read.schema(S.LOGS).parquet(f"{store}/archive/v={version}")
    total += daily_topic_change(moved).agg(F.coalesce(F.sum("change"), F.lit(0))).first()[0]
    spark.createDataFrame([(version, cutoff, total)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{store}/versions")
    return total


def report_after_archiving(spark: SparkSession, store: str, to_date) -> DataFrame:
    """The daily report from the cutoff on, from the remaining rows and the stored topic total."""
    last = _current(spark, store)
    logs = read_remaining(spark, store)
    before = spark.createDataFrame([(last["cutoff"] - dt.timedelta(days=1), last["topic_total"])], "day date, change bigint")
    growth = series_from_changes(daily_topic_change(logs).select("day", "change").unionByName(before))
    return daily_report(logs, last["cutoff"], to_date, growth)
