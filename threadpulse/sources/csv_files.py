"""CSV sinks and sources in the project's file format.

Files are UTF-8 with a header line, times as ``yyyy-MM-dd HH:mm:ss`` in UTC,
NULL as an empty field and text quoted only when needed (with "" escapes).
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schema as S
from threadpulse.session import hadoop_fs

log = logging.getLogger(__name__)

WRITE_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "lineSep": "\n",
    "maxCharsPerColumn": "-1",
    # An unquoted empty field is NULL and "" an empty text: inside Spark's reader NULL needs a mark unlike any text.
    "nullValue": "\0NULL\0",
    "emptyValue": "",
}

LOG_FILE_SCHEMA = T.StructType([
    T.StructField("action", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("target_type", T.IntegerType()),
    T.StructField("target_id", T.LongType()),
    T.StructField("success", T.BooleanType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("new_accounts", T.LongType()),
    T.StructField("anon_messages_pct", S.PCT_TYPE),
    T.StructField("total_messages", T.LongType()),
    T.StructField("new_topics", T.LongType()),
    T.StructField("topic_growth_pct", S.PCT_TYPE),
])


def export_logs_csv(logs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the log as a CSV folder with the fixed header; times drop their fraction."""
    out = logs.select("action", "user_id", F.col("event_time").alias("timestamp"),
                      "target_type", "target_id", "success")
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_logs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read log CSV files written in the project format, typed by the log schema."""
    return spark.read.schema(LOG_FILE_SCHEMA).options(**READ_OPTIONS).csv(path)


EXPORTED = {"id": "bigint", "username": "string", "title": "string", "text": "string", "topic": "bigint",
            "author": "bigint", "deleted": "boolean", "created_at": "timestamp"}


def restore_csv_export(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Save accounts, topics and messages as CSV folders and return them read back, in one table.

    Columns that a table lacks are NULL.
    """
    frames = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}.csv"
        schema = S.TABLE_SCHEMAS[name]
        df.select(*schema.names).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
        back = df.sparkSession.read.schema(schema).options(**READ_OPTIONS, multiLine=True).csv(path)
        frames.append(back.select(F.lit(name).alias("table_name"), *[
            F.col(c) if c in schema.names else F.lit(None).cast(t).alias(c) for c, t in EXPORTED.items()]))
    return reduce(DataFrame.unionByName, frames)


def write_single_csv(df: DataFrame, path: str, sort_by: str | None = None) -> int:
    """Write a small result as exactly one CSV file at ``path``; return the row count.

    The rows go through one task into a staging folder next to the target; the
    single part file is then copied over the target file (replacing its
    content), and the staging folder, made by this call, is removed.
    """
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex[:8]}"
    one = df.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(sort_by)
    one.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(staging)
    stage_path, fs = hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    target, target_fs = hadoop_fs(spark, path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm = spark.sparkContext._jvm
    out = target_fs.create(target, True)
    try:
        for part in parts:
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(fs.open(part), out, conf, False)
    finally:
        out.close()
    fs.delete(stage_path, True)
    n = spark.read.schema(df.schema).options(**READ_OPTIONS).csv(path).count()
    log.info("wrote %d rows to %s", n, path)
    return n


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).options(**READ_OPTIONS).csv(path)
