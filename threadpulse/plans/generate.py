"""Building a synthetic data set and the end-to-end run over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schema as S
from threadpulse.functions.dates import to_date_value
from threadpulse.operators import synth as G
from threadpulse.plans import ingest, report, snapshot
from threadpulse.session import path_exists
from threadpulse.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS, read_report_csv, write_single_csv

DEFAULT_START, DEFAULT_DAYS, DEFAULT_USERS = "2026-01-01", 30, 100


def generate_tables(spark: SparkSession, action_codes: list[int], start=DEFAULT_START,
                    days: int = DEFAULT_DAYS, n_users: int = DEFAULT_USERS, seed: int = 2026,
                    shards: int = 1) -> dict[str, DataFrame]:
    users = G.synth_users(spark, n_users, start, days, seed)
    topics = G.synth_topics(users, start, days, seed)
    messages = G.synth_messages(topics, users, start, days, seed)
    logs = G.synth_logs(users, topics, messages, action_codes, start, days, seed, shards)
    return {"users": users, "topics": topics, "messages": messages, "logs": logs}


def write_dataset_csv(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Save the four tables as CSV folders ``<name>.csv`` with the file headers."""
    for name, df in tables.items():
        cols = [("event_time" if c == "timestamp" else c) for c in S.CSV_HEADERS[name]]
        out = df.select(*[F.col(c).alias(h) for c, h in zip(cols, S.CSV_HEADERS[name])])
        out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(f"{out_dir.rstrip('/')}/{name}.csv")


def read_dataset_csv(spark: SparkSession, in_dir: str) -> dict[str, DataFrame]:
    """Read the CSV folders ``<name>.csv`` that are there, with the table types.

    The header names the columns, in any order; some may be missing.  Quoted
    texts may hold line breaks, so files of texts are not split between tasks.
    """
    out = {}
    for name, schema in S.TABLE_SCHEMAS.items():
        path = f"{in_dir.rstrip('/')}/{name}.csv"
        if not path_exists(spark, path):
            continue
        field_of = dict(zip(S.CSV_HEADERS[name], schema.fields))
        has_text = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
        header = spark.read.options(**READ_OPTIONS).csv(path).columns
        unknown = set(header) - set(field_of)
        if unknown:
            raise ValueError(f"{path} has unknown columns: {', '.join(sorted(unknown))}")
        out[name] = (spark.read.schema(T.StructType([field_of[h] for h in header]))
                     .options(**READ_OPTIONS, multiLine=has_text, enforceSchema=True).csv(path))
    return out


def generate_dataset(spark: SparkSession, action_codes: list[int], out_dir: str,
                     start=DEFAULT_START, days: int = DEFAULT_DAYS,
                     n_users: int = DEFAULT_USERS, seed: int = 2026) -> DataFrame:
    """Generate, save as CSV folders and return (table_name, n_rows) read back."""
    write_dataset_csv(generate_tables(spark, action_codes, start, days, n_users, seed), out_dir)
    saved = read_dataset_csv(spark, out_dir)
    frames = [saved[t].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"),
                                                                     "n_rows")
              for t in ("users", "topics", "messages", "logs")]
    return frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3])


def full_run(spark: SparkSession, dictionaries: dict[str, DataFrame], work_dir: str,
             start=DEFAULT_START, days: int = DEFAULT_DAYS, n_users: int = DEFAULT_USERS,
             seed: int = 2026) -> DataFrame:
    """Generate, load with validation, refresh the growth snapshot and export the report.

    The report covers ``days + 1`` days from the start, so its last day lies
    after the data.  Returns the exported report read back.
    """
    root = work_dir.rstrip("/")
    codes = [r["id"] for r in dictionaries["action_type"].select("id").collect()]
    generate_dataset(spark, sorted(codes), f"{root}/data", start, days, n_users, seed)
    staged = read_dataset_csv(spark, f"{root}/data")
    counts = ingest.load_tables(staged, dictionaries, f"{root}/store")
    if not all(r["loaded"] for r in counts.collect()):
        raise RuntimeError("generated data failed validation")
    logs = ingest.read_managed(spark, f"{root}/store", "logs")
    growth = snapshot.refresh_by_version(logs, f"{root}/store/snapshot")
    first = to_date_value(start)
    last = first + dt.timedelta(days=days)
    result = report.daily_report(logs, first, last, growth)
    write_single_csv(result, f"{root}/report.csv", sort_by="day")
    return read_report_csv(spark, f"{root}/report.csv")
