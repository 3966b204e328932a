"""The stored topic-growth series: build, freshness rules, refresh and merge.

Storage layout under one folder:

* ``series/v=<n>``: complete versions of the series, written once each;
* ``changes/v=<n>``: the per-day topic change (days with a topic event) the
  version was built from, so new log rows can be merged without rereading
  the history;
* ``versions``: a small append-only ledger, one row per finished version
  (version, path, the log version it was built from).

A version becomes visible only when its ledger row is appended, which happens
after the series files are fully written.  Readers take the highest version in
the ledger, so they see either the old or the new series, never a partial one,
and a failed rebuild leaves the previous version current.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schema as S
from threadpulse.functions.dates import utc_day
from threadpulse.operators.topics import daily_topic_change, series_from_changes
from threadpulse.session import path_exists

SERIES_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("topic_growth_pct", S.PCT_TYPE),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("log_rows", T.LongType()),
    T.StructField("log_max_id", T.LongType()),
    T.StructField("changes_path", T.StringType()),
    T.StructField("built_at", T.TimestampType()),
])


class SnapshotRefreshError(RuntimeError):
    """A rebuild failed; the previous series is still the current one."""


def _ledger_path(store: str) -> str:
    return f"{store.rstrip('/')}/versions"


def _read_ledger(spark: SparkSession, store: str) -> DataFrame | None:
    if not path_exists(spark, _ledger_path(store)):
        return None
    return spark.read.schema(LEDGER_SCHEMA).parquet(_ledger_path(store))


def current_entry(spark: SparkSession, store: str):
    """The ledger row of the current version, or None when nothing is stored."""
    ledger = _read_ledger(spark, store)
    if ledger is None:
        return None
    rows = ledger.orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0] if rows else None


def read_series(spark: SparkSession, store: str) -> DataFrame | None:
    """The current stored series, or None when none was ever stored."""
    entry = current_entry(spark, store)
    if entry is None:
        return None
    return spark.read.schema(SERIES_SCHEMA).parquet(entry["path"])


def log_version(logs: DataFrame) -> tuple[int, int | None]:
    """(row count, highest id) of a log; ids are never reused, so any append,
    backfill or reload changes it.  A log without ids counts as numbered from 1."""
    if "id" not in logs.columns:
        return (logs.count(),) * 2
    row = logs.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
    return int(row["n"]), (None if row["m"] is None else int(row["m"]))


CHANGES_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("change", T.LongType()),
])


def write_series(spark: SparkSession, store: str, series: DataFrame,
                 version: tuple[int, int | None] = (None, None),
                 changes: DataFrame | None = None, changes_path: str | None = None) -> DataFrame:
    """Store ``series`` as a new current version, with the per-day changes behind
    it (given as a frame to write, or as a folder already written)."""
    entry = current_entry(spark, store)
    number = 1 if entry is None else int(entry["version"]) + 1
    root = store.rstrip("/")
    path = f"{root}/series/v={number:06d}"
    if changes is not None:
        changes_path = f"{root}/changes/v={number:06d}"
        (changes.select(F.col("day").cast("date"), F.col("change").cast("bigint"))
         .repartition(1).sortWithinPartitions("day").write.mode("overwrite").parquet(changes_path))
    (series.select(F.col("day").cast("date"), F.col("topic_growth_pct").cast(S.PCT_TYPE))
     .repartition(1).sortWithinPartitions("day")
     .write.mode("overwrite").parquet(path))
    stored = spark.read.schema(SERIES_SCHEMA).parquet(path)
    ledger_row = spark.createDataFrame(
        [(number, path, version[0], version[1], changes_path, dt.datetime.now(dt.timezone.utc))],
        LEDGER_SCHEMA)
    ledger_row.coalesce(1).write.mode("append").parquet(_ledger_path(store))
    return stored


def build_snapshot(logs: DataFrame, store: str, version: tuple[int | None, int | None] = (None, None)) -> DataFrame:
    """Compute the growth series over all of the log and store it as a new version.

    The per-day changes (one row per day with a topic event) are written
    first and the series is derived from the stored copy, so the log is read
    once.  ``version`` is the log's, where known.
    """
    spark = logs.sparkSession
    changes_path = f"{store.rstrip('/')}/changes/built-{uuid.uuid4().hex[:12]}"
    daily_topic_change(logs).repartition(1).write.mode("errorifexists").parquet(changes_path)
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(changes_path)
    return write_series(spark, store, series_from_changes(changes), version,
                        changes_path=changes_path)


def snapshot_freshness(logs: DataFrame, snapshot: DataFrame | None) -> DataFrame:
    """One row: last_log_day, last_snapshot_day and whether they are equal.

    NULL when either side is empty (or no snapshot is stored).
    """
    spark = logs.sparkSession
    # The UTC day is monotonic in time, so the day of the latest event is the latest day.
    last_log = logs.agg(F.max("event_time").alias("_t")).select(utc_day("_t").alias("last_log_day"))
    if snapshot is None:
        snapshot = spark.createDataFrame([], SERIES_SCHEMA)
    last_snap = snapshot.agg(F.max("day").alias("last_snapshot_day"))
    # Both sides are single-row aggregates; a constant key pairs them.
    return (last_log.withColumn("_k", F.lit(1)).join(last_snap.withColumn("_k", F.lit(1)), "_k")
            .drop("_k")
            .withColumn("dates_are_equal",
                        F.col("last_log_day") == F.col("last_snapshot_day")))


def _rebuild(logs: DataFrame, store: str, allow_stale: bool,
             version: tuple[int | None, int | None] = (None, None)) -> DataFrame:
    spark = logs.sparkSession
    try:
        return build_snapshot(logs, store, version)
    except Exception as exc:
        old = read_series(spark, store)
        if allow_stale and old is not None:
            warnings.warn(f"topic growth snapshot refresh failed, keeping the old one: {exc}")
            return old
        raise SnapshotRefreshError(f"topic growth snapshot refresh failed: {exc}") from exc


def refresh_by_last_day(logs: DataFrame, store: str, allow_stale: bool = False) -> DataFrame:
    """Rebuild in full when the last log day differs from the last snapshot day
    (or either is missing); otherwise keep the stored series."""
    spark = logs.sparkSession
    current = read_series(spark, store)
    if current is not None and snapshot_freshness(logs, current).first()["dates_are_equal"]:
        return current
    return _rebuild(logs, store, allow_stale)


def refresh_by_version(logs: DataFrame, store: str, allow_stale: bool = False) -> DataFrame:
    """Refresh whenever the log's (row count, highest id) differs from the one
    stored with the series, so backfills and same-day appends are never missed.

    When the log only grew by appended rows (every new id is above the stored
    highest id and the counts add up), just those rows are merged into the
    stored per-day changes; the id predicate lets Parquet skip the row groups
    of earlier loads.  Any other change rebuilds the series in full.
    """
    spark = logs.sparkSession
    entry = current_entry(spark, store)
    version = log_version(logs)
    if entry is not None and (entry["log_rows"], entry["log_max_id"]) == version:
        return spark.read.schema(SERIES_SCHEMA).parquet(entry["path"])
    if "id" in logs.columns and entry is not None and entry["changes_path"] and entry["log_max_id"] is not None \
            and entry["log_rows"] is not None:
        appended = logs.where(F.col("id") > F.lit(int(entry["log_max_id"])))
        if entry["log_rows"] + appended.count() == version[0]:
            try:
                return upsert_by_day(appended, store, version)
            except Exception as exc:
                raise SnapshotRefreshError(f"topic growth snapshot merge failed: {exc}") from exc
    return _rebuild(logs, store, allow_stale, version)


def refresh_snapshot(logs: DataFrame, store: str, policy: str = "version",
                     allow_stale: bool = False) -> DataFrame:
    """Refresh with the chosen rule: ``'version'`` (needs log ids) or ``'last_day'``."""
    if policy == "version" and "id" in logs.columns:
        return refresh_by_version(logs, store, allow_stale)
    if policy not in ("version", "last_day"):
        raise ValueError(f"unknown refresh policy {policy!r}")
    return refresh_by_last_day(logs, store, allow_stale)


def upsert_by_day(new_rows: DataFrame, store: str,
                  version: tuple[int, int | None] = (None, None)) -> DataFrame:
    """Merge new log rows into the stored series by day.

    Only ``new_rows`` are read from the log: their per-day changes are added
    to the stored per-day changes (changes add up day by day), the series is
    recomputed from that small table, and the days whose value changed
    (NULL-safe) or that are new replace or join the stored days.  The merged
    series is written as a new version, so no day is stored twice and readers
    never see a mix.
    """
    spark = new_rows.sparkSession
    entry = current_entry(spark, store)
    delta = daily_topic_change(new_rows)
    if entry is None:
        return build_snapshot(new_rows, store, version)
    if entry["changes_path"] is None:
        raise SnapshotRefreshError("the stored series has no per-day changes to merge into; "
                                   "build it again over the whole log")
    old_changes = spark.read.schema(CHANGES_SCHEMA).parquet(entry["changes_path"])
    merged = (old_changes.unionByName(delta.select("day", "change"))
              .groupBy("day").agg(F.sum("change").cast("bigint").alias("change")))
    fresh = series_from_changes(merged)
    old = spark.read.schema(SERIES_SCHEMA).parquet(entry["path"])
    o = old.alias("o")
    changed = (fresh.alias("n")
               .join(o, F.col("n.day") == F.col("o.day"), "left")
               .where(F.col("o.day").isNull()
                      | ~F.col("n.topic_growth_pct").eqNullSafe(F.col("o.topic_growth_pct")))
               .select("n.day", "n.topic_growth_pct"))
    result = old.join(changed.select("day"), "day", "left_anti").unionByName(changed)
    return write_series(spark, store, result, version, merged)
