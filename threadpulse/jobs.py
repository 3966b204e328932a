"""Runnable jobs over a folder of forum tables.

Each job takes a session and the folder holding ``<table>.parquet`` files and
returns a DataFrame.  Parameters have defaults so a job can run unattended;
the default report period is the first quarter of 2026 with a few days either
side.  Jobs that store tables (the growth snapshot, managed tables, CSV
exports) write under the session's shared checkpoint folder unless given a
location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.operators import activity as ACT
from threadpulse.operators import delete_cap as DC
from threadpulse.operators import events as E
from threadpulse.operators import integrity as IC
from threadpulse.operators import metrics as M
from threadpulse.operators import presence, shared_writers, steps
from threadpulse.operators import synth as SY
from threadpulse.operators import topics as TP
from threadpulse.operators.calendars import calendar_range, check_period
from threadpulse.plans import archive as AR
from threadpulse.plans import generate as GEN
from threadpulse.plans import ingest as IG
from threadpulse.plans import report as R
from threadpulse.plans import snapshot as SN
from threadpulse.plans import summaries
from threadpulse.session import new_work_dir
from threadpulse.sources import batches as BL
from threadpulse.sources import csv_files as CSV
from threadpulse.sources.tables import read_logs, read_table

# Default report period: 2025-12-28 to 2026-04-05.
REPORT_FROM, REPORT_TO = "2025-12-28", "2026-04-05"


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_logs(spark, tables_dir)


# ---- row-level views of the log -------------------------------------------------

def utc_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its UTC calendar day."""
    return E.with_utc_day(_logs(spark, tables_dir))


def filter_topic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic create and delete events, failed ones included."""
    return E.filter_topic_events(_logs(spark, tables_dir))


def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with the five metric flags."""
    return E.classify_events(_logs(spark, tables_dir))


# ---- daily counts ---------------------------------------------------------------

def daily_new_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_new_accounts(_logs(spark, tables_dir))


def approx_daily_new_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_daily_new_accounts(_logs(spark, tables_dir))


def daily_anon_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_anon_messages(_logs(spark, tables_dir))


def daily_total_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_total_messages(_logs(spark, tables_dir))


def daily_new_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_new_topics(_logs(spark, tables_dir))


def daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_stats(_logs(spark, tables_dir))


def anon_messages_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.anon_messages_pct(_logs(spark, tables_dir))


# ---- topic balance --------------------------------------------------------------

def daily_topic_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.daily_topic_change(_logs(spark, tables_dir))


def topic_day_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_day_bounds(_logs(spark, tables_dir))


def calendar_from_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.calendar_from_data(_logs(spark, tables_dir))


def gap_fill_topic_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.gap_fill_topic_changes(_logs(spark, tables_dir))


def running_topic_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.running_topic_total(_logs(spark, tables_dir))


def previous_topic_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.previous_topic_total(_logs(spark, tables_dir))


def topic_growth_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.topic_growth_pct(_logs(spark, tables_dir))


# ---- calendars and the report ---------------------------------------------------

def report_calendar(spark: SparkSession, tables_dir: str, start=REPORT_FROM, end=REPORT_TO) -> DataFrame:
    """Every date of the report period, whatever the tables hold."""
    return calendar_range(spark, *check_period(start, end))


def calendar_join_stats(spark: SparkSession, tables_dir: str,
                        from_date="2026-02-01", to_date="2026-04-10") -> DataFrame:
    return R.calendar_join_stats(_logs(spark, tables_dir), from_date, to_date)


def calendar_join_growth(spark: SparkSession, tables_dir: str,
                         from_date="2025-12-20", to_date="2026-04-10",
                         store: str | None = None) -> DataFrame:
    """Stored growth over a period; the series is built over the whole log."""
    logs = _logs(spark, tables_dir)
    first, last = check_period(from_date, to_date)
    series = SN.refresh_by_last_day(logs, store or new_work_dir(spark, "snapshot"))
    return R.calendar_join_growth(calendar_range(spark, first, last), series)


def daily_report(spark: SparkSession, tables_dir: str, from_date=REPORT_FROM,
                 to_date=REPORT_TO, store: str | None = None) -> DataFrame:
    """The flagship report: refresh the growth snapshot if stale, then report."""
    first, last = check_period(from_date, to_date)
    logs = _logs(spark, tables_dir)
    growth = SN.refresh_by_last_day(logs, store or new_work_dir(spark, "snapshot"))
    return R.daily_report(logs, first, last, growth)


# ---- snapshot -------------------------------------------------------------------

def topic_growth_snapshot(spark: SparkSession, tables_dir: str,
                          store: str | None = None) -> DataFrame:
    """Build and store the growth series over the whole log; return it as stored."""
    return SN.build_snapshot(_logs(spark, tables_dir), store or new_work_dir(spark, "snapshot"))


def snapshot_freshness(spark: SparkSession, tables_dir: str,
                       store: str | None = None) -> DataFrame:
    """Compare the last log day with the last day of the stored series."""
    logs = _logs(spark, tables_dir)
    store = store or new_work_dir(spark, "snapshot")
    series = SN.read_series(spark, store)
    if series is None:
        series = SN.build_snapshot(logs, store)
    return SN.snapshot_freshness(logs, series)


def snapshot_refresh(spark: SparkSession, tables_dir: str,
                     store: str | None = None) -> DataFrame:
    """Refresh the stored series by the last-day rule; return what is stored after."""
    return SN.refresh_by_last_day(_logs(spark, tables_dir),
                                  store or new_work_dir(spark, "snapshot"))


# ---- dictionaries and sizes -----------------------------------------------------

def dictionary_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both code dictionaries in one table, tagged with their table name."""
    frames = [read_table(spark, tables_dir, name)
              .select(F.lit(name).alias("dictionary"), F.col("id").cast("int"),
                      F.col("name").cast("string"))
              for name in ("action_type", "target_types")]
    return frames[0].unionByName(frames[1])


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each forum table, repeats and NULL rows included."""
    frames = [read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "n_rows")
              for name in ("users", "topics", "messages", "logs")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- integrity ------------------------------------------------------------------

def read_forum_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    names = ("users", "topics", "messages", "logs", "action_type", "target_types")
    return {n: read_table(spark, tables_dir, n) for n in names}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IC.check_not_null(read_forum_tables(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IC.check_unique(read_forum_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IC.check_foreign_keys(read_forum_tables(spark, tables_dir))


def log_table_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the forum tables and ids of the log that the other side doesn't know."""
    return IC.log_table_mismatches(read_forum_tables(spark, tables_dir))


def validate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IC.validate_tables(read_forum_tables(spark, tables_dir))


# ---- incoming files and loads ---------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/batch_lines.parquet")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming CSV data lines that cannot be loaded, with the first reason."""
    return BL.quarantine_bad_lines(_lines(spark, tables_dir))


def csv_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the incoming log files strictly; fails on the first malformed line."""
    return BL.csv_typed_scan(_lines(spark, tables_dir))


def append_log_batch(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Append each incoming log file whole or not at all, after the loaded log."""
    t = read_forum_tables(spark, tables_dir)
    return IG.append_log_batches(_lines(spark, tables_dir), t["logs"], t["users"],
                              store or new_work_dir(spark, "log-batches"))


def load_incoming_batches(spark: SparkSession, tables_dir: str,
                          store: str | None = None) -> DataFrame:
    """Ingest every incoming batch folder into a store seeded with the given tables."""
    t = read_forum_tables(spark, tables_dir)
    return IG.load_incoming_batches(_lines(spark, tables_dir), t, store or new_work_dir(spark, "incoming"))


def _staged(spark: SparkSession, tables_dir: str):
    t = read_forum_tables(spark, tables_dir)
    staged = {k: t[k] for k in ("users", "topics", "messages", "logs")}
    dictionaries = {k: t[k] for k in ("action_type", "target_types")}
    return staged, dictionaries


def load_tables(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Validate the four tables as one staged load and load them all or none."""
    staged, dictionaries = _staged(spark, tables_dir)
    return IG.load_tables(staged, dictionaries, store or new_work_dir(spark, "load"))


def load_valid_rows(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the rows that satisfy every constraint and count all rows by outcome."""
    return IG.load_valid_rows(*_staged(spark, tables_dir), store or new_work_dir(spark, "valid-rows"))


def load_and_report(spark: SparkSession, tables_dir: str, from_date=REPORT_FROM, to_date=REPORT_TO,
                    store: str | None = None) -> DataFrame:
    """Load all valid rows and incoming batches into one store and report on all it holds."""
    return IG.load_and_report(*_staged(spark, tables_dir), _lines(spark, tables_dir),
                              store or new_work_dir(spark, "whole-store"), from_date, to_date)


def archive_old_log(spark: SparkSession, tables_dir: str, cutoff="2026-03-01", to_date=REPORT_TO,
                    store: str | None = None) -> DataFrame:
    """Archive the log before the cutoff and report from there on without the archived rows."""
    store = store or new_work_dir(spark, "archive")
    AR.archive_old_log(_logs(spark, tables_dir), store, cutoff)
    return AR.report_after_archiving(spark, store, to_date)


def truncate_reload(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Replace the managed tables with the staged ones if they validate."""
    staged, dictionaries = _staged(spark, tables_dir)
    return IG.truncate_reload(staged, dictionaries, store or new_work_dir(spark, "reload"))


def late_batch_backfill(spark: SparkSession, tables_dir: str, from_date=REPORT_FROM,
                        to_date=REPORT_TO, store: str | None = None) -> DataFrame:
    """Add the incoming log rows and return the report days whose figures changed."""
    return IG.backfill_changed_days(_logs(spark, tables_dir), _lines(spark, tables_dir),
                                 store or new_work_dir(spark, "backfill"), from_date, to_date)


def csv_table_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Save the action log as a CSV folder and read it back."""
    path = out or new_work_dir(spark, "logs-csv")
    CSV.export_logs_csv(_logs(spark, tables_dir), path, mode="overwrite")
    return CSV.read_logs_csv(spark, path)


def restore_csv_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Save accounts, topics and messages as CSV folders and read every text back."""
    tables = {t: read_table(spark, tables_dir, t) for t in ("users", "topics", "messages")}
    return CSV.restore_csv_export(tables, out or new_work_dir(spark, "tables-csv"))


def report_csv_export(spark: SparkSession, tables_dir: str, from_date=REPORT_FROM,
                      to_date=REPORT_TO, path: str | None = None) -> DataFrame:
    """Run the daily report and save it as one CSV file; return the file read back."""
    report = daily_report(spark, tables_dir, from_date, to_date)
    target = path or f"{new_work_dir(spark, 'report')}.csv"
    CSV.write_single_csv(report, target, sort_by="day")
    return CSV.read_report_csv(spark, target)


# ---- synthetic data -------------------------------------------------------------

SYNTH_START, SYNTH_DAYS, SYNTH_SEED = "2026-01-01", 30, 2026


def synth_users(spark: SparkSession, tables_dir: str, seed: int = SYNTH_SEED) -> DataFrame:
    """As many synthetic accounts as the accounts table has distinct ids."""
    n = read_table(spark, tables_dir, "users").select("id").distinct().count()
    return SY.synth_users(spark, n, SYNTH_START, SYNTH_DAYS, seed)


def synth_topics(spark: SparkSession, tables_dir: str, seed: int = SYNTH_SEED) -> DataFrame:
    """Synthetic topics written by the accounts of the users table."""
    return SY.synth_topics(read_table(spark, tables_dir, "users"), SYNTH_START, SYNTH_DAYS, seed)


def synth_messages(spark: SparkSession, tables_dir: str, seed: int = SYNTH_SEED) -> DataFrame:
    """Synthetic messages in the topics table, by the accounts of the users table."""
    t = read_forum_tables(spark, tables_dir)
    return SY.synth_messages(t["topics"], t["users"], SYNTH_START, SYNTH_DAYS, seed)


def synth_logs(spark: SparkSession, tables_dir: str, seed: int = SYNTH_SEED,
               shards: int = 4) -> DataFrame:
    """A synthetic action log over the given accounts, topics and messages, in shards."""
    t = read_forum_tables(spark, tables_dir)
    codes = sorted(r["id"] for r in t["action_type"].select("id").collect())
    return SY.synth_logs(t["users"], t["topics"], t["messages"], codes, SYNTH_START, SYNTH_DAYS, seed, shards)


def cap_topic_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day: creates, delete attempts, kept attempts, deletes and topic balance."""
    return DC.cap_topic_deletes(_logs(spark, tables_dir))


def generate_dataset(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Generate the default data set (30 days, 100 accounts) as CSV folders; row counts."""
    codes = sorted(r["id"] for r in read_table(spark, tables_dir, "action_type").select("id").collect())
    return GEN.generate_dataset(spark, codes, out or new_work_dir(spark, "dataset"))


def full_run(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Generate, load, refresh the snapshot and export the 31-day report."""
    t = read_forum_tables(spark, tables_dir)
    dictionaries = {k: t[k] for k in ("action_type", "target_types")}
    return GEN.full_run(spark, dictionaries, work or new_work_dir(spark, "full-run"))


def snapshot_refresh_versioned(spark: SparkSession, tables_dir: str,
                               store: str | None = None) -> DataFrame:
    """Refresh the stored series whenever the log's (row count, highest id) changed.

    A second refresh of the same log rebuilds nothing.
    """
    store = store or new_work_dir(spark, "snapshot")
    logs = _logs(spark, tables_dir)
    SN.refresh_by_version(logs, store)
    return SN.refresh_by_version(logs, store)


# ---- activity views -------------------------------------------------------------

def daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct acting accounts per UTC day."""
    return ACT.daily_active_accounts(_logs(spark, tables_dir))


def top_topics_by_messages(spark: SparkSession, tables_dir: str, from_date="2026-01-01",
                           to_date="2026-03-31", k: int = 20) -> DataFrame:
    """The busiest topics of the first quarter of 2026 by message events."""
    return ACT.top_topics_by_messages(_logs(spark, tables_dir), read_table(spark, tables_dir, "messages"),
               from_date, to_date, k)


def account_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration day, accounts active again within 7 and 30 days."""
    return ACT.account_retention(_logs(spark, tables_dir))


def topic_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic its first creation and deletion in the log and the days between."""
    return TP.topic_lifetimes(_logs(spark, tables_dir))


def account_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each account, split where it pauses for more than 30 minutes."""
    return ACT.account_sessions(_logs(spark, tables_dir))


def active_accounts_30_days(spark: SparkSession, tables_dir: str, from_date=REPORT_FROM, to_date=REPORT_TO) -> DataFrame:
    """Per day the exact number of accounts active in the 30 days up to it."""
    return ACT.active_accounts_in_days(_logs(spark, tables_dir), from_date, to_date)


def active_accounts_any_period(spark: SparkSession, tables_dir: str, from_date=REPORT_FROM, to_date=REPORT_TO,
                               store: str | None = None) -> DataFrame:
    """Store a summary of each day's accounts and count those of every period of days from the summaries."""
    store = store or new_work_dir(spark, "activity")
    summaries.add_activity(_logs(spark, tables_dir), store)
    return summaries.active_accounts(spark, store, from_date, to_date)


def first_message_wait(spark: SparkSession, tables_dir: str, from_date=REPORT_FROM, to_date=REPORT_TO,
                       store: str | None = None) -> DataFrame:
    """Per day how long accounts registered in the 30 days up to it waited before their first message."""
    store = store or new_work_dir(spark, "waits")
    summaries.store_first_message_waits(_logs(spark, tables_dir), store)
    return summaries.first_message_wait(spark, store, from_date, to_date)


def accounts_online(spark: SparkSession, tables_dir: str, from_date=REPORT_FROM, to_date=REPORT_TO) -> DataFrame:
    """Per day the most accounts online at once and when that was first reached."""
    return presence.accounts_online(_logs(spark, tables_dir), from_date, to_date)


def registration_to_first_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each registered account got on the way to its first topic."""
    return steps.registration_to_first_topic(_logs(spark, tables_dir))


def message_topic_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every message the state of its topic when it was written."""
    return TP.message_topic_state(read_table(spark, tables_dir, "messages"), _logs(spark, tables_dir))


def topics_shared_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of topics that largely the same accounts write in."""
    return shared_writers.topics_shared_authors(read_table(spark, tables_dir, "messages"))
