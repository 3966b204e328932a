"""Command line: generate, load, select (report) and full, as Spark jobs.

    python -m threadpulse generate --out DIR [--start-date 2026-01-01] [--days 30] [--users 100]
    python -m threadpulse load --data DIR --store DIR [--truncate-tables]
    python -m threadpulse select --store DIR --from-date D --to-date D [--output report.csv]
    python -m threadpulse full --work DIR

``--dictionaries`` names a folder holding action_type.parquet and
target_types.parquet; without it the built-in code lists are used.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from threadpulse import schema as S
from threadpulse.session import build_session


def _dictionaries(spark, folder):
    if folder:
        from threadpulse.sources.tables import read_table
        return {n: read_table(spark, folder, n) for n in ("action_type", "target_types")}
    return {"action_type": spark.createDataFrame(S.ACTION_TYPES, "id int, name string"),
            "target_types": spark.createDataFrame(S.TARGET_TYPES, "id int, name string")}


def _date(text: str) -> dt.date:
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(f"not a date (YYYY-MM-DD): {text}") from exc


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="threadpulse")
    parser.add_argument("--master", default=None)
    parser.add_argument("--dictionaries", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    gen = sub.add_parser("generate", help="build a synthetic data set as CSV folders")
    gen.add_argument("--out", required=True)
    gen.add_argument("--start-date", type=_date, default=dt.date(2026, 1, 1))
    gen.add_argument("--days", type=int, default=30)
    gen.add_argument("--users", type=int, default=100)
    gen.add_argument("--seed", type=int, default=2026)
    load = sub.add_parser("load", help="validate CSV folders and load them into a store")
    load.add_argument("--data", required=True)
    load.add_argument("--store", required=True)
    load.add_argument("--truncate-tables", action="store_true")
    sel = sub.add_parser("select", help="export the daily report for a period")
    sel.add_argument("--store", required=True)
    sel.add_argument("--from-date", type=_date, required=True)
    sel.add_argument("--to-date", type=_date, required=True)
    sel.add_argument("--output", default="report.csv")
    sel.add_argument("--policy", choices=["version", "last_day"], default="version")
    full = sub.add_parser("full", help="generate, load and report with defaults")
    full.add_argument("--work", required=True)
    args = parser.parse_args(argv)

    if args.command == "select" and args.from_date > args.to_date:
        parser.error("--from-date is after --to-date")
    from pyspark.sql import SparkSession

    owned = SparkSession.getActiveSession() is None
    spark = build_session(master=args.master)
    dictionaries = _dictionaries(spark, args.dictionaries)
    codes = sorted(r["id"] for r in dictionaries["action_type"].select("id").collect())
    try:
        if args.command == "generate":
            from threadpulse.plans.generate import generate_dataset
            counts = generate_dataset(spark, codes, args.out, args.start_date, args.days,
                                      args.users, args.seed)
            for r in counts.collect():
                print(f"{r['table_name']}: {r['n_rows']}")
        elif args.command == "load":
            from threadpulse.plans import ingest
            from threadpulse.plans.generate import read_dataset_csv
            staged = read_dataset_csv(spark, args.data)
            run = ingest.truncate_reload if args.truncate_tables else ingest.load_tables
            for r in run(staged, dictionaries, args.store).collect():
                print(", ".join(f"{k}={v}" for k, v in r.asDict().items()))
        elif args.command == "select":
            from threadpulse.plans import ingest, report, snapshot
            from threadpulse.sources.csv_files import write_single_csv
            logs = ingest.read_managed(spark, args.store, "logs")
            if logs is None:
                raise SystemExit(f"nothing loaded in {args.store}")
            growth = snapshot.refresh_snapshot(logs, f"{args.store}/snapshot", args.policy)
            result = report.daily_report(logs, args.from_date, args.to_date, growth)
            n = write_single_csv(result, args.output, sort_by="day")
            print(f"wrote {n} rows to {args.output}")
        elif args.command == "full":
            from threadpulse.plans.generate import full_run
            result = full_run(spark, dictionaries, args.work)
            print(f"report rows: {result.count()}")
    finally:
        if owned:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
