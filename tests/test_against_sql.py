"""Library jobs against the DuckDB SQL stored beside them, on real-shaped tables."""

import os
from pathlib import Path

import pytest

import threadpulse.operators as ops_pkg
import threadpulse.plans as plans_pkg
import threadpulse.sources as sources_pkg
from threadpulse import jobs

OPS, PLANS, SOURCES = (Path(p.__file__).parent for p in (ops_pkg, plans_pkg, sources_pkg))


def test_dictionary_tables(spark, data_root):
    rows = sorted(tuple(r) for r in jobs.dictionary_tables(spark, os.path.join(data_root, "sf0.01")).collect())
    assert len(rows) == 10
    assert ("action_type", 8, "write_message") in rows and ("target_types", 2, "topic") in rows


def test_row_counts(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = {r["table_name"]: r["n_rows"] for r in jobs.table_row_counts(spark, tables).collect()}
    for name in ("users", "topics", "messages", "logs"):
        assert got[name] == spark.read.parquet(os.path.join(tables, f"{name}.parquet")).count()


def test_approx_new_accounts_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    exact = {r["day"]: r["new_accounts"] for r in jobs.daily_new_accounts(spark, tables).collect()}
    approx = {r["day"]: r["approx_new_accounts"] for r in jobs.approx_daily_new_accounts(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        bound = 1 if n < 20 else 0.05 * n
        assert abs(approx[day] - n) <= bound
        if n == 0:
            assert approx[day] == 0
