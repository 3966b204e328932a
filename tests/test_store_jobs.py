"""Sessions, disagreements, archives, valid-row loads and CSV round trips on small tables built here."""

import datetime as dt
import os

from threadpulse import jobs
from threadpulse import schema as S
from threadpulse.operators.activity import account_sessions
from threadpulse.operators.integrity import log_table_mismatches
from threadpulse.plans import archive
from threadpulse.plans.ingest import append_log_batches, load_valid_rows, read_managed
from threadpulse.plans.report import daily_report
from threadpulse.plans.snapshot import build_snapshot
from threadpulse.sources.csv_files import restore_csv_export

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sessions_match_a_plain_walk(spark, data_root):
    logs = spark.read.parquet(os.path.join(data_root, "odd", "logs.parquet"))
    minutes = [0, 30, 60, 91, 91, 200]
    edge = spark.createDataFrame([(99, -7, T0 + dt.timedelta(minutes=m), None, None, None) for m in minutes], S.LOGS)
    logs = logs.select(*S.LOG_COLUMNS).unionByName(edge)
    want = []
    known = [(r["user_id"], r["event_time"]) for r in logs.collect() if r["user_id"] is not None and r["event_time"] is not None]
    for user, at in sorted(known):
        if want and want[-1][0] == user and at - want[-1][2] <= dt.timedelta(minutes=30):
            want[-1][2:] = [at, want[-1][3] + 1]
        else:
            want.append([user, at, at, 1])
    assert _rows(account_sessions(logs)) == sorted(map(tuple, want), key=repr)


def test_log_and_tables_are_compared_both_ways(spark):
    # accounts, topics and events are made up for the test
    tables = {
        "users": spark.createDataFrame([(1, "ann", T0), (1, "ann", T0), (2, "bob", T0), (None, "x", T0)], S.USERS),
        "topics": spark.createDataFrame([(10, None, "", 1, False, T0), (11, None, "", 1, True, T0), (12, None, "", 1, None, T0)], S.TOPICS),
        "messages": spark.createDataFrame([(5, "", 10, None, T0)], S.MESSAGES),
        "logs": spark.createDataFrame([
            (2, 1, None, None, None, True), (2, 2, T0, None, None, False), (2, 3, T0, None, None, True),
            (5, 1, T0, 2, 10, True), (7, 1, T0, 2, 10, True), (5, 1, T0, 1, 11, True), (7, 1, T0, 2, 12, True),
            (8, 1, T0, 1, 5, True), (8, 1, T0, 1, 6, None), (7, 1, T0, 2, 13, True)], S.LOGS),
    }
    assert _rows(log_table_mismatches(tables)) == [
        ("topics", 10, "event_without_deleted"), ("topics", 11, "deleted_without_event"), ("topics", 11, "no_event"),
        ("topics", 12, "no_event"), ("topics", 13, "no_row"), ("users", 2, "no_event"), ("users", 3, "no_row")]


def test_report_is_the_same_after_archiving(spark, data_root, scratch):
    logs = spark.read.parquet(os.path.join(data_root, "odd", "logs.parquet")).select(*S.LOG_COLUMNS)
    growth = build_snapshot(logs, f"{scratch}/snapshot")
    total = archive.archive_old_log(logs, scratch, "2026-02-10")
    # An earlier cutoff leaves the later one in force.
    for given, cutoff in (("2026-02-10", "2026-02-10"), ("2026-03-01", "2026-03-01"), ("2026-02-20", "2026-03-01"), ("2026-03-02", "2026-03-02")):
        again = archive.archive_old_log(logs, scratch, given)
        assert given != "2026-02-10" or again == total
        assert _rows(archive.report_after_archiving(spark, scratch, "2026-04-05")) == _rows(daily_report(logs, cutoff, "2026-04-05", growth))
        assert _rows(archive.read_archive(spark, scratch).unionByName(archive.read_remaining(spark, scratch))) == _rows(logs)


def test_valid_rows_load_and_others_keep_their_reason(spark, scratch):
    # accounts and rows are made up for the test
    staged = {
        "users": spark.createDataFrame([(1, "ann", T0), (1, "ann", T0), (2, "bob", T0), (3, "bob", T0), (4, None, T0), (4, "dan", T0)], S.USERS),
        "topics": spark.createDataFrame([(10, None, "", 1, False, T0), (11, None, "x", 2, False, T0)], S.TOPICS),
        "messages": spark.createDataFrame([(5, "", 10, None, T0), (6, "", 11, 1, T0), (7, "", 10, 3, T0)], S.MESSAGES),
        "logs": spark.createDataFrame([(8, 1, T0, None, None, True), (8, 1, T0, None, None, True), (9, 1, T0, None, None, True),
                                       (8, 1, T0, 7, None, True), (8, 2, T0, None, None, True), (8, 1, None, None, None, True)], S.LOGS),
    }
    dictionaries = {"action_type": spark.createDataFrame(S.ACTION_TYPES, "id int, name string"),
                    "target_types": spark.createDataFrame(S.TARGET_TYPES, "id int, name string")}
    first = _rows(load_valid_rows(staged, dictionaries, scratch))
    assert _rows(load_valid_rows(staged, dictionaries, scratch)) == first == [
        ("logs", "loaded", 2), ("logs", "missing_value", 1), ("logs", "unknown_code", 2), ("logs", "unknown_reference", 1),
        ("messages", "loaded", 1), ("messages", "unknown_reference", 2),
        ("topics", "loaded", 1), ("topics", "unknown_reference", 1),
        ("users", "duplicate_key", 2), ("users", "loaded", 2), ("users", "missing_value", 1), ("users", "repeated", 1)]
    assert sorted(r["id"] for r in read_managed(spark, scratch, "users").collect()) == [1, 4]
    assert sorted(r["id"] for r in read_managed(spark, scratch, "logs").collect()) == [1, 2]


def test_log_files_are_appended_once(spark, data_root, scratch):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "batch_lines.parquet"))
    header = lines.where("file_name like '%/logs.csv' and line_no = 1").first().line
    # files made up for the test: the second one names an unknown account
    files = {"incoming/0000001/logs.csv": ["3,1,2026-01-05 10:00:00,,,True"] * 3, "incoming/0000002/logs.csv": ["3,99,2026-01-05 10:00:00,,,True"],
             "incoming/0000003/logs.csv": ["4,1,2026-01-05 11:00:00,,,True"], "incoming/0000004/logs.csv": []}
    rows = [(name, k + 1, line) for name, body in files.items() for k, line in enumerate([header, *body])]
    arrived = spark.createDataFrame(rows, lines.schema)
    users = spark.createDataFrame([(1, "ann", T0)], S.USERS)
    first = _rows(append_log_batches(arrived.where("file_name < 'incoming/0000003'"), None, users, scratch))
    both = _rows(append_log_batches(arrived, None, users, scratch))
    assert [r[:5] for r in both] == [("incoming/0000001/logs.csv", True, 3, 1, 3), ("incoming/0000002/logs.csv", False, 1, None, None),
                                     ("incoming/0000003/logs.csv", True, 1, 4, 4), ("incoming/0000004/logs.csv", True, 0, None, None)]
    assert first[0] == both[0]
    assert [r[:5] for r in _rows(append_log_batches(arrived, None, users, scratch))] == [r[:5] for r in both]
    assert sorted(r.id for r in read_managed(spark, scratch, "logs").collect()) == [1, 2, 3, 4]


def test_report_covers_given_and_incoming_rows(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    report = jobs.load_and_report(spark, tables, store=scratch)
    logs = read_managed(spark, scratch, "logs")
    n_rows = logs.count()
    assert _rows(jobs.load_and_report(spark, tables, store=scratch)) == _rows(report)
    assert read_managed(spark, scratch, "logs").count() == n_rows
    assert logs.count() == logs.select("id").distinct().count()
    assert _rows(report) == _rows(daily_report(logs, jobs.REPORT_FROM, jobs.REPORT_TO, build_snapshot(logs, f"{scratch}/again")))


def test_texts_survive_csv(spark, scratch):
    # texts that CSV readers and writers often damage, made up for the test
    texts = ["", None, " ", "  x ", "a\nb", "a\r\nb", "a\rb", "\r", "\n", "\r\n", ",", '"', '""', '"a"', 'a"b', 'x\\', '\\"', '\\', "\\N", "#c", "é", "é",
             "\t", "\ta\t", "null", "a,b\n\"c\"", " ", "\u0085", "\x0b", "x" * 100_000, '",', ',"', '"\n', "'", "﻿a", "\x00", "\x00a"]
    users = spark.createDataFrame([(i, x, T0) for i, x in enumerate(texts)], S.USERS).repartition(3)
    messages = spark.createDataFrame([(i, x, None, None, T0) for i, x in enumerate(texts)], S.MESSAGES).coalesce(1)
    rows = restore_csv_export({"users": users, "messages": messages}, scratch).collect()
    for table, column in (("users", "username"), ("messages", "text")):
        got = {r["id"]: r[column] for r in rows if r["table_name"] == table}
        assert {i: (x, got.get(i)) for i, x in enumerate(texts) if i not in got or got[i] != x} == {}
    assert len(rows) == 2 * len(texts)
