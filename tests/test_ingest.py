"""Batch appends and incoming-folder ingestion on small batches built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.plans.ingest import append_log_batches, load_incoming_batches, load_tables, read_managed

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LOG_HEADER = "action,user_id,timestamp,target_type,target_id,success"


def _lines(spark, files):
    rows = [(name, i, line) for name, lines in files.items()
            for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _tables(spark, users, topics=(), messages=(), logs=()):
    return {
        "users": spark.createDataFrame(list(users), S.USERS),
        "topics": spark.createDataFrame(list(topics), S.TOPICS),
        "messages": spark.createDataFrame(list(messages), S.MESSAGES),
        "logs": spark.createDataFrame(list(logs), S.LOGS),
    }


def test_log_batches_are_all_or_nothing(spark, scratch):
    # accounts, log rows and incoming files below are made up for the test
    t = _tables(spark, [(1, "ann", T0), (2, "bob", T0)],
                logs=[(3, 1, T0, None, None, True)] * 3)
    files = {
        "in/a/logs.csv": [LOG_HEADER, "3,1,2026-01-02 00:00:00,,,True", "1,,2026-01-02 00:00:01,,,True"],
        "in/b/logs.csv": [LOG_HEADER, "3,99,2026-01-02 00:00:00,,,True"],
        "in/c/logs.csv": [LOG_HEADER, "3,2,2026-01-03 00:00:00,,,t"],
        "in/d/logs.csv": [LOG_HEADER, "3,2,2026-01-03,,,True"],
    }
    out = append_log_batches(_lines(spark, files), t["logs"], t["users"], scratch)
    got = {r["file_name"]: tuple(r)[1:] for r in out.collect()}
    assert got == {
        "in/a/logs.csv": (True, 2, 4, 5, 5),
        "in/b/logs.csv": (False, 1, None, None, 5),
        "in/c/logs.csv": (True, 1, 6, 6, 6),
        "in/d/logs.csv": (False, 1, None, None, 6),
    }
    written = read_managed(spark, scratch, "logs").withColumn("at", F.date_format("event_time", "dd ss")).orderBy("id").collect()
    assert [(r["id"], r["action"], r["user_id"], r["at"]) for r in written] == [
        (4, 3, 1, "02 00"), (5, 1, None, "02 01"), (6, 3, 2, "03 00")]


def test_incoming_batches_follow_keys_and_references(spark, scratch):
    # accounts, topics and incoming files below are made up for the test
    t = _tables(spark, [(1, "ann", T0)], topics=[(10, "t", "x", 1, False, T0)])
    files = {
        "in/0001/users.csv": ["id,username,created_at", "2,bob,2026-01-01 00:00:00",
                              "2,bob,2026-01-01 00:00:00", "1,zed,2026-01-01 00:00:00",
                              "3,ann,2026-01-01 00:00:00", "4,cat,2026-01-01 00:00:00",
                              "4,cat2,2026-01-01 00:00:00"],
        "in/0001/topics.csv": ["id,title,text,author,deleted,created_at",
                               "11,t,text,2,False,2026-01-01 00:00:00",
                               "12,t,text,99,False,2026-01-01 00:00:00"],
        "in/0001/messages.csv": ["id,text,topic,author,created_at",
                                 "100,hi,11,,2026-01-01 00:00:00",
                                 "101,hi,12,,2026-01-01 00:00:00"],
        "in/0001/logs.csv": [LOG_HEADER, "8,2,2026-01-01 00:00:00,1,100,True",
                             "8,5,2026-01-01 00:00:00,1,100,True",
                             "1,,2026-01-01 00:00:00,,,True",
                             "1,,2026-01-01 00:00:00,,,True"],
        "in/0002/users.csv": ["id,username,created_at", "2,bob,2026-01-01 00:00:00",
                              "4,dan,2026-01-01 00:00:00"],
        "in/0002/logs.csv": [LOG_HEADER, "3,4,2026-01-02 00:00:00,,,True"],
    }
    lines = _lines(spark, files)
    out = load_incoming_batches(lines, t, scratch)
    got = {r["file_name"]: tuple(r)[1:] for r in out.collect()}
    assert got == {
        "in/0001/users.csv": (6, 4, 1),
        "in/0001/topics.csv": (2, 1, 1),
        "in/0001/messages.csv": (2, 1, 1),
        "in/0001/logs.csv": (4, 1, 3),
        "in/0002/users.csv": (2, 1, 1),
        "in/0002/logs.csv": (1, 0, 1),
    }
    users = sorted((r["id"], r["username"]) for r in read_managed(spark, scratch, "users").collect())
    assert users == [(2, "bob"), (4, "dan")]
    ids = sorted(r["id"] for r in read_managed(spark, scratch, "logs").collect())
    assert ids == [1, 2, 3, 4]
    reasons = {(r["file_name"], r["line_no"]): r["reason"]
               for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert reasons[("in/0001/topics.csv", 3)] == "unknown_reference"
    assert reasons[("in/0001/users.csv", 4)] == "duplicate_key"
    # A rerun skips finished batches and appends nothing twice.
    again = {r["file_name"]: tuple(r)[1:] for r in load_incoming_batches(lines, t, scratch).collect()}
    assert again == {}
    assert read_managed(spark, scratch, "logs").count() == 4


KEY_POSITIONS = {"users": {"id": 0, "username": 1}, "topics": {"id": 0}, "messages": {"id": 0}}


def _sequential_ingest(rows, users, topics, messages):
    """The incoming-batch rules applied one batch and one file at a time, in plain Python."""
    from line_rules import judge

    known = {
        ("users", "id"): {r["id"] for r in users if r["id"] is not None},
        ("users", "username"): {r["username"] for r in users if r["username"] is not None},
        ("topics", "id"): {r["id"] for r in topics if r["id"] is not None},
        ("messages", "id"): {r["id"] for r in messages if r["id"] is not None},
    }
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    batches = sorted({name.rsplit("/", 1)[0] for name in files})
    out = {}
    for batch in batches:
        for table in ("users", "topics", "messages", "logs"):
            name = f"{batch}/{table}.csv"
            if name not in files:
                continue
            data = sorted(x for x in files[name] if x[0] > 1)
            judged = [(no, line, *judge(line, table)) for no, line in data]
            good = [(no, line, typed) for no, line, reason, typed in judged if reason is None]
            quarantined = len(judged) - len(good)
            appended = 0
            if table == "logs":
                for _, _, typed in good:
                    if typed[1] is None or typed[1] in known[("users", "id")]:
                        appended += 1
                    else:
                        quarantined += 1
                out[name] = (len(data), quarantined, appended)
                continue
            first_of, firsts, repeats = {}, [], []
            for no, line, typed in good:
                if line in first_of:
                    repeats.append(line)
                else:
                    first_of[line] = typed
                    firsts.append((line, typed))
            positions = KEY_POSITIONS[table]
            seen = {k: {} for k in positions}
            for _, typed in firsts:
                for k, pos in positions.items():
                    seen[k][typed[pos]] = seen[k].get(typed[pos], 0) + 1
            accepted = set()
            for line, typed in firsts:
                clash = any(seen[k][typed[p]] > 1 or typed[p] in known[(table, k)]
                            for k, p in positions.items())
                if table == "topics":
                    refs = typed[3] in known[("users", "id")]
                elif table == "messages":
                    refs = typed[2] in known[("topics", "id")] and (
                        typed[3] is None or typed[3] in known[("users", "id")])
                else:
                    refs = True
                if not clash and refs:
                    accepted.add(line)
                else:
                    quarantined += 1
            for line, typed in firsts:
                if line in accepted:
                    for k, p in positions.items():
                        known[(table, k)].add(typed[p])
            quarantined += sum(1 for line in repeats if line not in accepted)
            out[name] = (len(data), quarantined, len(accepted))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_incoming_batches_match_sequential_rules(spark, data_root, scratch, sf):
    import os
    folder = os.path.join(data_root, sf)
    tables = {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet"))
              for n in ("users", "topics", "messages", "logs", "batch_lines")}
    lines = tables.pop("batch_lines")
    got = {r["file_name"]: tuple(r)[1:] for r in load_incoming_batches(lines, tables, scratch).collect()}
    want = _sequential_ingest(lines.collect(), tables["users"].collect(),
                              tables["topics"].collect(), tables["messages"].collect())
    assert got == want


def test_second_append_goes_on_after_the_first(spark, scratch):
    from threadpulse import schema as S
    from threadpulse.plans.ingest import append_log_batches
    logs, users = spark.createDataFrame([(1, None, None, None, None, True)], S.LOGS), spark.createDataFrame([(5,)], "id bigint")
    header = "action,user_id,timestamp,target_type,target_id,success"
    for batch in (1, 2):
        rows = [(f"incoming/{batch}/logs.csv", 1, header), (f"incoming/{batch}/logs.csv", 2, "3,5,2026-01-01 00:00:00,,,True")]
        found = append_log_batches(spark.createDataFrame(rows, "file_name string, line_no int, line string"), logs, users, scratch).first()
        assert (found["first_id"], found["total_rows"]) == (batch + 1, batch + 1)
    assert sorted(r["id"] for r in read_managed(spark, scratch, "logs").collect()) == [2, 3]


def test_all_ways_in_lead_to_the_same_log(spark, scratch):
    # accounts and rows below are made up for the test
    from threadpulse.plans.ingest import backfill_changed_days
    from threadpulse.plans.report import daily_report
    dictionaries = {"action_type": spark.createDataFrame(S.ACTION_TYPES, "id int, name string"),
                    "target_types": spark.createDataFrame(S.TARGET_TYPES, "id int, name string")}
    load_tables(_tables(spark, [(1, "ann", T0)], logs=[(8, 1, T0, None, None, True)]), dictionaries, scratch)
    message = "8,1,2026-01-01 05:00:00,,,True"
    append_log_batches(_lines(spark, {"in/a/logs.csv": [LOG_HEADER, message]}), None, None, scratch)
    load_incoming_batches(_lines(spark, {"in/b/logs.csv": [LOG_HEADER, message, "8,2,2026-01-01 00:00:00,,,True"],
                                         "in/b/users.csv": ["id,username,created_at", "2,bob,2026-01-01 00:00:00"]}),
                          {}, scratch)
    late = _lines(spark, {"in/c/logs.csv": [LOG_HEADER, message]})
    assert [r["total_messages"] for r in backfill_changed_days(None, late, scratch, "2026-01-01", "2026-01-02").collect()] == [5]
    assert backfill_changed_days(None, late, scratch, "2026-01-01", "2026-01-02").isEmpty()
    logs = read_managed(spark, scratch, "logs")
    assert sorted(r["id"] for r in logs.collect()) == [1, 2, 3, 4, 5]
    assert daily_report(logs, "2026-01-01", "2026-01-01").first()["total_messages"] == 5


def test_one_table_loads_with_omitted_columns(spark, scratch):
    # accounts and texts below are made up for the test
    from pathlib import Path

    from threadpulse.plans.generate import read_dataset_csv
    dictionaries = {"action_type": spark.createDataFrame(S.ACTION_TYPES, "id int, name string"),
                    "target_types": spark.createDataFrame(S.TARGET_TYPES, "id int, name string")}
    load_tables(_tables(spark, [(1, "ann", T0)], topics=[(10, "t", "", 1, False, T0)]), dictionaries, scratch)
    Path(f"{scratch}/new").mkdir()
    Path(f"{scratch}/new/messages.csv").write_text('topic,id,text,author\n10,1,"",1\n10,2,"two\nlines, ""quoted""",\n')
    staged = read_dataset_csv(spark, f"{scratch}/new")
    assert list(staged) == ["messages"]
    assert [tuple(r)[1:] for r in load_tables(staged, dictionaries, scratch).collect()] == [(2, 0, True, 2)]
    rows = read_managed(spark, scratch, "messages").orderBy("id").collect()
    assert [(r["text"], r["author"]) for r in rows] == [("", 1), ('two\nlines, "quoted"', None)]
    assert all(r["created_at"] is not None for r in rows)
    Path(f"{scratch}/new/messages.csv").write_text("topic,id,text\n10,3,\n")
    assert not load_tables(read_dataset_csv(spark, f"{scratch}/new"), dictionaries, scratch).first()["loaded"]


def test_incoming_lines_are_parsed_once(spark, scratch):
    # accounts and incoming lines made up for the test; one line is malformed
    lines = _lines(spark, {"incoming/1/users.csv": ["id,username,created_at", "2,bob,2026-01-01 10:00:00", "x,cat,2026-01-01 10:00:00"],
                           "incoming/1/logs.csv": [LOG_HEADER, "3,1,2026-01-01 10:00:00,,,True", "3,2,2026-01-01 11:00:00,,,True"]})
    reads = spark.sparkContext.accumulator(0)

    def text(line):
        reads.add(1)
        return line

    load_incoming_batches(lines.withColumn("line", F.udf(text)("line")), _tables(spark, [(1, "ann", T0)]), scratch)
    assert reads.value == 4
