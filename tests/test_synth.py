"""Synthetic data laws and the delete cap against a plain-Python recurrence."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.operators.delete_cap import cap_topic_deletes
from threadpulse.operators.synth import Pool, synth_logs, synth_messages, synth_topics, synth_users

CODES = [c for c, _ in S.ACTION_TYPES]


def _order_key(r):
    return tuple((v is None, v if v is not None else 0) for v in (r[2], r[1], r[3], r[4]))


def _brute_cap(rows):
    """rows: (action, user_id, event_time, target_id, success); returns per-day tuples."""
    by_day = {}
    for action, user, ts, target, ok in rows:
        by_day.setdefault(ts.date(), []).append((action, user, ts, target, ok))
    days = sorted(by_day)
    out, balance = [], 0
    day = days[0]
    while day <= days[-1]:
        todays = by_day.get(day, [])
        creates = sum(1 for r in todays if r[0] == 5 and r[4] is True)
        attempts = sorted((r for r in todays if r[0] == 7), key=_order_key)
        cap = balance + creates
        kept = min(len(attempts), max(cap, 0))
        deletes = sum(1 for r in attempts[:kept] if r[4] is True)
        balance = cap - deletes
        out.append((day, creates, len(attempts), kept, deletes, balance))
        day += dt.timedelta(days=1)
    return out


def test_cap_matches_plain_recurrence(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for _ in range(600):
        # made-up topic events, including failures, NULL success and tied times
        action = rng.choice([5, 7, 7])
        ts = base + dt.timedelta(days=rng.randrange(12), hours=rng.choice([1, 2, 3]))
        ok = rng.choice([True, True, True, False, None])
        rows.append((action, rng.choice([None, 1, 2, 3]), ts, rng.randrange(5), ok))
    df = spark.createDataFrame([(a, u, t, 2, g, s) for a, u, t, g, s in rows], S.LOGS)
    got = [tuple(r) for r in cap_topic_deletes(df).orderBy("day").collect()]
    assert got == _brute_cap(rows)


def test_synth_tables_do_not_depend_on_partitioning(spark):
    users = synth_users(spark, 50, "2026-01-01", 10, 3)
    a = sorted(tuple(r) for r in users.collect())
    b = sorted(tuple(r) for r in users.repartition(7).collect())
    assert a == b and len(a) == 50
    topics = synth_topics(users.repartition(3), "2026-01-01", 10, 3, n=40)
    t1 = sorted(tuple(r) for r in topics.collect())
    t2 = sorted(tuple(r) for r in synth_topics(users.repartition(5), "2026-01-01", 10, 3, n=40).collect())
    assert t1 == t2
    assert len({r[1] for r in synth_users(spark, 50, "2026-01-01", 10, 4).collect()}) == 50


def test_picks_from_a_large_pool_do_not_broadcast_it(spark):
    pool = Pool(spark.range(1000, 151_000))
    picked = pool.pick(spark.range(20), F.col("id") * 7000, "value")
    assert "SortMergeJoin" in picked._jdf.queryExecution().executedPlan().toString()
    assert {r["id"]: r["value"] for r in picked.collect()} == {k: 1000 + 7000 * k for k in range(20)}


def test_synth_logs_laws(spark):
    users = synth_users(spark, 30, "2026-01-01", 8, 11)
    topics = synth_topics(users, "2026-01-01", 8, 11, n=25)
    messages = synth_messages(topics, users, "2026-01-01", 8, 11, n=60)
    logs = synth_logs(users, topics, messages, CODES, "2026-01-01", 8, 11, shards=2)
    rows = logs.collect()
    again = synth_logs(users.repartition(4), topics, messages, CODES, "2026-01-01", 8, 11, shards=2)
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    per = logs.groupBy(F.to_date("event_time").alias("day"), "action").count().collect()
    for r in per:
        if r["action"] != 7:
            assert 10 <= r["count"] <= 40  # two shards of 5..20 each
    assert all(r["user_id"] is None for r in rows if r["action"] == 1)
    assert all(r["target_type"] == 2 for r in rows if r["action"] in (5, 7))
    assert all((r["user_id"] is None) == (not r["success"]) for r in rows if r["action"] in (5, 7))
    user_ids = {r[0] for r in users.collect()}
    assert all(r["user_id"] in user_ids for r in rows if r["user_id"] is not None)
    balance = cap_topic_deletes(logs).collect()
    assert all(b["kept"] == b["attempts"] for b in balance)


def test_cap_on_real_logs_never_negative_from_zero(spark, data_root):
    logs = spark.read.parquet(os.path.join(data_root, "sf0.01", "logs.parquet"))
    res = cap_topic_deletes(logs).collect()
    assert res and all(r["balance"] >= 0 for r in res)


def test_generated_tables_pass_every_constraint(spark):
    from threadpulse.operators.integrity import validate_tables
    from threadpulse.plans.generate import generate_tables

    tables = generate_tables(spark, CODES, "2026-01-01", 6, 15, seed=5)
    tables["action_type"] = spark.createDataFrame(S.ACTION_TYPES, "id int, name string")
    tables["target_types"] = spark.createDataFrame(S.TARGET_TYPES, "id int, name string")
    summary = validate_tables(tables).collect()
    assert len(summary) == 25
    assert all(r["n_bad_rows"] == 0 for r in summary), [tuple(r) for r in summary if r["n_bad_rows"]]


@pytest.mark.parametrize("points", [16, 4096])
def test_a_cap_that_binds_on_many_days(spark, points):
    # Topics are created and deleted at random, with many more attempts than topics.
    rng = random.Random(8)
    start, rows, wanted, balance = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), [], [], 0
    for day in range(120):
        creates, attempts = rng.randint(0, 6), rng.randint(0, 60)
        at = lambda k: start + dt.timedelta(days=day, seconds=k)
        rows += [(5, 1, at(k), 2, k, True) for k in range(creates)]
        outcomes = [rng.random() < 0.5 for _ in range(attempts)]
        rows += [(7, 1, at(k), 2, k, ok or None) for k, ok in enumerate(outcomes)]
        cap = balance + creates
        kept = min(attempts, cap)
        balance = cap - sum(outcomes[:kept])
        wanted.append((start.date() + dt.timedelta(days=day), creates, attempts, kept, sum(outcomes[:kept]), balance))
    first = next(k for k, x in enumerate(wanted) if x[1] or x[2])
    assert sum(kept < attempts for _, _, attempts, kept, _, _ in wanted) > 100
    logs = spark.createDataFrame(rows, S.LOGS).repartition(3)
    jobs_of = lambda name: len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    for name, last in (("all", 120), ("few", 20)):
        spark.sparkContext.setJobGroup(f"cap-{points}-{name}", "")
        part = logs.where(F.col("event_time") < F.lit(start + dt.timedelta(days=last)))
        assert [tuple(r) for r in cap_topic_deletes(part, points).orderBy("day").collect()] == wanted[first:last]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert points < 60 or jobs_of(f"cap-{points}-all") <= jobs_of(f"cap-{points}-few")
