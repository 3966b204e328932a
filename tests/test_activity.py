"""Activity views against SQL, exact counts and plain walks over the rows."""

import datetime as dt
import os
from bisect import bisect_left
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import threadpulse.operators as ops_pkg
from compare import assert_same, duck_rows
from threadpulse import jobs
from threadpulse import schema as S
from threadpulse.operators import activity as ACT
from threadpulse.operators.presence import accounts_online
from threadpulse.operators.steps import registration_to_first_topic
from threadpulse.operators.topics import message_topic_state
from threadpulse.plans import summaries

OPS = Path(ops_pkg.__file__).parent
T0 = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
JOBS = [jobs.active_accounts_30_days, jobs.message_topic_state, jobs.accounts_online, jobs.registration_to_first_topic]


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def exact_days(logs) -> dict[dt.date, set[int]]:
    """The accounts active on each UTC date."""
    found = {}
    for r in logs.where("user_id is not null and event_time is not null").selectExpr("user_id", "unix_micros(event_time) as t").distinct().collect():
        found.setdefault(dt.date(1970, 1, 1) + dt.timedelta(days=r.t // 86_400_000_000), set()).add(r.user_id)
    return found


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_matches_sql(spark, data_root, job, sf):
    tables = os.path.join(data_root, sf)
    assert_same(job(spark, tables), tables, (OPS / f"{job.__name__}.sql").read_text())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_nearly_all_pairs_of_alike_topics_are_found(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    wanted = set(duck_rows(tables, (OPS / "topics_shared_authors.sql").read_text()))
    found = [tuple(r) for r in jobs.topics_shared_authors(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) <= wanted
    assert len(found) >= 0.95 * len(wanted)


def test_any_period_is_answered_from_stored_days(spark, data_root, scratch):
    logs = spark.read.parquet(os.path.join(data_root, "odd", "logs.parquet"))
    late = F.col("event_time") >= F.lit(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))
    first = logs.where(~late | (F.col("user_id") % 3 > 0))
    summaries.add_activity(first, scratch)
    before = {r.day: r.version for r in spark.read.parquet(f"{scratch}/activity").collect()}
    # Only the days of the new rows are written again; rows that come twice change nothing.
    rest = logs.where(late & (F.col("user_id") % 3 == 0))
    for version in (2, 3):
        summaries.add_activity(rest, scratch)
        renewed = {r.day for r in spark.read.parquet(f"{scratch}/activity").where(F.col("version") == version).collect()}
        assert renewed and min(renewed) >= dt.date(2026, 3, 1) and len(renewed) < len(before)
    exact = exact_days(logs)
    start, end = dt.date(2026, 1, 25), dt.date(2026, 4, 3)
    rows = {(r.from_day, r.to_day): r.approx_accounts for r in summaries.active_accounts(spark, scratch, start, end).collect()}
    n = (end - start).days + 1
    assert len(rows) == n * (n + 1) // 2
    for i in range(n):
        seen = set()
        for k in range(i, n):
            seen |= exact.get(start + dt.timedelta(days=k), set())
            got = rows[start + dt.timedelta(days=i), start + dt.timedelta(days=k)]
            assert abs(got - len(seen)) <= 0.05 * len(seen), (i, k, got, len(seen))


def test_periods_without_activity_count_nobody(spark, scratch):
    summaries.add_activity(spark.createDataFrame([(3, None, T0, None, None, True), (3, 1, None, None, None, True)], S.LOGS), scratch)
    assert {r.approx_accounts for r in summaries.active_accounts(spark, scratch, "2026-01-01", "2026-01-05").collect()} == {0.0}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_waits_before_the_first_message(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    registered, wrote = {}, {}
    for r in spark.read.parquet(f"{tables}/logs.parquet").where("user_id is not null and event_time is not null and action in (2, 8)").selectExpr(
            "user_id", "action", "unix_micros(event_time) as t").collect():
        (registered if r.action == 2 else wrote).setdefault(r.user_id, []).append(r.t)
    waits = []
    for user, times in registered.items():
        start = min(times)
        later = [t for t in wrote.get(user, []) if t >= start]
        waits.append((dt.date(1970, 1, 1) + dt.timedelta(days=start // 86_400_000_000), (min(later) - start) // 1_000_000 if later else None))
    rows = jobs.first_message_wait(spark, tables).collect()
    assert len(rows) == 99
    for r in rows:
        own = [w for day, w in waits if r.day - dt.timedelta(days=29) <= day <= r.day]
        known = sorted(w for w in own if w is not None)
        assert (r.n_accounts, r.n_wrote) == (len(own), len(known))
        for share, value in ((0.5, r.wait_p50), (0.9, r.wait_p90)):
            if not known:
                assert value is None
                continue
            assert bisect_left(known, value) <= (share + 0.02) * len(known)
            assert bisect_left(known, value + 1) >= (share - 0.02) * len(known)


def test_accounts_are_online_until_logout_next_login_or_timeout(spark):
    # logins and logouts are made up for the test
    events = [(3, 1, 0), (3, 1, 1), (4, 1, 2), (3, 2, 2), (4, 2, 2), (3, 3, 2), (4, 4, 3), (3, 5, 11.5), (3, 1, 11.75)]
    logs = spark.createDataFrame([(a, u, at(h), None, None, True) for a, u, h in events] + [(3, 9, at(1), None, None, None)], S.LOGS)
    rows = [tuple(r)[1:] for r in accounts_online(logs, "2026-01-05", "2026-01-07").orderBy("day").collect()]
    # On the second day accounts 3, 5 and 1 are still online; 3 times out at 02:00.
    midnight = lambda day: dt.datetime(2026, 1, day)
    assert rows == [(3, dt.datetime(2026, 1, 5, 23, 45)), (3, midnight(6)), (0, midnight(7))]


def test_steps_before_their_turn_do_not_count(spark):
    # actions are made up for the test; they reach over several days, and some happen at the same time
    ways = {1: [(5, 0), (2, 1), (3, 1), (6, 1), (8, 1), (5, 1)], 2: [(3, 0), (2, 5), (6, 6), (3, 30), (8, 31), (6, 60), (5, 61), (8, 90), (2, 91)], 3: [(3, 1)], 4: [(2, 3)]}
    rows = [(a, u, at(h), None, None, True if a != 2 else None) for u, way in ways.items() for a, h in way]
    found = {r.user_id: tuple(r)[1:] for r in registration_to_first_topic(spark.createDataFrame(rows, S.LOGS)).collect()}
    plain = lambda hours: tuple(None if h is None else at(h).replace(tzinfo=None) for h in hours)
    assert found == {1: (*plain([1] * 5), 5), 2: (*plain([5, 30, 60, 90, None]), 4), 4: (*plain([3, None, None, None, None]), 1)}


def test_a_deletion_is_later_than_a_creation_at_the_same_time(spark):
    # topics and messages are made up for the test
    logs = spark.createDataFrame([(5, 1, at(0), 2, 10, True), (7, 1, at(0), 2, 10, True), (5, 1, at(50), 2, 10, True), (7, 1, at(60), 2, 10, False),
                                  (7, 1, at(61), 1, 10, True), (5, 1, at(1), 2, 11, True)], S.LOGS)
    written = [(1, 10, -1), (2, 10, 0), (3, 10, 40), (4, 10, 50), (5, 10, 500), (6, 11, 0), (7, 12, 5), (8, 11, 1), (8, 11, 1)]
    messages = spark.createDataFrame([(i, "x", t, None, at(h)) for i, t, h in written], S.MESSAGES)
    found = {r.id: (r.state, r.since and (r.since - at(0).replace(tzinfo=None)) // dt.timedelta(hours=1)) for r in message_topic_state(messages, logs).collect()}
    assert found == {1: ("none", None), 2: ("deleted", 0), 3: ("deleted", 0), 4: ("open", 50), 5: ("open", 50), 6: ("none", None), 7: ("none", None), 8: ("open", 1)}


def test_visits_of_a_larger_log_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ACT, "ROWS_PER_TASK", 100)
    # made-up actions: 300 accounts act ten times, the last time after a pause
    logs = spark.range(3000).selectExpr(
        "3 AS action", "id % 300 AS user_id",
        "timestamp_seconds(1767225600 + 600 * (id div 300) + if(id >= 2700, 3600, 0)) AS event_time")
    visits = ACT.account_sessions(logs)
    assert visits.rdd.getNumPartitions() == 30
    assert {(r["n_events"], r["count"]) for r in visits.groupBy("n_events").count().collect()} == {(9, 300), (1, 300)}
