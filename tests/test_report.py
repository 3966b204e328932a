"""The daily report on a hand-checked log, its edge cases and the snapshot rules."""

import datetime as dt
from decimal import Decimal

import pytest

from threadpulse import jobs
from threadpulse import schema as S
from threadpulse.operators.topics import previous_topic_total
from threadpulse.plans import snapshot as SN
from threadpulse.plans.report import daily_report

UTC = dt.timezone.utc


def t(s, zone=UTC):
    return dt.datetime.fromisoformat(s).replace(tzinfo=zone)


PLUS10 = dt.timezone(dt.timedelta(hours=10))

# A made-up log whose report was worked out by hand.
GOLDEN_LOGS = [
    (2, 1, t("2026-01-01 00:00:00"), None, None, True),
    (2, 1, t("2026-01-01 08:05:00"), None, None, True),
    (2, 2, t("2026-01-01 08:10:00"), None, None, False),
    (2, None, t("2026-01-01 08:15:00"), None, None, True),
    (5, 1, t("2026-01-01 09:00:00"), 2, 1, True),
    (5, 1, t("2026-01-01 10:00:00"), 2, 2, True),
    (5, 3, t("2026-01-01 11:00:00"), 2, 3, True),
    (8, None, t("2026-01-01 12:00:00"), 1, 1, True),
    (8, 1, t("2026-01-01 13:00:00"), 1, 2, True),
    (8, 2, t("2026-01-01 14:00:00"), 1, 3, False),
    (5, None, t("2026-01-02 10:00:00"), 2, 1, False),
    (5, 1, t("2026-01-03 09:59:59", PLUS10), 2, 999, True),
    (7, 1, t("2026-01-04 01:00:00"), 2, 1, True),
    (7, 1, t("2026-01-04 02:00:00"), 2, 1, True),
    (7, 1, t("2026-01-04 03:00:00"), 2, 2, True),
    (7, 3, t("2026-01-04 04:00:00"), 2, 3, True),
    (7, None, t("2026-01-04 05:00:00"), 2, 3, False),
    (7, 1, t("2026-01-05 01:00:00"), 2, 1, True),
    (8, None, t("2026-01-05 02:00:00"), 1, 1, True),
    (5, 1, t("2026-01-06 01:00:00"), 2, 1, True),
    (5, 1, t("2026-01-06 02:00:00"), 2, 1, True),
    (5, None, t("2026-01-07 01:00:00"), 2, 1, False),
    (1, None, t("2026-01-08 23:59:59"), None, None, True),
]

D = Decimal
BALANCE = [
    ("2026-01-01", 3, 3, None), ("2026-01-02", 1, 4, D("33.33")), ("2026-01-03", 0, 4, D("0.00")),
    ("2026-01-04", -4, 0, D("-100.00")), ("2026-01-05", -1, -1, None),
    ("2026-01-06", 2, 1, D("-200.00")), ("2026-01-07", 0, 1, D("0.00")),
]
REPORT = [
    ("2025-12-31", 0, "0.00", 0, 0, "0.00"), ("2026-01-01", 2, "33.33", 3, 3, "0.00"),
    ("2026-01-02", 0, "0.00", 0, 1, "33.33"), ("2026-01-03", 0, "0.00", 0, 0, "0.00"),
    ("2026-01-04", 0, "0.00", 0, 0, "-100.00"), ("2026-01-05", 0, "100.00", 1, 0, "0.00"),
    ("2026-01-06", 0, "0.00", 0, 2, "-200.00"), ("2026-01-07", 0, "0.00", 0, 0, "0.00"),
    ("2026-01-08", 0, "0.00", 0, 0, "0.00"), ("2026-01-09", 0, "0.00", 0, 0, "0.00"),
]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN_LOGS, S.LOGS)


def _report_rows(df):
    return [(r["day"].isoformat(), r["new_accounts"], str(r["anon_messages_pct"]),
             r["total_messages"], r["new_topics"], str(r["topic_growth_pct"])) for r in df.collect()]


def test_golden_balance(golden):
    from threadpulse.operators.topics import with_growth_pct
    rows = with_growth_pct(previous_topic_total(golden)).orderBy("day").collect()
    got = [(r["day"].isoformat(), r["change"], r["total_topics"], r["topic_growth_pct"]) for r in rows]
    assert got == BALANCE


def test_golden_report(golden):
    assert _report_rows(daily_report(golden, "2025-12-31", "2026-01-09")) == REPORT


def test_golden_report_in_any_session_zone(spark, golden):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert _report_rows(daily_report(golden, "2025-12-31", "2026-01-09")) == REPORT
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_one_day_report_keeps_full_history_growth(golden):
    assert _report_rows(daily_report(golden, "2026-01-02", "2026-01-02")) == [REPORT[2]]


def test_reversed_period_is_an_error(golden):
    with pytest.raises(ValueError):
        daily_report(golden, "2026-01-05", "2026-01-01")


def test_empty_log_gives_zeros_and_null_freshness(spark, scratch):
    empty = spark.createDataFrame([], S.LOGS)
    rows = _report_rows(daily_report(empty, "2026-01-01", "2026-01-02"))
    assert rows == [("2026-01-01", 0, "0.00", 0, 0, "0.00"), ("2026-01-02", 0, "0.00", 0, 0, "0.00")]
    stored = SN.build_snapshot(empty, scratch)
    assert stored.count() == 0
    assert SN.snapshot_freshness(empty, stored).first()["dates_are_equal"] is None


def _with_ids(spark, rows):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)],
                                 "id long, " + S.LOGS.simpleString()[7:-1].replace(":", " "))


def test_last_day_rule_misses_a_backfill_but_version_rule_does_not(spark, scratch):
    base = [r for r in GOLDEN_LOGS if r[2] != t("2026-01-08 23:59:59")]
    logs = _with_ids(spark, base)
    SN.refresh_by_last_day(logs, f"{scratch}/last_day")
    SN.refresh_by_version(logs, f"{scratch}/version")
    late = base + [(5, 1, t("2026-01-02 12:00:00"), 2, 5, True)]
    logs2 = _with_ids(spark, late)
    stale = {r["day"].isoformat(): r["topic_growth_pct"]
             for r in SN.refresh_by_last_day(logs2, f"{scratch}/last_day").collect()}
    fresh = {r["day"].isoformat(): r["topic_growth_pct"]
             for r in SN.refresh_by_version(logs2, f"{scratch}/version").collect()}
    assert stale["2026-01-02"] == D("33.33")
    assert fresh["2026-01-02"] == D("66.67")


def test_last_day_without_topic_event_always_rebuilds(spark, golden, scratch):
    SN.refresh_by_last_day(golden, scratch)
    SN.refresh_by_last_day(golden, scratch)
    assert SN.current_entry(spark, scratch)["version"] == 2
    assert SN.snapshot_freshness(golden, SN.read_series(spark, scratch)).first()["dates_are_equal"] is False


def test_version_rule_skips_unchanged_log(spark, golden, scratch):
    logs = _with_ids(spark, GOLDEN_LOGS)
    SN.refresh_by_version(logs, scratch)
    SN.refresh_by_version(logs, scratch)
    assert SN.current_entry(spark, scratch)["version"] == 1


def test_version_rule_merges_appended_rows_without_a_full_rebuild(spark, scratch):
    base = GOLDEN_LOGS[:15]
    SN.refresh_by_version(_with_ids(spark, base), scratch)
    grown = _with_ids(spark, GOLDEN_LOGS)
    merged = sorted(tuple(r) for r in SN.refresh_by_version(grown, scratch).collect())
    entry = SN.current_entry(spark, scratch)
    assert (entry["log_rows"], entry["log_max_id"]) == (len(GOLDEN_LOGS), len(GOLDEN_LOGS))
    assert "/changes/v=" in entry["changes_path"]
    full = sorted(tuple(r) for r in SN.build_snapshot(grown, f"{scratch}-full").collect())
    assert merged == full
    # a reload that rewrites ids is not an append: it rebuilds in full
    reordered = _with_ids(spark, list(reversed(GOLDEN_LOGS)))
    again = sorted(tuple(r) for r in SN.refresh_by_version(reordered.where("id > 3"), scratch).collect())
    assert again == sorted(tuple(r) for r in SN.build_snapshot(reordered.where("id > 3"),
                                                              f"{scratch}-full2").collect())


def test_retention_boundaries(spark):
    from threadpulse.operators.activity import account_retention
    # made-up accounts: 1 returns on day +7, 2 on day +8, 3 only acts on its
    # registration day, 4 registers twice (the first return also counts)
    rows = [(2, 1, t("2026-01-01 10:00:00"), None, None, True),
            (3, 1, t("2026-01-08 23:00:00"), None, None, True),
            (2, 2, t("2026-01-01 11:00:00"), None, None, False),
            (8, 2, t("2026-01-09 01:00:00"), 1, 1, True),
            (2, 3, t("2026-01-01 12:00:00"), None, None, True),
            (6, 3, t("2026-01-01 13:00:00"), None, None, True),
            (2, 4, t("2026-01-01 09:00:00"), None, None, True),
            (2, 4, t("2026-01-03 09:00:00"), None, None, True),
            (2, None, t("2026-01-01 09:00:00"), None, None, True)]

    def retention(log):
        return {r["day"].isoformat(): tuple(r)[1:] for r in account_retention(spark.createDataFrame(log, S.LOGS)).collect()}

    later = (1, None, t("2026-02-02 00:00:00"), None, None, True)
    assert retention([*rows, later]) == {"2026-01-01": (4, 2, 3, D("50.00")), "2026-01-03": (1, 0, 0, D("0.00"))}
    # the log ends on January 9: too early for most shares
    assert retention(rows) == {"2026-01-01": (4, 2, None, D("50.00")), "2026-01-03": (1, None, None, None)}


def test_growth_jobs_on_the_worked_log(spark, golden, scratch):
    golden.write.parquet(f"{scratch}/logs.parquet")

    def rows(job, *columns):
        return [(r["day"].isoformat(), *(r[c] for c in columns)) for r in job(spark, scratch).orderBy("day").collect()]

    assert [r[1] for r in rows(jobs.gap_fill_topic_changes, "change")] == [b[1] for b in BALANCE]
    assert [r[1] for r in rows(jobs.running_topic_total, "total_topics")] == [b[2] for b in BALANCE]
    assert [r[1] for r in rows(jobs.previous_topic_total, "previous_total")] == [None, *(b[2] for b in BALANCE[:-1])]
    for job in (jobs.topic_growth_pct, jobs.topic_growth_snapshot):
        assert rows(job, "topic_growth_pct") == [(b[0], b[3]) for b in BALANCE]
    joined = {r[0]: str(r[1]) for r in rows(jobs.calendar_join_growth, "topic_growth_pct")}
    assert {r[0]: r[5] for r in REPORT[1:]}.items() <= joined.items()


def test_topic_lifetimes(spark, golden):
    from threadpulse.operators.topics import topic_lifetimes
    more = spark.createDataFrame([(5, 1, t("2026-01-03 09:00:00"), 2, 50, True), (7, 1, t("2026-01-02 23:00:00"), 2, 50, True),
                                  (7, 1, t("2026-01-02 23:00:00"), 2, None, True), (7, 1, t("2026-01-02 23:00:00"), 2, 60, True)], S.LOGS)
    rows = topic_lifetimes(golden.union(more)).collect()
    assert {r["topic_id"]: r["days_alive"] for r in rows} == {1: 3, 2: 3, 3: 3, 999: None, 50: -1, 60: None}
    assert {r["topic_id"] for r in rows if r["created_at"] is None} == {60}
