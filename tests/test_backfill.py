"""Late rows: only the report days that they change come back, and no row is lost or added twice."""

import datetime as dt

from threadpulse import schema as S
from threadpulse.plans.ingest import backfill_changed_days

HEADER = "action,user_id,timestamp,target_type,target_id,success"


def _lines(spark, batch, *lines):
    rows = [(f"incoming/{batch}/logs.csv", n, line) for n, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_backfill_returns_changed_days_of_each_call(spark, scratch):
    first = dt.datetime(2026, 1, 1, 10, tzinfo=dt.timezone.utc)
    logs = spark.createDataFrame([(8, 1, first, 1, 1, True), (5, 1, first, 2, 1, True)], S.LOGS)

    def backfill(lines):
        rows = backfill_changed_days(logs, lines, scratch, "2026-01-01", "2026-01-04").collect()
        return sorted((r["day"].isoformat(), str(r["anon_messages_pct"]), r["total_messages"], r["new_topics"],
                       str(r["topic_growth_pct"])) for r in rows)

    early = _lines(spark, 1, "8,,2026-01-02 10:00:00,1,5,True", ",5,2026-01-03 00:00:00,,,True")
    assert backfill(early) == [("2026-01-02", "100.00", 1, 0, "0.00")]
    assert backfill(early) == []
    later = _lines(spark, 2, "8,1,2026-01-02 11:00:00,1,6,True", "5,1,2026-01-03 11:00:00,2,7,True")
    assert backfill(later) == [("2026-01-02", "50.00", 2, 0, "0.00"), ("2026-01-03", "0.00", 0, 1, "100.00")]
    assert backfill(_lines(spark, 3)) == []
