"""The whole way from generated data to the report."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from threadpulse import schema as S
from threadpulse.plans import generate
from threadpulse.plans.generate import read_dataset_csv


def test_full_run_reports_what_the_generated_log_says(spark, scratch):
    dictionaries = {"action_type": spark.createDataFrame(S.ACTION_TYPES, "id int, name string"),
                    "target_types": spark.createDataFrame(S.TARGET_TYPES, "id int, name string")}
    rows = {r.day: tuple(r)[1:] for r in generate.full_run(spark, dictionaries, scratch, "2026-01-01", 6, 20, seed=5).collect()}
    pct = lambda part, whole: (Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP) if whole else Decimal(0)
    log = read_dataset_csv(spark, f"{scratch}/data")["logs"].collect()
    total, wanted = 0, {}
    for k in range(7):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=k)
        own = [r for r in log if r["event_time"].date() == day]
        messages = [r["user_id"] for r in own if r["action"] == S.WRITE_MESSAGE]
        created, deleted = (sum(r["action"] == a and r["success"] is True for r in own) for a in (S.CREATE_TOPIC, S.DELETE_TOPIC))
        new = {r["user_id"] for r in own if r["action"] == S.REGISTER} - {None}
        wanted[day] = (len(new), pct(messages.count(None), len(messages)), len(messages), created, pct(created - deleted, total))
        total += created - deleted
    assert sum(x[2] for x in wanted.values()) > 0 and rows == wanted
