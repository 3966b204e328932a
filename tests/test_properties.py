"""Properties of the report on generated logs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threadpulse import schema as S
from threadpulse.plans.report import daily_report

UTC = dt.timezone.utc
START = dt.datetime(2026, 1, 1, tzinfo=UTC)

rows = st.lists(
    st.tuples(st.sampled_from([1, 2, 5, 7, 8, 9]), st.one_of(st.none(), st.integers(1, 5)),
              st.one_of(st.none(), st.integers(0, 10 * 24 * 3600 - 1)),
              st.one_of(st.none(), st.booleans())),
    min_size=0, max_size=40)


def _frame(spark, data):
    out = []
    for action, user, offset, ok in data:
        ts = None if offset is None else START + dt.timedelta(seconds=offset)
        out.append((action, user, ts, None, None, ok))
    return spark.createDataFrame(out, S.LOGS)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, cut=st.integers(0, 9))
def test_sub_period_is_a_slice_of_the_longer_report(spark, data, cut):
    logs = _frame(spark, data)
    long = [tuple(r) for r in daily_report(logs, "2025-12-30", "2026-01-12").collect()]
    first = dt.date(2026, 1, 1) + dt.timedelta(days=cut)
    short = [tuple(r) for r in daily_report(logs.repartition(3), first, first + dt.timedelta(days=2)).collect()]
    assert [r[0] for r in long] == [dt.date(2025, 12, 30) + dt.timedelta(days=i) for i in range(14)]
    assert short == [r for r in long if first <= r[0] <= first + dt.timedelta(days=2)]
    for r in long:
        assert 0 <= r[2] <= 100
        assert r[1] >= 0 and r[3] >= 0 and r[4] >= 0
