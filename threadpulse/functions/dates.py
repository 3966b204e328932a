"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(column: str) -> Column:
    """UTC calendar date of a timestamp column, whatever the session zone.

    Integer arithmetic on microseconds since the epoch: floor division by the
    length of a day, so 23:59:59.999999 stays on its day and pre-1970 instants
    round down as well.
    """
    micros = f"unix_micros(`{column}`)"
    return F.expr(
        f"date_from_unix_date(CAST(({micros} - pmod({micros}, {MICROS_PER_DAY}L))"
        f" div {MICROS_PER_DAY}L AS INT))"
    )


def to_date_value(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(day: dt.date) -> dt.datetime:
    """The instant a UTC day starts, as an aware datetime (becomes a TIMESTAMP literal)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def event_time_in_days(column: str, first: dt.date, last: dt.date) -> Column:
    """Predicate on the raw timestamp for days first..last, so Parquet can skip row groups."""
    start = utc_midnight(first)
    end = utc_midnight(last + dt.timedelta(days=1))
    col = F.col(column)
    return (col >= F.lit(start)) & (col < F.lit(end))
