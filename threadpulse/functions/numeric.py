"""Exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.schema import PCT_TYPE


def exact_pct(numerator: Column, denominator: Column) -> Column:
    """100 * n / d on decimals, rounded to 2 places with halves away from zero.

    Integers are widened to decimal(19,0) so the quotient is exact before the
    single rounding step; the result type is decimal(26,2).  A zero or NULL
    denominator gives NULL (try_divide), never an error in ANSI mode.
    """
    n = numerator.cast("decimal(19,0)")
    d = denominator.cast("decimal(19,0)")
    return F.round(F.try_divide(n * F.lit(100), d), 2).cast(PCT_TYPE)


def zero_pct() -> Column:
    return F.lit(0).cast(PCT_TYPE)
