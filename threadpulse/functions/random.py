"""Seeded random values as pure functions of (seed, table, row key, field).

The same seed gives the same value for a row whatever the partitioning,
executor count or retry, because nothing depends on task order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1_000_000


def _hash(seed: int, table: str, field: str, *key: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(table), F.lit(field), *key)


def uniform_int(seed: int, table: str, field: str, n, *key: Column) -> Column:
    """Uniform integer in [0, n)."""
    bound = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(_hash(seed, table, field, *key), bound.cast("bigint"))


def chance(seed: int, table: str, field: str, p: float, *key: Column) -> Column:
    """True with probability p."""
    return uniform_int(seed, table, field, _SCALE, *key) < F.lit(int(round(p * _SCALE)))
