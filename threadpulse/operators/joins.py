"""Joining large tables to sets of keys without letting one hot key own a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key set up to this many rows is broadcast (8 bytes per id); beyond it the
# join is salted.
MAX_BROADCAST_KEYS = 2_000_000
SALT_BUCKETS = 32


def key_set(keys: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Distinct non-NULL keys of the first column, renamed ``name``, and their count."""
    distinct = (keys.select(F.col(keys.columns[0]).cast("bigint").alias(name))
                .where(F.col(name).isNotNull()).distinct())
    return distinct, distinct.count()


def join_keys(df: DataFrame, column: str, keys: DataFrame, size: int, how: str,
              max_broadcast: int = MAX_BROADCAST_KEYS, buckets: int = SALT_BUCKETS) -> DataFrame:
    """``df`` joined to a key set on ``df[column] == keys[key]`` (how: left, left_anti, left_semi).

    A counted-small key set is broadcast.  A large one is replicated once per
    salt bucket while each row of ``df`` gets a salt from a hash of its own
    values, so the rows of a hot key spread over ``buckets`` tasks; every row
    still meets exactly one replica of its key.
    """
    key = keys.columns[0]
    if size <= max_broadcast:
        return df.join(F.broadcast(keys), df[column] == keys[key], how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    replicas = keys.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    cond = (salted[column] == replicas[key]) & (salted["_salt"] == replicas["_salt"])
    joined = salted.join(replicas, cond, how)
    if how in ("left_anti", "left_semi"):
        return joined.drop("_salt")
    return joined.drop(salted["_salt"]).drop(replicas["_salt"])
