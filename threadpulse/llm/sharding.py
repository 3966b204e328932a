"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by the hash of their text, then by ``doc_id``, so equal
texts lie side by side.  Each round counts, over all partitions, the exact
bytes and rows below a set of candidate boundaries and sets new candidates
where a shard's boundary isn't exact enough yet.  Once all boundaries are,
rows move once, straight to their place.

A document counts as the UTF-8 bytes of its text (NULL: none) plus 16.  NULL
ids come first among equal texts; rows equal in text and id stay together.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.llm.storage import saved

ROW_BYTES = 16
HIGHEST = 1 << 128
FIRST_PROBES = 1024
PROBES = 15


def _keys(hashes: pd.Series, ids: pd.Series) -> np.ndarray:
    """Order keys of 16 bytes; as bytes they compare like the pair of signed integers."""
    flip = np.uint64(1 << 63)
    pair = np.empty((len(hashes), 2), ">u8")
    pair[:, 0] = hashes.to_numpy(np.int64).view(np.uint64) ^ flip
    pair[:, 1] = ids.to_numpy(np.int64).view(np.uint64) ^ flip
    return pair.view("S16").ravel()


def _bounds(probes: list[int]) -> np.ndarray:
    return np.array([p.to_bytes(16, "big") for p in probes], "S16")


def _piece(df: DataFrame, probes: list[int]) -> Column:
    """The number of ``probes`` at or below a row's key."""
    bounds = df.sparkSession.sparkContext.broadcast(_bounds(probes))

    @F.pandas_udf("int")
    def below(hashes: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds.value, _keys(hashes, ids), side="right").astype(np.int32))

    return below(F.col("_hash"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))))


def _count_below(rows: DataFrame, probes: list[int]) -> dict[int, tuple[int, int]]:
    """For each probe and the end of the key space, the exact bytes and rows below it."""
    found = {r["piece"]: (r["bytes"], r["rows"]) for r in
             rows.groupBy(_piece(rows, probes).alias("piece"))
             .agg(F.sum("_size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()}
    total, below = (0, 0), {}
    for i, probe in enumerate([*probes, HIGHEST]):
        total = tuple(map(sum, zip(total, found.get(i, (0, 0)))))
        below[probe] = total
    return below


def _between(low: int, high: int, n: int) -> set[int]:
    return {low + (high - low) * i // (n + 1) for i in range(1, n + 1)} - {low, high}


def find_splitters(rows: DataFrame, shards: int, tolerance: float,
                   rows_per_task: int) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """The first keys of shards 1 and up, and the bytes and rows below every probed key.

    A boundary is settled when its bytes are within ``tolerance`` of a shard's
    share, or no row lies between the nearest keys.  Probing goes on where more
    than ``rows_per_task`` rows lie between neighbouring keys.
    """
    known = {0: (0, 0)}
    probes = sorted(_between(0, HIGHEST, FIRST_PROBES))
    while probes:
        known.update(_count_below(rows, probes))
        keys = sorted(known)
        sums = [known[k][0] for k in keys]
        total = sums[-1]
        splitters, wanted = [], set()
        for shard in range(1, shards):
            goal = total * shard / shards
            at = max(1, bisect_left(sums, goal))
            near = min(keys[at - 1], keys[at], key=lambda k: abs(known[k][0] - goal))
            splitters.append(near)
            if abs(known[near][0] - goal) > tolerance * total / shards and known[keys[at]][1] - known[keys[at - 1]][1] > 1:
                wanted |= _between(keys[at - 1], keys[at], PROBES)
        for low, high in zip(keys, keys[1:]):
            if known[high][1] - known[low][1] > rows_per_task:
                wanted |= _between(low, high, PROBES)
        probes = sorted(wanted - known.keys())
    return splitters, known


def assign_shards(docs: DataFrame, shards: int = 40, tolerance: float = 0.002,
                  rows_per_task: int = 1_000_000) -> DataFrame:
    """``docs`` with ``size`` (bytes), ``shard`` and ``slot``, the gapless place in the shard.

    The columns replace any of these names.
    """
    # The columns of docs stay together in one, so that none clashes with those added here.
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("_hash"),
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("bigint").alias("_size"))
    keys = saved(sized.select("doc_id", "_hash", "_size"), "shard-keys")
    splitters, known = find_splitters(keys, shards, tolerance, rows_per_task)

    # Rows go to pieces of shards, small enough for a task, whose first slots the counts tell.
    starts = sorted({0, *splitters})
    last, rows_before = 0, 0
    pieces = [0]
    for key in sorted(known)[1:-1]:
        if key in splitters or known[key][1] - rows_before > rows_per_task // 2:
            pieces.append(key)
            rows_before = known[key][1]
    shard_of, first_slot = [], []
    for key in pieces:
        last = starts[bisect_left(starts, key + 1) - 1]
        shard_of.append(sum(s <= key for s in splitters))
        first_slot.append(known[key][1] - known[last][1])
    spark = docs.sparkSession
    places = spark.createDataFrame(list(zip(range(1, len(pieces) + 1), shard_of, first_slot)),
                                   "_piece int, _shard int, _first bigint")
    inside = Window.partitionBy("_piece").orderBy("_hash", "doc_id")
    return (sized.withColumn("_piece", _piece(sized, pieces))
            .withColumn("_row", F.row_number().over(inside))
            .join(F.broadcast(places), "_piece")
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")],
                    F.col("_size").alias("size"), F.col("_shard").alias("shard"), (F.col("_first") + F.col("_row") - 1).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write ``docs`` as Parquet, one folder per shard, each file in slot order."""
    assign_shards(docs, shards).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
