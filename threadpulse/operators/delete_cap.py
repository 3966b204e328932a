"""Limiting topic delete attempts to the topics alive on their day.

The balance is a recurrence: with balance B at the start of a day,
cap = B + successful creates; the first min(attempts, max(cap, 0)) delete
attempts (by time, then account, target and success) are kept, and the next
B is cap minus the successes among them.

A log is capped from its totals per day.  Only where the cap binds does it
matter which attempts come first; the failures among them are then counted over
all tasks, for all days at once.  Synthetic logs hold many short streams (shards) of at most a few dozen
attempts a day, which are folded side by side, one row per stream.
"""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.operators.events import with_utc_day
from threadpulse.operators.ids import with_dense_index
from threadpulse.session import new_work_dir

DAY_RESULT = ("struct<day:date,creates:bigint,attempts:bigint,kept:bigint,"
              "deletes:bigint,balance:bigint>")


def _rank_deletes(deletes: DataFrame, stream: str) -> DataFrame:
    order = [F.col(c).asc_nulls_last() for c in (stream, "day", "event_time", "user_id",
                                                   "target_id", "success")]
    indexed = with_dense_index(deletes, order, 0, name="_g")
    first = indexed.groupBy(stream, "day").agg(F.min("_g").alias("_g0"))
    return (indexed.join(first, [stream, "day"])
            .withColumn("_rank", F.col("_g") - F.col("_g0") + 1).drop("_g", "_g0"))


def _fold(days: Column) -> Column:
    """Fold sorted day entries into per-day results, carrying the balance."""
    zero = F.struct(F.lit(0).cast("bigint").alias("b"),
                    F.array().cast(f"array<{DAY_RESULT}>").alias("out"))

    def step(acc: Column, d: Column) -> Column:
        cap = acc["b"] + d["creates"]
        kept = F.least(d["attempts"], F.greatest(cap, F.lit(0).cast("bigint")))
        failed = F.size(F.filter(d["failed_ranks"], lambda r: r <= kept)).cast("bigint")
        deletes = kept - failed
        balance = cap - deletes
        entry = F.struct(d["day"].alias("day"), d["creates"].alias("creates"),
                         d["attempts"].alias("attempts"), kept.alias("kept"),
                         deletes.alias("deletes"), balance.alias("balance"))
        return F.struct(balance.alias("b"), F.concat(acc["out"], F.array(entry)).alias("out"))

    return F.aggregate(days, zero, step, lambda acc: acc["out"])


def delete_cap_plan(topic_events: DataFrame, stream: str) -> tuple[DataFrame, DataFrame]:
    """(per-day results, kept delete attempts) for topic events with ``day``.

    ``stream`` names independent balances (shards); rows of one stream share
    one balance.  The days of a stream are gathered into one row, each with the
    ranks of its failed attempts, so streams must have few attempts a day.
    """
    succeeded = F.coalesce(F.col("success"), F.lit(False))
    creates = (topic_events.where(F.col("action") == S.CREATE_TOPIC)
               .groupBy(stream, "day").agg(F.count_if(succeeded).alias("creates")))
    ranked = _rank_deletes(topic_events.where(F.col("action") == S.DELETE_TOPIC), stream)
    attempts = ranked.groupBy(stream, "day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.array_sort(F.collect_list(F.when(~F.coalesce(F.col("success"), F.lit(False)),
                                           F.col("_rank")))).alias("failed_ranks"))
    bounds = topic_events.groupBy(stream).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(stream, F.explode(F.sequence("lo", "hi")).alias("day"))
    per_day = (calendar.join(creates, [stream, "day"], "left").join(attempts, [stream, "day"], "left")
               .select(stream, "day",
                       F.coalesce("creates", F.lit(0).cast("bigint")).alias("creates"),
                       F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"),
                       F.coalesce("failed_ranks", F.array().cast("array<bigint>"))
                       .alias("failed_ranks")))
    folded = (per_day.groupBy(stream)
              .agg(F.array_sort(F.collect_list(F.struct("day", "creates", "attempts",
                                                        "failed_ranks"))).alias("_days"))
              .select(stream, F.explode(_fold(F.col("_days"))).alias("r"))
              .select(stream, "r.*"))
    kept = (ranked.join(folded.select(stream, "day", F.col("kept").alias("_kept")), [stream, "day"])
            .where(F.col("_rank") <= F.col("_kept")).drop("_rank", "_kept"))
    return folded, kept


class _Failures:
    """How many of a day's first attempts failed, known at some ranks only."""

    def __init__(self, attempts: int, deletes: int):
        self.attempts, self.deletes = attempts, deletes
        self.ranks, self.counts = [0, attempts], [0, attempts - deletes]

    def left(self, cap: int, upper: bool) -> int:
        """The most or fewest topics that ``cap`` may leave alive after the day's kept attempts."""
        if cap <= 0 or cap >= self.attempts:
            return cap - (self.deletes if cap > 0 else 0)
        at = bisect_left(self.ranks, cap)
        return self.counts[at if upper or self.ranks[at] == cap else at - 1]


def _walk(days: list, before: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], int]:
    """The least and greatest cap of each day, inside the bounds known ``before``, and the last balance if it is certain."""
    caps, low, high = [], 0, 0
    for (creates, known), (least, most) in zip(days, before):
        cap = max(low + creates, least), min(high + creates, most)
        caps.append(cap)
        low, high = known.left(cap[0], False), known.left(cap[1], True)
    return caps, low


def _count_failures(spark, ranked: DataFrame, days: list, caps: list[tuple[int, int]], points: int) -> None:
    """Count, for all days at once, the failed attempts up to ``points`` ranks inside the range of each day's cap."""
    spans = []
    for k, ((low, high), (_, known)) in enumerate(zip(caps, days)):
        low, high = max(low, 0), min(high, known.attempts)
        if 0 < high and low < known.attempts:
            spans.append((k, low, high, max(1, -(-(high - low) // points))))
    wanted = F.broadcast(spark.createDataFrame(spans, "k int, low bigint, high bigint, step bigint"))
    block = F.greatest(F.ceil((F.col("_rank") - F.col("low")) / F.col("step")), F.lit(0))
    counts: dict[int, dict[int, int]] = {}
    for r in (ranked.join(wanted, "k").where((F.col("_rank") <= F.col("high")) & ~F.coalesce("success", F.lit(False)))
              .groupBy("k", block.alias("block")).agg(F.count(F.lit(1)).alias("n")).collect()):
        counts.setdefault(r["k"], {})[r["block"]] = r["n"]
    for k, low, high, step in spans:
        known, found = days[k][1], counts.get(k, {})
        ranks = [*range(low, high, step), high]
        sums = list(accumulate(found.get(j, 0) for j in range(len(ranks))))
        known.ranks, known.counts = [*ranks, known.attempts], [*sums, known.attempts - known.deletes]


def cap_topic_deletes(logs: DataFrame, points: int = 4096) -> DataFrame:
    """Per-day creates, delete attempts, kept attempts, deletes and balance of the log.

    The days are walked over on the driver.  Where the cap binds, the balance depends
    on how many of the first attempts failed.  Those are counted for all days in one
    job, at up to ``points`` ranks a day.  If a day has more attempts, its balance is
    known within bounds after that, and the next job counts between them only.
    """
    spark = logs.sparkSession
    events = with_utc_day(logs.where(F.col("action").isin(S.CREATE_TOPIC, S.DELETE_TOPIC)
                                     & F.col("event_time").isNotNull()))
    is_create, succeeded = F.col("action") == S.CREATE_TOPIC, F.coalesce("success", F.lit(False))
    totals = {r["day"]: r[1:] for r in events.groupBy("day").agg(
        F.count_if(is_create & succeeded).alias("creates"), F.count_if(~is_create).alias("attempts"),
        F.count_if(~is_create & succeeded).alias("deletes")).collect()}
    columns = "day date, creates bigint, attempts bigint, kept bigint, deletes bigint, balance bigint"
    if not totals:
        return spark.createDataFrame([], columns)
    first = min(totals)
    dates = [first + dt.timedelta(days=k) for k in range((max(totals) - first).days + 1)]
    days = [(creates, _Failures(attempts, deletes)) for creates, attempts, deletes in (totals.get(d, (0, 0, 0)) for d in dates)]
    caps, last = _walk(days, [(-math.inf, math.inf)] * len(days))
    ranked = None
    while any(low < known.attempts and (low != high or low not in known.ranks and low > 0) for (low, high), (_, known) in zip(caps, days)):
        if ranked is None:
            path = new_work_dir(spark, "ranked-deletes")
            (_rank_deletes(events.where(~is_create).withColumn("_stream", F.lit(0)), "_stream")
             .select(F.datediff("day", F.lit(first)).alias("k"), "_rank", "success").write.parquet(path))
            ranked = spark.read.parquet(path)
        _count_failures(spark, ranked, days, caps, points)
        caps, last = _walk(days, caps)
    balances = [cap - creates for (cap, _), (creates, _) in zip(caps[1:], days[1:])] + [last]
    rows = [(day, creates, known.attempts, min(known.attempts, max(cap, 0)), cap - balance, balance)
            for day, (creates, known), (cap, _), balance in zip(dates, days, caps, balances)]
    return spark.createDataFrame(rows, columns)
