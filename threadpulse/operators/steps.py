"""Following accounts through steps that must come in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.operators.asof import DAY, time_slot


def ordered_steps(logs: DataFrame, steps: list[Column]) -> DataFrame:
    """``user_id`` and ``times``, when each account took the first steps, as far as it got.

    A step's time is that of the earliest row of the step at or after the time of
    the step before.  ``steps`` are conditions of which a row meets one at most.
    Accounts that never took the first step are left out.

    Each day of an account is searched by itself, for the times it would give
    from every step on; the days are then gone through in order.  So a very busy
    account is divided by days, and has one row a day at the end.
    """
    step = F.coalesce(*[F.when(condition, F.lit(k)) for k, condition in enumerate(steps)])
    rows = (logs.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
            .select("user_id", "event_time", step.alias("step")).where("step is not null")
            .withColumn("slot", time_slot(F.unix_micros("event_time"), DAY)).distinct())
    # From the last row of the day back to the first, rows of the same time together.
    later = Window.partitionBy("user_id", "slot").orderBy(F.desc("event_time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    nothing = F.array().cast("array<timestamp>")
    for k in reversed(range(len(steps))):
        rest = F.coalesce(F.col(f"from_{k + 1}"), nothing) if k + 1 < len(steps) else nothing
        rows = rows.withColumn(f"from_{k}", F.min(F.when(F.col("step") == k, F.concat(F.array("event_time"), rest))).over(later))
    starts = [f"from_{k}" for k in range(len(steps))]
    days = rows.groupBy("user_id", "slot").agg(*[F.min(x).alias(x) for x in starts])

    def go_on(taken: Column, day: Column) -> Column:
        return F.concat(taken, F.coalesce(F.get(day["found"], F.size(taken)), nothing))

    in_order = F.array_sort(F.collect_list(F.struct("slot", F.array(*starts).alias("found"))))
    return days.groupBy("user_id").agg(F.aggregate(in_order, nothing, go_on).alias("times")).where(F.size("times") > 0)


def registration_to_first_topic(logs: DataFrame) -> DataFrame:
    """Per registered account the times of its way to a first topic, and how many of the five steps it took.

    Registrations and messages count whether they succeeded or not.
    """
    action, succeeded = F.col("action"), F.coalesce("success", F.lit(False))
    steps = {"registered_at": action == S.REGISTER, "login_at": (action == S.LOGIN) & succeeded, "visit_at": (action == S.VISIT_TOPIC) & succeeded,
             "message_at": action == S.WRITE_MESSAGE, "topic_at": (action == S.CREATE_TOPIC) & succeeded}
    return ordered_steps(logs, list(steps.values())).select(
        "user_id", *[F.get("times", F.lit(k)).alias(name) for k, name in enumerate(steps)], F.size("times").alias("steps_done"))
