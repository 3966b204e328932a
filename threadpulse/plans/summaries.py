"""Small summaries stored per day, from which any period is answered without the log.

``activity`` holds a sketch of the accounts active on each day.  Sketches are
merged, not replaced: new log rows renew those of their days only, and a row
that is added again changes nothing, so a load that stopped midway is simply
repeated.  A renewed day gets a new row with a higher version.

``waits`` holds, per registration day, the number of accounts and a sketch of their
waits for the first message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadpulse import schema as S
from threadpulse.functions.dates import utc_day
from threadpulse.operators.calendars import calendar_range, check_period
from threadpulse.operators.events import with_utc_day
from threadpulse.operators.steps import ordered_steps
from threadpulse.session import path_exists

# 2^14 registers, 16 KB: a standard error of 0.8%.
ACCOUNT_PRECISION = 14
# A rank error of about 0.4%.
WAIT_PRECISION = 800

ACTIVITY = "day date, version bigint, accounts binary"


def _stored_activity(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, f"{store}/activity"):
        return spark.createDataFrame([], ACTIVITY)
    return spark.read.schema(ACTIVITY).parquet(f"{store}/activity")


def read_activity(spark: SparkSession, store: str) -> DataFrame:
    """``day`` and the current sketch of its accounts."""
    return _stored_activity(spark, store).groupBy("day").agg(F.max_by("accounts", "version").alias("accounts"))


def add_activity(logs: DataFrame, store: str) -> None:
    """Merge the accounts of new log rows into the sketches of their UTC dates."""
    spark = logs.sparkSession
    rows = with_utc_day(logs.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()))
    new = rows.groupBy("day").agg(F.hll_sketch_agg("user_id", ACCOUNT_PRECISION).alias("new"))
    version = (_stored_activity(spark, store).agg(F.max("version")).first()[0] or 0) + 1
    merged = new.join(read_activity(spark, store), "day", "left").select(
        "day", F.lit(version).cast("bigint").alias("version"), F.coalesce(F.hll_union("new", "accounts"), "new").alias("accounts"))
    merged.coalesce(1).write.mode("append").parquet(f"{store}/activity")


def active_accounts(spark: SparkSession, store: str, from_date, to_date) -> DataFrame:
    """The accounts active in every period of days between two dates, from the stored sketches.

    An account may be counted in two sketches that are merged, so every period is
    made of two blocks of days that may overlap, each as long as the greatest power
    of two that fits.  There is one sketch per first day and block length.
    """
    first, last = check_period(from_date, to_date)
    by_day = Window.orderBy("day")  # one row per day
    blocks = calendar_range(spark, first, last).join(read_activity(spark, store), "day", "left").withColumnRenamed("accounts", "b0")
    levels = ((last - first).days + 1).bit_length()
    for k in range(1, levels):
        half = F.col(f"b{k - 1}")
        other = F.lead(half, 1 << (k - 1)).over(by_day)
        blocks = blocks.withColumn("_other", other).withColumn(f"b{k}", F.coalesce(F.hll_union(half, "_other"), half, "_other")).drop("_other")
    sketches = blocks.select("day", F.posexplode(F.array(*[f"b{k}" for k in range(levels)])).alias("level", "accounts"))
    days = calendar_range(spark, first, last).select(F.col("day").alias("from_day"))
    periods = days.select("from_day", F.explode(F.sequence("from_day", F.lit(last))).alias("to_day"))
    length = F.datediff("to_day", "from_day") + 1
    periods = periods.withColumn("level", F.length(F.bin(length)) - 1)
    periods = periods.withColumn("second", F.date_add("to_day", 1 - F.expr("cast(pow(2, level) as int)")))
    left = sketches.select(F.col("day").alias("from_day"), "level", F.col("accounts").alias("one"))
    right = sketches.select(F.col("day").alias("second"), "level", F.col("accounts").alias("two"))
    both = periods.join(left, ["from_day", "level"]).join(right, ["second", "level"])
    merged = F.coalesce(F.hll_union("one", "two"), "one", "two")
    return both.select("from_day", "to_day", F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double").alias("approx_accounts"))


def store_first_message_waits(logs: DataFrame, store: str) -> None:
    """Summarise, per registration date, how long accounts waited before their first message."""
    ways = ordered_steps(logs, [F.col("action") == S.REGISTER, F.col("action") == S.WRITE_MESSAGE])
    times = ways.select(F.get("times", F.lit(0)).alias("registered_at"), F.get("times", F.lit(1)).alias("wrote_at"))
    wait = F.floor((F.unix_micros("wrote_at") - F.unix_micros("registered_at")) / 1_000_000).cast("bigint")
    (times.select(utc_day("registered_at").alias("day"), wait.alias("wait")).groupBy("day")
     .agg(F.count(F.lit(1)).alias("n_accounts"), F.count("wait").alias("n_wrote"), F.kll_sketch_agg_bigint("wait", WAIT_PRECISION).alias("waits"))
     .coalesce(1).write.mode("overwrite").parquet(f"{store}/waits"))


def first_message_wait(spark: SparkSession, store: str, from_date, to_date, days: int = 30) -> DataFrame:
    """Per date, the waits of accounts registered in the ``days`` dates up to it, from the stored summaries."""
    first, last = check_period(from_date, to_date)
    stored = spark.read.parquet(f"{store}/waits")
    counted_on = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    found = (stored.select(counted_on.alias("day"), "n_accounts", "n_wrote", F.when(F.col("n_wrote") > 0, F.col("waits")).alias("waits"))
             .where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("day")
             .agg(F.sum("n_accounts").alias("n_accounts"), F.sum("n_wrote").alias("n_wrote"),
                  F.kll_merge_agg_bigint("waits", WAIT_PRECISION).alias("waits")))

    def quantile(share: float):
        return F.when(F.col("n_wrote") > 0, F.kll_sketch_get_quantile_bigint("waits", F.lit(share)))

    none = F.lit(0).cast("bigint")
    return calendar_range(spark, first, last).join(found, "day", "left").select(
        "day", F.coalesce("n_accounts", none).alias("n_accounts"), F.coalesce("n_wrote", none).alias("n_wrote"),
        quantile(0.5).alias("wait_p50"), quantile(0.9).alias("wait_p90"))
