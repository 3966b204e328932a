"""Pairs of topics that largely the same accounts write in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Of pairs with a similarity of 0.3 about 98% agree in one of 40 pairs of hashes, and nearly all more similar ones.
BANDS = 40


def topics_shared_authors(messages: DataFrame, least: float = 0.3, bands: int = BANDS) -> DataFrame:
    """Pairs of topics whose writers are alike: those of both are at least ``least`` of those of either.

    Every topic gets twice as many smallest hashes of its writers (a MinHash
    signature) as there are ``bands``; they are aggregated before the shuffle, so no
    task holds the writers of a busy topic.  Only topics that agree in both hashes of
    a band are compared, by counting the writers they share.  A topic is met by others of
    its size only, and the writers of the smaller one are looked up in the larger.
    """
    writers = messages.where("topic is not null and author is not null").select("topic", "author").distinct()
    minima = [F.min(F.xxhash64("author", F.lit(k))).alias(f"h{k}") for k in range(2 * bands)]
    signed = writers.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), *minima)
    keys = F.array(*[F.xxhash64(F.lit(k), f"h{2 * k}", f"h{2 * k + 1}") for k in range(bands)])
    banded = signed.select("topic", "n", F.explode(keys).alias("band"))
    other = banded.select(F.col("topic").alias("larger"), F.col("n").alias("n_larger"), "band")
    ordered = (F.col("n") < F.col("n_larger")) | ((F.col("n") == F.col("n_larger")) & (F.col("topic") < F.col("larger")))
    alike = (banded.join(other, "band").where(ordered & (F.col("n") >= least * F.col("n_larger")))
             .select("topic", "larger", "n", "n_larger").distinct())
    of_larger = writers.select(F.col("topic").alias("larger"), "author")
    shared = (alike.join(writers, "topic").join(of_larger, ["larger", "author"])
              .groupBy("topic", "larger", "n", "n_larger").agg(F.count(F.lit(1)).alias("n_shared")))
    similarity = F.col("n_shared") / (F.col("n") + F.col("n_larger") - F.col("n_shared"))
    return shared.select(F.least("topic", "larger").alias("topic_a"), F.greatest("topic", "larger").alias("topic_b"), "n_shared",
                         similarity.alias("similarity")).where(F.col("similarity") >= least)
