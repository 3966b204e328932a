"""Dense ids against a global row_number on data with ties, NULLs and a hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from threadpulse.operators.ids import with_dense_index


def _rows(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        # made-up rows: a third share one hot key, some keys are NULL or tied
        hot = rng.random() < 0.33
        key = 7 if hot else rng.choice([None, rng.randrange(50)])
        rows.append((key, rng.choice([None, rng.randrange(5)]), i % 17))
    return rows


def test_dense_index_matches_global_row_number(spark):
    df = spark.createDataFrame(_rows(3), "k long, t long, v long")
    order = [F.col("k").asc_nulls_last(), F.col("t").asc_nulls_last(), F.col("v").asc_nulls_last()]
    want = sorted((tuple(r) for r in df.withColumn(
        "id", F.row_number().over(Window.orderBy(*order)) + 100).collect()), key=repr)
    for parts in (1, 5, 23):
        got = sorted((tuple(r) for r in with_dense_index(df.repartition(parts), order, 100).collect()),
                     key=repr)
        assert got == want
    ids = [r["id"] for r in with_dense_index(df, order, 0, num_partitions=9).collect()]
    assert sorted(ids) == list(range(1, 3001))
