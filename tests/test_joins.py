"""Key-set joins give the same rows broadcast or salted, hot keys included."""

from threadpulse.operators.joins import join_keys, key_set


def test_salted_and_broadcast_joins_agree(spark):
    # made-up rows: key 7 is hot, key 5 has a NULL neighbour, key 9 is absent
    rows = [(7, i) for i in range(300)] + [(5, 1), (None, 2), (9, 3), (5, 1)]
    df = spark.createDataFrame(rows, "k long, v long")
    keys, n = key_set(spark.createDataFrame([(7,), (5,), (5,), (None,), (11,)], "id long"), "_key")
    assert n == 3
    for how in ("left", "left_anti", "left_semi"):
        fast = sorted(map(tuple, join_keys(df, "k", keys, n, how).collect()), key=repr)
        salted = sorted(map(tuple, join_keys(df, "k", keys, n, how, max_broadcast=0, buckets=8)
                            .collect()), key=repr)
        assert fast == salted, how
    left = join_keys(df, "k", keys, n, "left", max_broadcast=0, buckets=8)
    assert left.count() == len(rows)
    assert left.columns == ["k", "v", "_key"]
