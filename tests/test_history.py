"""The stored history of a table against its loads."""

import datetime as dt
import random

import pytest

from threadpulse.plans import history

DAYS = [dt.date(2026, 1, 1) + dt.timedelta(days=k * k) for k in range(5)]
SCHEMA = "id bigint, title string, tags array<string>, valid boolean"


@pytest.fixture(scope="module")
def loads():
    """Loads made up for the test: rows come, go, come back, change to NULL and back."""
    rng = random.Random(4)
    return [{i: (i, rng.choice([None, "", "a"]), rng.choice([None, [], ["x", None]]), None) for i in range(30) if rng.random() < 0.7} for _ in DAYS[:-1]] + [{}]


def _plain(loads):
    found = []
    for i in range(30):
        since = None
        for day, load, before in zip(DAYS, loads, [{}, *loads]):
            if i in before and load.get(i) != before[i]:
                found.append((*before[i], since, day))
            if i in load and load[i] != before.get(i):
                since = day
        if i in loads[-1]:
            found.append((*loads[-1][i], since, None))
    return found


def test_every_load_can_be_rebuilt(spark, scratch, loads):
    for k, (day, load) in enumerate(zip(DAYS, loads)):
        table = spark.createDataFrame(list(load.values()), SCHEMA)
        history.add_load(table, "id", day, scratch)
        history.add_load(table, "id", day, scratch)
        rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
        assert rows(history.read_history(spark, scratch)) == sorted(_plain(loads[:k + 1]), key=repr)
    for day, load in zip(DAYS, loads):
        assert rows(history.rebuild_load(spark, scratch, day)) == sorted(load.values(), key=repr)
    with pytest.raises(ValueError):
        history.add_load(table, "id", DAYS[0], scratch)


def test_a_load_that_stopped_midway_is_repeated(spark, scratch, loads):
    first, second = (spark.createDataFrame(list(x.values()), SCHEMA) for x in loads[:2])
    history.add_load(first, "id", DAYS[0], scratch)
    before = sorted(map(repr, history.read_history(spark, scratch).collect()))
    # what a stopped load leaves behind: its rows without their entry in the list of loads
    spark.read.parquet(f"{scratch}/rows/load=1").write.parquet(f"{scratch}/rows/load=2")
    assert sorted(map(repr, history.read_history(spark, scratch).collect())) == before
    history.add_load(second, "id", DAYS[1], scratch)
    assert history.rebuild_load(spark, scratch, DAYS[1]).count() == len(loads[1])
