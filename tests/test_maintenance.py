"""Default filling and refused deletes on small made-up tables."""

import datetime as dt

import pytest

from threadpulse import schema as S
from threadpulse.plans.maintenance import DeleteRefused, delete_users_set_null, fill_defaults

NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def test_only_omitted_columns_get_defaults(spark):
    # made-up topics: one staged without deleted/created_at, one with an explicit NULL
    omitted = spark.createDataFrame([(1, "t", "x", 5)], "id long, title string, text string, author long")
    row = fill_defaults(omitted, "topics", NOW).first()
    assert row["deleted"] is False and row["created_at"] == dt.datetime(2026, 4, 1)
    present = spark.createDataFrame([(2, "t", "x", 5, None, None)], S.TOPICS)
    kept = fill_defaults(present, "topics", NOW).first()
    assert kept["deleted"] is None and kept["created_at"] is None


def test_deleting_a_topic_author_is_refused(spark, scratch):
    # made-up accounts and content: account 1 still authors a topic
    users = spark.createDataFrame([(1, "a", None), (2, "b", None)], S.USERS)
    topics = spark.createDataFrame([(10, None, "x", 1, False, NOW)], S.TOPICS)
    messages = spark.createDataFrame([(100, "m", 10, 2, NOW)], S.MESSAGES)
    logs = spark.createDataFrame([(8, 2, NOW, 1, 100, True)], S.LOGS)
    with pytest.raises(DeleteRefused):
        delete_users_set_null(users, topics, messages, logs,
                              spark.createDataFrame([(1,)], "id long"), f"{scratch}/a")
    out = {r["table_name"]: tuple(r)[1:] for r in delete_users_set_null(
        users, topics, messages, logs, spark.createDataFrame([(2,)], "id long"), f"{scratch}/b").collect()}
    assert out == {"users": (1, 0), "messages": (1, 1), "logs": (1, 1)}
    assert spark.read.parquet(f"{scratch}/b/logs").first()["user_id"] is None
