"""Forum table schemas, dictionaries and declared constraints."""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TOPICS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

MESSAGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("topic", T.LongType()),
    T.StructField("author", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

LOGS = T.StructType([
    T.StructField("action", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("target_type", T.IntegerType()),
    T.StructField("target_id", T.LongType()),
    T.StructField("success", T.BooleanType()),
])

LOG_COLUMNS = [f.name for f in LOGS.fields]

TABLE_SCHEMAS = {"users": USERS, "topics": TOPICS, "messages": MESSAGES, "logs": LOGS}

# CSV header of each forum file, in the fixed column order of the file format.
# The log file calls event_time "timestamp".
CSV_HEADERS = {
    "users": ["id", "username", "created_at"],
    "topics": ["id", "title", "text", "author", "deleted", "created_at"],
    "messages": ["id", "text", "topic", "author", "created_at"],
    "logs": ["action", "user_id", "timestamp", "target_type", "target_id", "success"],
}

# Action codes of the action_type dictionary, in id order.
ACTION_TYPES = [
    (1, "first_visit"),
    (2, "register"),
    (3, "login"),
    (4, "logout"),
    (5, "create_topic"),
    (6, "visit_topic"),
    (7, "delete_topic"),
    (8, "write_message"),
]

# Target kinds of the target_types dictionary, in id order.
TARGET_TYPES = [
    (1, "message"),
    (2, "topic"),
]

REGISTER, CREATE_TOPIC, DELETE_TOPIC, WRITE_MESSAGE = 2, 5, 7, 8
FIRST_VISIT, LOGIN, LOGOUT, VISIT_TOPIC = 1, 3, 4, 6
TARGET_MESSAGE, TARGET_TOPIC = 1, 2

# Columns that may never hold NULL, per table (event_time is the log's time).
REQUIRED_COLUMNS = {
    "users": ["id", "username", "created_at"],
    "topics": ["id", "text", "author", "deleted", "created_at"],
    "messages": ["id", "text", "topic", "created_at"],
    "logs": ["action", "event_time", "success"],
}

# Keys whose values must be unique: (table, column).
UNIQUE_KEYS = [
    ("users", "id"),
    ("users", "username"),
    ("topics", "id"),
    ("messages", "id"),
]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("topics", "author", "users", "id"),
    ("messages", "topic", "topics", "id"),
    ("messages", "author", "users", "id"),
    ("logs", "user_id", "users", "id"),
    ("logs", "action", "action_type", "id"),
    ("logs", "target_type", "target_types", "id"),
]

# Declared defaults filled in when a staged batch omits the column.
DEFAULTED_COLUMNS = {
    "users": {"created_at": "now"},
    "topics": {"deleted": False, "created_at": "now"},
    "messages": {"created_at": "now"},
    "logs": {"event_time": "now"},
}

REPORT_COLUMNS = ["day", "new_accounts", "anon_messages_pct", "total_messages",
                  "new_topics", "topic_growth_pct"]

PCT_TYPE = T.DecimalType(26, 2)
