"""Table constraints as DataFrame checks: NULLs, repeated keys, dangling references.

Each check groups by the column it is about before any join, so a hot key (one
account doing a tenth of all actions) is one row per task after the partial
aggregate, not a skewed shuffle partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse import schema as S

# The dictionaries never grow (8 and 2 rows), so joining them by broadcast is safe.
DICTIONARY_PARENTS = ("action_type", "target_types")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def log_profile(logs: DataFrame) -> DataFrame:
    """The log's rows (``_n``) and NULLs for each combination of its references.

    It is stored, being far smaller than the log, so that all checks of the log
    together read it once.
    """
    refs = [c for child, c, _, _ in S.FOREIGN_KEYS if child == "logs"]
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in S.REQUIRED_COLUMNS["logs"]]
    return logs.groupBy(*refs).agg(F.count(F.lit(1)).alias("_n"), *nulls).checkpoint()


def _null_flags(table: str, df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).isNull().cast("int").alias(f"_null_{c}") for c in S.REQUIRED_COLUMNS[table]])


def _null_counts(table: str, prof: DataFrame) -> DataFrame:
    columns = S.REQUIRED_COLUMNS[table]
    counted = prof.agg(*[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).cast("bigint").alias(c)
                         for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counted.select(F.lit(table).alias("table_name"),
                          F.expr(f"stack({len(columns)}, {stack}) AS (column_name, n_null)"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column (zero counts included); each task sends one row."""
    return _union_all([_null_counts(t, _null_flags(t, df)) for t, df in tables.items() if t in S.REQUIRED_COLUMNS])


def repeated_keys(df: DataFrame, column: str) -> DataFrame:
    """(key_value, n_rows) for each non-NULL value held by two or more rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
            .select(F.col(column).cast("string").alias("key_value"), "n_rows"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Every key value held by more than one row: ids and usernames compared exactly."""
    return _union_all([
        repeated_keys(tables[t], c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                           "key_value", "n_rows")
        for t, c in S.UNIQUE_KEYS if t in tables])


def missing_parents(child: DataFrame, column: str, parent: DataFrame, parent_column: str = "id",
                    small_parent: bool = False, counts: str | None = None) -> DataFrame:
    """(missing_value, n_rows): non-NULL child values with no parent row.

    ``counts`` names a column of row counts, when ``child`` is already aggregated.
    """
    n = F.sum(counts) if counts else F.count(F.lit(1))
    keys = (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("bigint").alias("missing_value"))
            .agg(n.cast("bigint").alias("n_rows")))
    parents = parent.select(F.col(parent_column).cast("bigint").alias("missing_value"))
    if small_parent:
        parents = F.broadcast(parents)
    return keys.join(parents, "missing_value", "left_anti")


def _missing(log: DataFrame, tables: dict[str, DataFrame]):
    """Each foreign key with its dangling references; ``log`` is the log's profile."""
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        is_log = child == "logs"
        yield child, col, missing_parents(log if is_log else tables[child], col, tables[parent], pcol,
                                          small_parent=parent in DICTIONARY_PARENTS, counts="_n" if is_log else None)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Dangling references for the six foreign keys (target_id is not checked)."""
    return _union_all([
        missing.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                       "missing_value", "n_rows")
        for child, col, missing in _missing(log_profile(tables["logs"]), tables)])


def _summary(check: str, table: str, column: str, bad: DataFrame, values: Column | None) -> DataFrame:
    aggs = [F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_bad_rows"),
            (values if values is not None else F.lit(None).cast("bigint")).alias("n_values")]
    return bad.agg(*aggs).select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                                 F.lit(column).alias("column_name"), "n_bad_rows", "n_values")


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One quality summary: 15 not-null, 4 unique and 6 foreign-key rows, zeros included.

    n_bad_rows counts failing rows (every copy of a repeated key); n_values
    counts distinct failing values (NULL for the not-null checks).
    """
    log = log_profile(tables["logs"])
    nulls = _union_all([_null_counts(t, log if t == "logs" else _null_flags(t, tables[t]))
                        for t in S.REQUIRED_COLUMNS]).select(
        F.lit("not_null").alias("check"), "table_name", "column_name",
        F.col("n_null").alias("n_bad_rows"), F.lit(None).cast("bigint").alias("n_values"))
    frames = [nulls]
    for t, c in S.UNIQUE_KEYS:
        frames.append(_summary("unique", t, c, repeated_keys(tables[t], c),
                               F.count(F.lit(1)).cast("bigint")))
    for child, col, missing in _missing(log, tables):
        frames.append(_summary("foreign_key", child, col, missing, F.count(F.lit(1)).cast("bigint")))
    return _union_all(frames)


def delete_blockers(topics: DataFrame, logs: DataFrame, user_ids: DataFrame,
                    action_codes: list[int] = (), target_codes: list[int] = ()) -> DataFrame:
    """Child rows that forbid deleting the given parents.

    Topics written by an account to delete block it; log rows using an action
    or target code to delete block that code.  Messages and log accounts do not
    block: they are blanked instead.
    """
    ids = user_ids.select(F.col("id").cast("bigint").alias("parent_id")).distinct()
    by_author = (topics.where(F.col("author").isNotNull())
                 .groupBy(F.col("author").alias("parent_id"))
                 .agg(F.count(F.lit(1)).alias("n_blocking"))
                 .join(ids, "parent_id", "left_semi")
                 .select(F.lit("users").alias("parent_table"), "parent_id",
                         F.lit("topics").alias("child_table"), "n_blocking"))
    frames = [by_author]
    for column, parent, codes in (("action", "action_type", list(action_codes)),
                                  ("target_type", "target_types", list(target_codes))):
        if not codes:
            continue
        frames.append(logs.where(F.col(column).isin(codes))
                      .groupBy(F.col(column).cast("bigint").alias("parent_id"))
                      .agg(F.count(F.lit(1)).alias("n_blocking"))
                      .select(F.lit(parent).alias("parent_table"), "parent_id",
                              F.lit("logs").alias("child_table"), "n_blocking"))
    return _union_all(frames)


def log_table_mismatches(tables: dict[str, DataFrame]) -> DataFrame:
    """Accounts, topics and messages (table_name, id, finding) on which successful log events and tables disagree.

    ``no_event``: nothing in the log registers, creates or writes the row.
    ``no_row``: the log names an id that the table lacks.  For topics,
    ``deleted_without_event`` and ``event_without_deleted`` compare the deleted flag.
    """
    action, target = F.col("action"), F.col("target_type")
    table = (F.when(action == S.REGISTER, "users")
             .when(action.isin(S.CREATE_TOPIC, S.DELETE_TOPIC) & (target == S.TARGET_TOPIC), "topics")
             .when((action == S.WRITE_MESSAGE) & (target == S.TARGET_MESSAGE), "messages"))
    events = (tables["logs"].where("success")
              .select(table.alias("table_name"), F.when(action == S.REGISTER, F.col("user_id")).otherwise(F.col("target_id")).alias("id"),
                      (action == S.DELETE_TOPIC).alias("_deletes"))
              .where("table_name IS NOT NULL AND id IS NOT NULL").groupBy("table_name", "id")
              .agg(F.bool_or(~F.col("_deletes")).alias("made"), F.bool_or("_deletes").alias("unmade")))
    held = _union_all([
        tables[t].select(F.lit(t).alias("table_name"), F.col("id").cast("bigint").alias("id"),
                         (F.col("deleted") if t == "topics" else F.lit(None).cast("boolean")).alias("_deleted"))
        for t in ("users", "topics", "messages")])
    held = (held.where(F.col("id").isNotNull()).groupBy("table_name", "id")
            .agg(F.lit(True).alias("held"), F.bool_or("_deleted").alias("gone"), F.bool_or(~F.col("_deleted")).alias("alive")))
    no = F.lit(False)
    made, unmade, present = F.coalesce("made", no), F.coalesce("unmade", no), F.coalesce("held", no)
    findings = F.array_compact(F.array(
        F.when(present & ~made, "no_event"), F.when(~present, "no_row"),
        F.when(F.col("gone") & ~unmade, "deleted_without_event"), F.when(F.col("alive") & unmade, "event_without_deleted")))
    return held.join(events, ["table_name", "id"], "full").select("table_name", "id", F.explode(findings).alias("finding"))
