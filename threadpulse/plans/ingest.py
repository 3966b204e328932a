"""Loading forum data: validated loads, log batch appends and incoming CSV batches.

Managed tables live under one store folder.  Whatever brings rows in (staged
tables, log files, batch folders, late rows) writes them as a load, a folder of
its own for each table, which becomes visible through a ledger row written
last.  A rerun after a stop rewrites the same folders and leaves exactly one copy.

Tables kept outside the store may be given to the jobs that add rows: the store
then continues them, its log ids going on after theirs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadpulse import schema as S
from threadpulse.operators.events import with_utc_day
from threadpulse.operators.ids import log_order, with_dense_index
from threadpulse.operators.integrity import missing_parents, repeated_keys
from threadpulse.operators.joins import SALT_BUCKETS, join_keys
from threadpulse.plans import report as R
from threadpulse.plans import snapshot as SN
from threadpulse.plans.maintenance import fill_defaults
from threadpulse.session import path_exists, stored
from threadpulse.sources.batches import batch_name, bad_lines, file_kind, good_lines, parse_lines

ORDERED_TABLES = ("users", "topics", "messages", "logs")

# Key columns of the keyed tables and references checked on load:
# (child column, parent table).
LOAD_KEYS = {"users": ["id", "username"], "topics": ["id"], "messages": ["id"]}
LOAD_REFERENCES = {
    "topics": [("author", "users")],
    "messages": [("topic", "topics"), ("author", "users")],
    "logs": [("user_id", "users")],
}

COUNTER_SCHEMA = T.StructType([
    T.StructField("max_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# ---- the log id counter ---------------------------------------------------------

def read_id_counter(spark: SparkSession, store: str) -> int:
    """Highest log id ever issued (0 for a new store); it survives truncation."""
    if not path_exists(spark, f"{store}/id_counter"):
        return 0
    row = spark.read.schema(COUNTER_SCHEMA).parquet(f"{store}/id_counter") \
        .agg(F.max("max_id")).first()
    return int(row[0]) if row and row[0] is not None else 0


def record_id_counter(spark: SparkSession, store: str, max_id: int) -> None:
    spark.createDataFrame([(int(max_id), _now())], COUNTER_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{store}/id_counter")


def assign_and_record_ids(logs: DataFrame, store: str, after: int | None = None,
                          order: list[Column] | None = None) -> DataFrame:
    """Number log rows after the highest id issued and record the new highest id.

    ``after`` defaults to the store's recorded counter; a larger given value
    wins, so ids are never reused.  Rows are numbered in ``order``, by default
    that of their time and other columns.
    """
    spark = logs.sparkSession
    after = max(read_id_counter(spark, store), after or 0)
    numbered = with_dense_index(logs, order or log_order(), after, keep=lambda rows: stored(rows, "numbered-log"))
    top = numbered.agg(F.max("id")).first()[0]
    if top is not None:
        record_id_counter(spark, store, int(top))
    return numbered.select("id", *S.LOG_COLUMNS)


# ---- validated loads ------------------------------------------------------------

def write_log_by_day(logs: DataFrame, path: str) -> None:
    """Write a log partitioned by its UTC day, so reports over a period read
    only that period's folders.  Rows are sorted by day inside each task, so
    a task writes one file per day it holds; rows without a time land in the
    default partition."""
    (with_utc_day(logs).sortWithinPartitions("day")
     .write.mode("overwrite").partitionBy("day").parquet(path))


def violation_counts(tables: dict[str, DataFrame], dictionaries: dict[str, DataFrame],
                     existing: dict[str, DataFrame] | None = None) -> DataFrame:
    """(table_name, n_staged, n_bad): rows in each staged table, and rows breaking a constraint.

    A row is bad when a required column is NULL, its key value is repeated
    (within the batch or against ``existing`` stored rows), or a non-NULL
    reference names no parent among staged and stored rows.  Each table is
    first aggregated by the columns the checks read (keys, references and a
    NULL flag) with map-side partial aggregation, so the busiest account of
    the log becomes one row per task; only that aggregate meets the small sets
    of repeated keys and missing parents.  The log's aggregate is stored, so
    the log is read once.
    """
    existing = existing or {}
    spark = next(iter(tables.values())).sparkSession
    parents = dict(dictionaries)
    for t in ("users", "topics"):
        ids = [df[t].select("id") for df in (tables, existing) if t in df]
        parents[t] = _union_all(ids) if ids else spark.createDataFrame([], "id bigint")
    frames = []
    for table in [t for t in ORDERED_TABLES if t in tables]:
        df = tables[table]
        keys = [c for t, c in S.UNIQUE_KEYS if t == table]
        refs = [(col, parent, pcol) for child, col, parent, pcol in S.FOREIGN_KEYS if child == table]
        cols = list(dict.fromkeys(keys + [col for col, _, _ in refs]))
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in S.REQUIRED_COLUMNS[table]])
        grouped = df.groupBy(*cols, any_null.alias("_null")).agg(F.count(F.lit(1)).alias("_n"))
        is_log = table == "logs"
        if is_log:
            grouped = grouped.checkpoint()
        bad = F.col("_null")
        for n, key in enumerate(keys):
            key_rows = df.select(key)
            if table in existing:
                key_rows = key_rows.unionByName(existing[table].select(key))
            dups = repeated_keys(key_rows, key).select(F.col("key_value").alias(f"_dup{n}"),
                                                       F.lit(True).alias(f"_isdup{n}"))
            grouped = grouped.join(dups, F.col(key).cast("string") == F.col(f"_dup{n}"), "left")
            bad = bad | F.col(f"_isdup{n}").isNotNull()
        for n, (col, parent, pcol) in enumerate(refs):
            miss = missing_parents(grouped if is_log else df, col, parents[parent], pcol,
                                   small_parent=parent in dictionaries, counts="_n" if is_log else None) \
                .select(F.col("missing_value").alias(f"_mv{n}"), F.lit(True).alias(f"_ismiss{n}"))
            grouped = grouped.join(miss, F.col(col).cast("bigint") == F.col(f"_mv{n}"), "left")
            bad = bad | F.col(f"_ismiss{n}").isNotNull()
        frames.append(grouped.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_staged"),
                                  F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0))
                                  .cast("bigint").alias("n_bad"))
                      .select(F.lit(table).alias("table_name"), "n_staged", "n_bad"))
    return _union_all(frames)


def _counts_frame(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Materialize the per-table counts once (one row per staged table)."""
    return spark.createDataFrame(counts.collect(), counts.schema)


# The managed store: every load writes ``tables/<table>/load=<n>`` (the log also
# by day inside it) and is committed by a row in ``loads``; a reload that
# empties the tables first starts a new generation, hiding earlier loads.
LOAD_LEDGER = "version long, kind string, loaded_at timestamp"


def _ledger(spark: SparkSession, store: str) -> list:
    if not path_exists(spark, f"{store}/loads"):
        return []
    return sorted(spark.read.parquet(f"{store}/loads").collect(), key=lambda r: r["version"])


def committed_loads(spark: SparkSession, store: str) -> list[int]:
    """Loads of the current generation: from the last emptying reload on."""
    rows = _ledger(spark, store)
    start = max([r["version"] for r in rows if r["kind"] == "reload"], default=0)
    return [r["version"] for r in rows if r["version"] >= start]


def read_managed(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """A managed table as of the committed loads, or None when nothing is loaded.

    The load number is a partition column, so the filter prunes folders of
    uncommitted or superseded loads.
    """
    loads = committed_loads(spark, store)
    path = f"{store}/tables/{table}"
    if not loads or not path_exists(spark, path):
        return None
    reader = spark.read
    if table in S.TABLE_SCHEMAS:
        fields = S.TABLE_SCHEMAS[table].fields
        if table == "logs":
            fields = [T.StructField("id", T.LongType()), *fields, T.StructField("day", T.DateType())]
        reader = reader.schema(T.StructType([*fields, T.StructField("load", T.LongType())]))
    return reader.parquet(path).where(F.col("load").isin(loads)).drop("load")


def _continued(spark: SparkSession, store: str | None, table: str, outside: DataFrame | None) -> DataFrame:
    """The rows of a table kept outside the store, followed by those in the store."""
    stored = read_managed(spark, store, table) if store is not None else None
    if outside is None:
        return stored if stored is not None else spark.createDataFrame([], S.TABLE_SCHEMAS[table])
    return outside if stored is None else outside.unionByName(stored.select(*outside.columns))


def _write_load(spark: SparkSession, store: str, frames: dict[str, DataFrame], kind: str) -> int:
    """Write the given tables, the log with its ids, as one load, then commit it."""
    version = max([r["version"] for r in _ledger(spark, store)], default=0) + 1
    for table, df in frames.items():
        path = f"{store}/tables/{table}/load={version}"
        if table == "logs":
            write_log_by_day(df, path)
        else:
            df.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(version, kind, _now())], LOAD_LEDGER) \
        .coalesce(1).write.mode("append").parquet(f"{store}/loads")
    return version


def _load_staged(staged: dict[str, DataFrame], store: str, kind: str) -> None:
    frames = dict(staged)
    if "logs" in staged:
        frames["logs"] = assign_and_record_ids(staged["logs"], store)
    _write_load(next(iter(staged.values())).sparkSession, store, frames, kind)


def _filled(staged: dict[str, DataFrame], now: dt.datetime | None = None) -> dict[str, DataFrame]:
    now = now or _now()
    return {t: fill_defaults(df, t, now) for t, df in staged.items()}


def load_tables(staged: dict[str, DataFrame], dictionaries: dict[str, DataFrame],
                store: str, now: dt.datetime | None = None) -> DataFrame:
    """Validate the staged tables, one or more, against each other and the stored
    rows, then append them all or none.

    Omitted columns take their defaults, or NULL; ``now`` is the load time.  Returns (table_name, n_staged, n_bad, loaded, n_rows), n_rows being the
    managed table's size afterwards.
    """
    spark = next(iter(staged.values())).sparkSession
    staged = _filled(staged, now)
    existing = {t: df for t in ("users", "topics", "messages")
                if (df := read_managed(spark, store, t)) is not None}
    counts = _counts_frame(spark, violation_counts(staged, dictionaries, existing))
    loaded = (counts.agg(F.sum("n_bad")).first()[0] or 0) == 0
    if loaded:
        _load_staged(staged, store, "load")
    sizes = _managed_sizes(spark, store)
    return (counts.join(sizes, "table_name")
            .select("table_name", "n_staged", "n_bad", F.lit(loaded).alias("loaded"), "n_rows"))


def _managed_sizes(spark: SparkSession, store: str) -> DataFrame:
    frames = []
    for t in ORDERED_TABLES:
        df = read_managed(spark, store, t)
        if df is None:
            stats = spark.createDataFrame([(0, None, None)],
                                          "n_rows long, min_log_id long, max_log_id long")
        else:
            ids = (F.min("id"), F.max("id")) if t == "logs" else \
                (F.lit(None).cast("bigint"), F.lit(None).cast("bigint"))
            stats = df.agg(F.count(F.lit(1)).alias("n_rows"), ids[0].alias("min_log_id"),
                           ids[1].alias("max_log_id"))
        frames.append(stats.select(F.lit(t).alias("table_name"), "*"))
    return _union_all(frames)


def truncate_reload(staged: dict[str, DataFrame], dictionaries: dict[str, DataFrame],
                    store: str) -> DataFrame:
    """Validate, then replace the four forum tables; dictionaries and the id counter stay.

    The staged tables are checked on their own (the tables are emptied first);
    if they pass they become the first load of a new generation, so readers
    no longer see earlier loads.  Returns (table_name, n_bad, n_rows,
    min_log_id, max_log_id) after the job; a failed validation changes nothing.
    """
    spark = next(iter(staged.values())).sparkSession
    staged = _filled(staged)
    counts = _counts_frame(spark, violation_counts(staged, dictionaries))
    if (counts.agg(F.sum("n_bad")).first()[0] or 0) == 0:
        _load_staged(staged, store, "reload")
    return (counts.select("table_name", "n_bad").join(_managed_sizes(spark, store), "table_name")
            .select("table_name", "n_bad", "n_rows", "min_log_id", "max_log_id"))


# ---- loading the valid rows only ---------------------------------------------------

def _flag(df: DataFrame, column: str, values: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether the column holds one of ``values`` (distinct, in their first column)."""
    keys = values.select(F.col(values.columns[0]).alias(f"{name}_key")).checkpoint()
    return (join_keys(df, column, keys, keys.count(), "left")
            .withColumn(name, F.col(f"{name}_key").isNotNull()).drop(f"{name}_key"))


def _rows_mark(tables: dict[str, DataFrame]) -> str:
    """A text that tells the contents of some tables from others, whatever the order of their rows."""
    marks = []
    for table, df in sorted(tables.items()):
        total = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
        marks.append(f"{table}:{':'.join(map(str, df.agg(F.count(F.lit(1)), total).first()))}")
    return ",".join(marks)


def load_valid_rows(staged: dict[str, DataFrame], dictionaries: dict[str, DataFrame], store: str) -> DataFrame:
    """Load the rows of the four tables that satisfy every constraint; return (table_name, outcome, n_rows).

    Of fully equal accounts, topics or messages one is judged, the others are
    ``repeated``.  A judged row has the first fitting outcome of missing_value,
    unknown_code, duplicate_key (all rows that share a key, also with a stored
    row), unknown_reference and loaded.  Rows that aren't loaded are kept as
    JSON, with their outcome, in the store's table ``rejected``.

    The outcomes are stored with a mark of the given rows: the same tables are
    never loaded twice, and a repeated call returns the same counts.
    """
    spark = staged["logs"].sparkSession
    mark = _rows_mark(staged)
    known = read_managed(spark, store, "valid_loads")
    if known is not None and not (known := known.where(F.col("mark") == mark)).isEmpty():
        return known.drop("mark")
    codes = {t: [r["id"] for r in d.where("id IS NOT NULL").select("id").collect()] for t, d in dictionaries.items()}
    loads, parents, rejected, counts = {}, {}, [], []
    for table in ORDERED_TABLES:
        columns = S.TABLE_SCHEMAS[table].names
        rows = staged[table].select(*[F.col(f.name).cast(f.dataType) for f in S.TABLE_SCHEMAS[table].fields])
        if table != "logs":
            rows = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in S.REQUIRED_COLUMNS[table]])
        managed = read_managed(spark, store, table)
        outcome = F.when(missing, "missing_value")
        if table == "logs":
            outcome = outcome.when(~F.col("action").isin(codes["action_type"]) | ~F.col("target_type").isin(codes["target_types"]),
                                   "unknown_code")
        judged = rows
        for key in LOAD_KEYS.get(table, []):
            held = rows.where(~missing).select(key)
            repeated = (held if managed is None else held.unionByName(managed.select(key))).groupBy(key).count().where("count > 1")
            judged = _flag(judged, key, repeated, f"_{key}_twice")
            outcome = outcome.when(F.col(f"_{key}_twice"), "duplicate_key")
        for column, parent in LOAD_REFERENCES.get(table, []):
            judged = _flag(judged, column, missing_parents(rows, column, parents[parent]), f"_{column}_unknown")
            outcome = outcome.when(F.col(f"_{column}_unknown"), "unknown_reference")
        judged = stored(judged.withColumn("outcome", outcome.otherwise("loaded")).select("outcome", *rows.columns), f"judged-{table}")
        if table != "logs":
            counts.append(judged.select(F.lit(table).alias("table_name"), F.lit("repeated").alias("outcome"), (F.col("_n") - 1).alias("n")))
            rejected.append(judged.where("_n > 1").select(F.lit(table).alias("table_name"), F.lit("repeated").alias("outcome"),
                                                          (F.col("_n") - 1).alias("n_rows"), F.to_json(F.struct(*columns)).alias("row")))
        counts.append(judged.select(F.lit(table).alias("table_name"), "outcome", F.lit(1).cast("bigint").alias("n")))
        rejected.append(judged.where("outcome != 'loaded'").select(
            F.lit(table).alias("table_name"), "outcome", F.lit(1).cast("bigint").alias("n_rows"), F.to_json(F.struct(*columns)).alias("row")))
        loads[table] = judged.where("outcome = 'loaded'").select(*columns)
        if table in ("users", "topics"):
            ids = loads[table].select("id")
            parents[table] = ids if managed is None else ids.unionByName(managed.select("id"))
    result = _union_all(counts).groupBy("table_name", "outcome").agg(F.sum("n").alias("n_rows")).where("n_rows > 0").checkpoint()
    _load_staged({**loads, "rejected": _union_all(rejected), "valid_loads": result.withColumn("mark", F.lit(mark))}, store, "valid rows")
    return result


# ---- appending log files as all-or-nothing batches --------------------------------

def _file_sizes(lines: DataFrame, kind: str) -> DataFrame:
    return (lines.where(file_kind() == kind).groupBy("file_name")
            .agg(F.count_if(F.col("line_no") > 1).alias("n_lines")))


def _bad_user_refs(parsed: DataFrame, users: DataFrame) -> DataFrame:
    """(file_name, user_id) pairs naming no account, from distinct pairs only."""
    pairs = parsed.where(F.col("user_id").isNotNull()).select("file_name", "user_id").distinct()
    known = users.select(F.col("id").alias("user_id")).distinct()
    return pairs.join(known, "user_id", "left_anti")


def append_log_batches(lines: DataFrame, logs: DataFrame | None, users: DataFrame | None,
                       store: str | None = None) -> DataFrame:
    """Append each incoming ``logs.csv`` whole or not at all, in file-name order.

    ``logs`` and ``users`` are kept outside the store, or None.  The log holds
    ids 1..N, or up to the highest id that the store has issued.  A file is
    rejected when any data line fails the line rules or names an unknown
    account; an accepted file of k lines gets the next k ids in line order.
    Returns (file_name, accepted, n_lines, first_id, last_id, total_rows); with
    a store, accepted rows are loaded into it together with the names of their
    files.  Such a file is never appended again: a later call returns its row as it was.
    """
    spark = lines.sparkSession
    done = read_managed(spark, store, "log_files") if store is not None else None
    if done is not None:
        earlier = done.join(lines.select("file_name").distinct(), "file_name", "left_semi")
        lines = lines.join(F.broadcast(done.select("file_name")), "file_name", "left_anti")
    n_rows = _continued(spark, store, "logs", logs).count()
    after = max(n_rows, read_id_counter(spark, store) if store is not None else 0)
    users = _continued(spark, store, "users", users)
    parsed = parse_lines(lines, "logs")
    bad_parse = parsed.groupBy("file_name").agg(F.count_if(F.col("reason").isNotNull()).alias("_np"))
    bad_refs = _bad_user_refs(good_lines(parsed), users).groupBy("file_name") \
        .agg(F.count(F.lit(1)).alias("_nr"))
    files = (_file_sizes(lines, "logs.csv")
             .join(bad_parse, "file_name", "left").join(bad_refs, "file_name", "left")
             .withColumn("accepted", (F.coalesce("_np", F.lit(0)) == 0)
                         & (F.coalesce("_nr", F.lit(0)) == 0)))
    taken = F.when(F.col("accepted"), F.col("n_lines")).otherwise(F.lit(0))
    # One row per file: the window orders files, never lines.
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(taken).over(before), F.lit(0))
    has_rows = F.col("accepted") & (F.col("n_lines") > 0)
    summary = files.select(
        "file_name", "accepted", "n_lines",
        F.when(has_rows, prior + after + 1).alias("first_id"),
        F.when(has_rows, prior + after + F.col("n_lines")).alias("last_id"),
        (prior + n_rows + taken).alias("total_rows"))
    if store is not None:
        accepted_files = files.where("accepted").select("file_name")
        rows = parsed.join(accepted_files, "file_name", "left_semi")
        numbered = assign_and_record_ids(rows, store, after, [F.col("file_name"), F.col("line_no")])
        summary = summary.checkpoint()
        accepted = summary.where("accepted")
        if not accepted.isEmpty():
            _write_load(spark, store, {"logs": numbered, "log_files": accepted}, "append")
    return summary if done is None else summary.unionByName(earlier)


# ---- incoming batch folders -----------------------------------------------------

def _dedupe_repeats(parsed: DataFrame) -> DataFrame:
    """Flag exact repeats of a line in the same file (all but the first copy)."""
    first = parsed.groupBy("file_name", "line").agg(F.min("line_no").alias("_first"))
    return (parsed.join(first, ["file_name", "line"])
            .withColumn("_repeat", F.col("line_no") != F.col("_first")).drop("_first"))


def _parent_first_batch(given: DataFrame, accepted: DataFrame | None) -> DataFrame:
    """(id, _from): the earliest batch from which a parent id exists ('' = already loaded)."""
    frames = [given.select(F.col("id").cast("bigint").alias("id"), F.lit("").alias("_from"))]
    if accepted is not None:
        frames.append(accepted.select("id", F.col("batch").alias("_from")))
    return _union_all(frames).groupBy("id").agg(F.min("_from").alias("_from"))


def _reference_ok(df: DataFrame, column: str, parents: DataFrame, tag: str) -> DataFrame:
    """Add ``tag``: the reference is NULL or names a parent present by this batch.

    Lines of one reference, or of none, are spread over ``SALT_BUCKETS`` tasks.
    """
    keys = df.where(F.col(column).isNotNull()).select(F.col(column).alias("_ref"), "batch").distinct()
    found = (keys.join(parents, keys["_ref"] == parents["id"], "left")
             .select("_ref", "batch", (F.col("_from").isNotNull()
                                       & (F.col("_from") <= F.col("batch"))).alias(tag))
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))))
    salt = F.pmod(F.xxhash64(df["file_name"], df["line_no"]), F.lit(SALT_BUCKETS))
    return (df.join(found, (df[column] == found["_ref"]) & (df["batch"] == found["batch"]) & (salt == found["_salt"]), "left")
            .drop(found["batch"]).drop("_ref", "_salt")
            .withColumn(tag, F.col(column).isNull() | F.coalesce(F.col(tag), F.lit(False))))


def _earliest_per_key(cands: DataFrame, accepted: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates that no accepted line with the same key precedes in an earlier batch."""
    out = cands
    for n, key in enumerate(keys):
        first = accepted.groupBy(key).agg(F.min("batch").alias(f"_fb{n}"))
        out = (out.join(first, key, "left")
               .where(F.col(f"_fb{n}").isNull() | (F.col(f"_fb{n}") >= F.col("batch")))
               .drop(f"_fb{n}"))
    return out


def _keys_span_batches(cands: DataFrame, keys: list[str]) -> bool:
    spans = [cands.where(F.col(k).isNotNull()).groupBy(k)
             .agg(F.count_distinct("batch").alias("_nb")).where("_nb > 1").select(F.lit(1).alias("_x"))
             for k in keys]
    return len(_union_all(spans).limit(1).collect()) > 0


def _resolve_keyed(table: str, parsed: DataFrame, given: DataFrame,
                   parents: dict[str, DataFrame], cached: list[DataFrame]) -> DataFrame:
    """Per-line status of a keyed file: appended, dropped repeat or quarantined.

    Frames cached on the way are added to ``cached`` for the caller to release.
    """
    keys = LOAD_KEYS[table]
    lines = _dedupe_repeats(good_lines(parsed)).cache()
    cached.append(lines)
    firsts = lines.where(~F.col("_repeat"))
    conflict = F.lit(False)
    for n, key in enumerate(keys):
        clash = (firsts.where(F.col(key).isNotNull()).groupBy("file_name", key)
                 .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                 .select("file_name", key, F.lit(True).alias(f"_clash{n}")))
        known = given.select(F.col(key)).where(F.col(key).isNotNull()).distinct() \
            .withColumn(f"_known{n}", F.lit(True))
        firsts = firsts.join(clash, ["file_name", key], "left").join(known, key, "left")
        conflict = conflict | F.col(f"_clash{n}").isNotNull() | F.col(f"_known{n}").isNotNull()
    refs_ok = F.lit(True)
    for n, (column, parent) in enumerate(LOAD_REFERENCES.get(table, [])):
        firsts = _reference_ok(firsts, column, parents[parent], f"_ref{n}")
        refs_ok = refs_ok & F.col(f"_ref{n}")
    firsts = firsts.withColumn("_conflict", conflict).withColumn("_refs_ok", refs_ok).cache()
    cached.append(firsts)
    cands = firsts.where(~F.col("_conflict") & F.col("_refs_ok")).checkpoint()
    # An earlier batch's accepted line owns a key.  With one key the earliest
    # candidate wins outright; with two, ownership can chain across batches,
    # so it is iterated to its fixed point, but only when some key value
    # actually occurs in more than one batch.
    accepted = _earliest_per_key(cands, cands, keys).cache()
    cached.append(accepted)
    if len(keys) > 1 and _keys_span_batches(cands, keys):
        changed = True
        while changed:
            nxt = _earliest_per_key(cands, accepted, keys).checkpoint()
            cached.append(nxt)
            changed = (nxt.select("file_name", "line_no")
                       .exceptAll(accepted.select("file_name", "line_no")).limit(1).count()
                       + accepted.select("file_name", "line_no")
                       .exceptAll(nxt.select("file_name", "line_no")).limit(1).count())
            accepted = nxt
    acc_keys = accepted.select("file_name", "line_no", F.lit(True).alias("_acc"))
    status = (firsts.join(acc_keys, ["file_name", "line_no"], "left")
              .withColumn("status", F.when(F.col("_acc").isNotNull(), F.lit("appended"))
                          .when(~F.col("_refs_ok") & ~F.col("_conflict"), F.lit("unknown_reference"))
                          .otherwise(F.lit("duplicate_key"))))
    # Repeats follow their first copy: dropped if it was appended, else quarantined alike.
    repeats = (lines.where(F.col("_repeat"))
               .join(status.select("file_name", "line", F.col("status").alias("_s")),
                     ["file_name", "line"], "left")
               .withColumn("status", F.when(F.col("_s") == "appended", F.lit("dropped"))
                           .otherwise(F.col("_s"))))
    cols = ["file_name", "line_no", "line", "batch", "status"] + [f.name for f in S.TABLE_SCHEMAS[table].fields]
    return status.select(*cols).unionByName(repeats.select(*cols))


def _with_batch(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("batch", batch_name())


def load_incoming_batches(lines: DataFrame, tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Ingest batch folders in name order: users, topics, messages, then logs.

    Bad lines go to ``quarantine`` with their reason; an id or username that
    exists already, or appears with different content in one file, is
    quarantined on all its lines; references must name a row loaded before
    or in the same batch.  Good rows are loaded into the store, log rows
    numbered after the highest id issued, together with the names of the
    finished batches, so a rerun skips them.  ``tables`` are those kept outside
    the store.  Returns (file_name, n_lines, n_quarantined, n_appended).
    """
    spark = lines.sparkSession
    root = store.rstrip("/")
    done = read_managed(spark, root, "batches")
    lines = lines.withColumn("batch", batch_name())
    if done is not None:
        lines = lines.join(done, "batch", "left_anti")
    lines = lines.drop("batch")
    given = {t: _continued(spark, root, t, tables.get(t)) for t in ORDERED_TABLES}
    statuses, accepted, quarantined, cached = {}, {}, [], []
    for table in ("users", "topics", "messages"):
        parsed = stored(_with_batch(parse_lines(lines, table)), f"parsed-{table}")
        quarantined.append(bad_lines(parsed).select("file_name", "line_no", "line", "batch",
                                                    F.col("reason").alias("status")))
        parents = {p: _parent_first_batch(given[p], accepted.get(p)) for p in ("users", "topics")}
        # Each table's verdicts are a lineage boundary: later tables join to them.
        status = _resolve_keyed(table, parsed, given[table], parents, cached).checkpoint()
        statuses[table] = status
        accepted[table] = status.where(F.col("status") == "appended")
    parsed = stored(_with_batch(parse_lines(lines, "logs")), "parsed-logs")
    quarantined.append(bad_lines(parsed).select("file_name", "line_no", "line", "batch",
                                                F.col("reason").alias("status")))
    parents = _parent_first_batch(given["users"], accepted["users"])
    logs_ok = _reference_ok(good_lines(parsed), "user_id", parents, "_ref0")
    log_status = stored(logs_ok.withColumn(
        "status", F.when(F.col("_ref0"), F.lit("appended")).otherwise(F.lit("unknown_reference"))
    ).drop("_ref0"), "judged-lines")

    line_cols = ["file_name", "line_no", "line", "batch", "status"]
    everything = _union_all([*quarantined, *[statuses[t].select(*line_cols) for t in statuses],
                             log_status.select(*line_cols)])
    everything.where(~F.col("status").isin("appended", "dropped")) \
        .select("file_name", "line_no", F.col("status").alias("reason"), "line", "batch") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch").parquet(f"{root}/quarantine")
    sizes = (lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("n_lines")))
    counts = everything.groupBy("file_name").agg(
        F.count_if(~F.col("status").isin("appended", "dropped")).alias("n_quarantined"),
        F.count_if(F.col("status") == "appended").alias("n_appended"))
    run_id = _now().strftime("%Y%m%dT%H%M%S%f")
    (sizes.join(counts, "file_name", "left")
     .select("file_name", "n_lines",
             F.coalesce("n_quarantined", F.lit(0)).alias("n_quarantined"),
             F.coalesce("n_appended", F.lit(0)).alias("n_appended"))
     .write.mode("errorifexists").parquet(f"{root}/runs/{run_id}"))
    finished = lines.select(batch_name().alias("batch")).distinct().withColumn("finished_at", F.lit(_now()))
    if not finished.isEmpty():
        loads = {t: accepted[t].select(*[f.name for f in S.TABLE_SCHEMAS[t].fields]) for t in accepted}
        loads["logs"] = assign_and_record_ids(log_status.where(F.col("status") == "appended"), root,
                                              given["logs"].count(), [F.col("file_name"), F.col("line_no")])
        _write_load(spark, root, {**loads, "batches": finished}, "batches")
    for frame in cached:
        frame.unpersist()
    return spark.read.parquet(f"{root}/runs/{run_id}")


# ---- late rows ------------------------------------------------------------------

def backfill_changed_days(logs: DataFrame | None, lines: DataFrame, store: str,
                          from_date, to_date) -> DataFrame:
    """Append the good rows of incoming log files and return report days that changed.

    ``logs`` is the log kept outside the store, or None.  The growth snapshot is
    rebuilt over the whole new log whatever its last day, and the changed days
    of the stored report (partitioned by day) are rewritten.  The rows are
    loaded last, with a mark of the lines they came from: a call that failed
    half way can be repeated, and the same lines are never added twice.
    """
    spark = lines.sparkSession
    root = store.rstrip("/")
    mark = lines.agg(F.count(F.lit(1)).alias("n_lines"),
                     F.coalesce(F.bit_xor(F.xxhash64("file_name", "line_no", "line")), F.lit(0)).alias("lines_hash")).checkpoint()
    base = _continued(spark, root, "logs", logs).select(*S.LOG_COLUMNS)
    applied = read_managed(spark, root, "backfills")
    known = applied is not None and not applied.join(mark, mark.columns, "left_semi").isEmpty()
    new_rows = good_lines(parse_lines(lines, "logs")).select(*S.LOG_COLUMNS).checkpoint()
    combined = base if known else base.unionByName(new_rows)
    growth = SN.build_snapshot(combined, f"{root}/snapshot")
    before = R.daily_report(base, from_date, to_date)
    after = R.daily_report(combined, from_date, to_date, growth)
    same = reduce(lambda a, b: a & b,
                  [after[c].eqNullSafe(before[c]) for c in S.REPORT_COLUMNS if c != "day"])
    changed = (after.join(before, after["day"] == before["day"], "left")
               .where(~same).select(*[after[c] for c in S.REPORT_COLUMNS])).checkpoint()
    changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("day").parquet(f"{root}/report")
    if not known:
        numbered = assign_and_record_ids(new_rows, root, base.count())
        _write_load(spark, root, {"logs": numbered, "backfills": mark}, "backfill")
    return changed


def load_and_report(staged: dict[str, DataFrame], dictionaries: dict[str, DataFrame], lines: DataFrame,
                    store: str, from_date, to_date) -> DataFrame:
    """Load all valid rows and every incoming batch into one store, then report on its whole log."""
    load_valid_rows(staged, dictionaries, store)
    load_incoming_batches(lines, {}, store)
    logs = read_managed(lines.sparkSession, store, "logs")
    return R.daily_report(logs, from_date, to_date, SN.refresh_by_version(logs, f"{store}/snapshot"))
