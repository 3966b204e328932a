"""Tables kept between steps, and picking documents by a list of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.session import new_work_dir

# Keys up to this many rows (16 bytes each) are sent to every executor.
MAX_BROADCAST_KEYS = 2_000_000
# Of more keys a filter of this many bits (32 MB) is sent, whatever their number.
FILTER_BITS = 1 << 28


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of shared storage and read it back.

    Later steps then neither compute it again nor lose it with an executor.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``text_hash``, which tells rows apart whose id is repeated or NULL."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("string").alias("text"))


def _possible(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` with the flag ``_possible``, false only for rows that are surely not among the keys."""
    bit = lambda doc_id, text_hash: F.pmod(F.xxhash64(doc_id, text_hash), F.lit(FILTER_BITS)) + 1
    of_key = bit("_key_id", "_key_hash")
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(of_key).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(of_key)).alias("_bits"))
    own = docs.withColumn("_bit", bit(docs["doc_id"].cast("bigint"), F.xxhash64(docs["text"])))
    found = own.join(F.broadcast(bitmaps), F.bitmap_bucket_number("_bit") == F.col("_part"), "left")
    place = F.bitmap_bit_position("_bit")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    set_ = F.getbit(byte, (place % 8).cast("int")) == 1
    return found.withColumn("_possible", F.coalesce(set_, F.lit(False))).drop("_bit", "_part", "_bits")


def pick(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` that are (``left_semi``) or are not (``left_anti``) among ``keys``.

    ``keys`` has the columns ``doc_id`` and ``text_hash`` of :func:`with_key` and
    should be a stored table, as it is counted first.  Texts are shuffled only if
    there are many keys, and then only those that a filter lets through.
    """
    wanted = keys.select(F.col("doc_id").alias("_key_id"), F.col("text_hash").alias("_key_hash"))

    def matched(rows: DataFrame, wanted: DataFrame) -> DataFrame:
        same = rows["doc_id"].cast("bigint").eqNullSafe(wanted["_key_id"]) & (F.xxhash64(rows["text"]) == wanted["_key_hash"])
        return rows.join(wanted, same, how)

    if wanted.count() <= MAX_BROADCAST_KEYS:
        return matched(docs, F.broadcast(wanted))
    marked = _possible(docs, wanted)
    found = matched(marked.where("_possible"), wanted)
    return (found if how == "left_semi" else found.unionByName(marked.where("not _possible"))).drop("_possible")


def keep_marked(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` without those of ``copies`` that aren't ``kept``.

    ``copies`` has a row for each document of some groups, with ``doc_id``,
    ``text_hash`` and ``kept``, true for one id and text in a group.  Rows that
    agree in both have the same key; if one is kept, any one of them stays.
    """
    keys = saved(copies.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
                 .where("not kept or n > 1"), "copies")
    rest = pick(docs, keys, "left_anti")
    repeated = keys.where("kept")
    if repeated.isEmpty():
        return rest
    same = (pick(docs, repeated, "left_semi")
            .withColumns({"_key_id": F.col("doc_id").cast("bigint"), "_key_hash": F.xxhash64("text")})
            .dropDuplicates(["_key_id", "_key_hash"]).drop("_key_id", "_key_hash"))
    return rest.union(same)
