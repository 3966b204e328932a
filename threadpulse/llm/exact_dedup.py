"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Texts are equal if nothing but white space differs.  Every partition sends the
sorted distinct 64-bit fingerprints of its texts, Golomb-coded, to the owners
of the fingerprint ranges, and receives a bitmap of those that other
partitions sent too.  Only texts so suspected (or repeated inside their
partition) are shuffled, and compared byte by byte.

NULL texts count as empty.  Of equal texts the one with the most characters
stays, then the smallest ``doc_id``; a NULL id comes last.  Of rows that agree in
both, the one stays whose number, stored with its fingerprint, is least.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.batches import as_bytes
from threadpulse.llm.storage import keep_marked, pick, saved, with_key

DOCUMENTS_PER_OWNER = 1_000_000
SPACES = b" \t\n\x0b\x0c\r"

MEMBER = pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("sha", pa.binary()),
                    ("n_chars", pa.int64()), ("row", pa.int64()), ("place", pa.int64()), ("again", pa.bool_())])
SENT = pa.schema([("block", pa.int32()), ("owner", pa.int32()), ("n", pa.int32()), ("width", pa.int32()),
                  ("quotients", pa.binary()), ("remainders", pa.binary()), ("members", pa.list_(MEMBER))])
SENT_SQL = ("block int, owner int, n int, width int, quotients binary, remainders binary, members array<struct<"
            "doc_id: bigint, text_hash: bigint, sha: binary, n_chars: bigint, row: bigint, place: bigint, again: boolean>>")


def golomb_encode(values: np.ndarray, base: int) -> tuple[int, bytes, bytes]:
    """Code ascending uint64 ``values`` from ``base`` on by their gaps.

    Returns the width of the remainders, the unary quotients and the remainders.
    """
    gaps = np.diff(values, prepend=np.uint64(base))
    width = max(0, int((int(values[-1]) - base) // len(values)).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    places = np.arange(width - 1, -1, -1, dtype=np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return width, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def golomb_decode(n: int, width: int, quotients: bytes, remainders: bytes, base: int) -> np.ndarray:
    """The values that :func:`golomb_encode` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    rest = np.unpackbits(np.frombuffer(remainders, np.uint8))[:n * width].reshape(n, width)
    for column in range(width):
        gaps += rest[:, column].astype(np.uint64) << np.uint64(width - 1 - column)
    return np.cumsum(gaps, dtype=np.uint64) + np.uint64(base)


def _range_start(owner: int, owners: int) -> int:
    """The smallest fingerprint of an owner: ranges cut the upper 32 bits evenly."""
    return -(-(owner << 32) // owners) << 32


def _send(owners: int):
    def run(batches):
        ids, hashes, digests, lengths = [], [], [], []
        for batch in batches:
            ids.append(batch.column("doc_id"))
            hashes.append(batch.column("text_hash"))
            lengths.append(batch.column("n_chars"))
            digests += [hashlib.sha256(x.translate(None, SPACES)).digest() for x in as_bytes(batch)]
        if not digests:
            return
        prints = np.frombuffer(b"".join(digests), ">u8").reshape(-1, 4)[:, 0].astype(np.uint64)
        order = np.argsort(prints, kind="stable")
        values, place, counts = np.unique(prints[order], return_inverse=True, return_counts=True)
        to = ((values >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        firsts = np.searchsorted(to, np.arange(owners + 1))
        rows = np.searchsorted(to[place], np.arange(owners + 1))
        take = pa.array(order)
        block = TaskContext.get().partitionId()
        members = pa.StructArray.from_arrays(
            [pa.chunked_array(ids).combine_chunks().take(take), pa.chunked_array(hashes).combine_chunks().take(take),
             pa.array(digests, pa.binary()).take(take), pa.chunked_array(lengths).combine_chunks().take(take),
             pa.array((block << 33) + order), pa.array(place - firsts[to[place]]), pa.array(counts[place] > 1)], fields=list(MEMBER))
        for owner in np.unique(to).tolist():
            own = values[firsts[owner]:firsts[owner + 1]]
            code = golomb_encode(own, _range_start(owner, owners))
            part = members.slice(rows[owner], rows[owner + 1] - rows[owner])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([owner], pa.int32()), pa.array([len(own)], pa.int32()),
                 pa.array([code[0]], pa.int32()), pa.array([code[1]]), pa.array([code[2]]),
                 pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)], schema=SENT)
    return run


def _answer(owners: int):
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        lists = [golomb_decode(r["n"], r["width"], r["quotients"], r["remainders"], _range_start(r["owner"], owners))
                 for r in rows]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[counts > 1]
        return pa.table({"block": table["block"], "owner": table["owner"],
                         "bitmap": pa.array([np.packbits(np.isin(x, shared)).tobytes() for x in lists], pa.binary())})
    return run


def _normalised(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.translate(None, SPACES) for x in as_bytes(batch)], pa.binary())], names=["letters"])


def find_copies(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """One row per document: the copy that stays for it, and the size of its group.

    ``owners`` is the number of fingerprint ranges, each of which a task holds in
    memory; by default it follows from the number of documents.
    """
    owners = owners or max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.count() // DOCUMENTS_PER_OWNER)
    keyed = with_key(docs).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("bigint"))
    sent = saved(keyed.mapInArrow(_send(owners), SENT_SQL), "fingerprints")
    bitmaps = (sent.drop("members").groupBy("owner")
               .applyInArrow(_answer(owners), "block int, owner int, bitmap binary"))
    byte = F.expr("cast(conv(hex(substring(bitmap, cast(place div 8 as int) + 1, 1)), 16, 10) as int)")
    members = saved(
        sent.select("block", "owner", "members").join(bitmaps, ["block", "owner"])
        .select("bitmap", F.inline("members"))
        .select("doc_id", "text_hash", "sha", "n_chars", "row",
                (F.col("again") | (F.getbit(byte, (7 - F.col("place") % 8).cast("int")) == 1)).alias("suspect")),
        "fingerprint-members")

    suspects = members.where("suspect")
    texts = pick(keyed, suspects, "left_semi").mapInArrow(_normalised, "letters binary")
    sizes = (texts.groupBy("letters").agg(F.count(F.lit(1)).alias("group_size"))
             .select(F.unhex(F.sha2("letters", 256)).alias("sha"), "group_size"))
    # ~ turns the smallest number into the greatest without overflow; NULL stays the least.
    best = suspects.groupBy("sha").agg(
        F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row"))).alias("best"))
    # Stored, so that the join below can divide the members of a large group among tasks.
    groups = saved(sizes.join(best, "sha").select("sha", "group_size", F.bitwise_not("best.id").alias("keep_id"),
                                                  F.bitwise_not("best.row").alias("keep_row")), "copy-groups")
    grouped = suspects.join(groups, "sha").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        "sha", "text_hash")
    alone = members.where("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "sha", "text_hash")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256"), "text_hash")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, in the same columns."""
    return keep_marked(docs, find_copies(docs).where("group_size > 1"))
