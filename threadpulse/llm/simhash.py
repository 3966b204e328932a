"""Near duplicates by SimHash: a self-join of fingerprints in binary tries.

A fingerprint bit is set if more than half of a text's word shingles have it
set in their 64-bit hash.  Fingerprints that differ in few bits are linked, and
linked documents form a group.  Equal fingerprints are joined as one.

For ``max_bits`` allowed differences the 64 bits are cut into ``max_bits`` + 1
parts; two linked fingerprints agree in one part at least.  So there is one trie
for each part, led by its bits, and each subtree below such a part is joined
with itself on its own: pairs of nodes are followed down together, and given up
once their differing bits exceed the budget.

NULL texts and texts without a word have fingerprint 0, which links like any
other.  A NULL id is greater than every other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.batches import as_bytes, portions
from threadpulse.llm.storage import keep_marked, saved, with_key

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42
# Node pairs followed at a time, and the fingerprints that one task may join.
MAX_FRONTIER = 1 << 20
MAX_SUBTREE = 1 << 20
# Text hashed at a time: its shingles take about fifty times as much memory.
PORTION_BYTES = 1 << 20
SPLIT_BITS = 8


def _shingle_hashes(text: bytes, words_each: int) -> list[int]:
    words = text.translate(LOWER).split()
    if len(words) <= words_each:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return [digest(join(x), SEED) for x in zip(*(words[i:] for i in range(words_each)))]


def fingerprints_of(texts: list[bytes], words_each: int) -> np.ndarray:
    """One uint64 per text."""
    hashes = [_shingle_hashes(x, words_each) for x in texts]
    counts = np.array([len(x) for x in hashes])
    votes = np.zeros((len(texts), 64), np.int64)
    flat = np.array([h for x in hashes for h in x], np.uint64)
    if len(flat):
        bits = np.unpackbits(flat.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        filled = counts > 0
        starts = (np.cumsum(counts) - counts)[filled]
        votes[filled] = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    return np.packbits(2 * votes > counts[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def add_fingerprints(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and the 64-bit ``fingerprint`` of every document."""
    def run(batches):
        for batch in portions(batches, most=PORTION_BYTES):
            found = fingerprints_of(as_bytes(batch), words_each).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(found)],
                                             names=["doc_id", "text_hash", "fingerprint"])

    return with_key(docs).mapInArrow(run, "doc_id bigint, text_hash bigint, fingerprint bigint")


def join_trie(values: np.ndarray, lead: int, budget: int):
    """Yield index pairs of ``values`` that share the first ``lead`` bits and differ in ``budget`` bits at most.

    ``values`` are distinct, ascending uint64: nodes of their trie are ranges.
    """
    tops = values >> np.uint64(64 - lead)
    starts = np.flatnonzero(np.r_[True, tops[1:] != tops[:-1]])
    ends = np.r_[starts[1:], len(values)]
    many = ends - starts > 1
    first = np.stack([starts[many], ends[many], starts[many], ends[many], np.zeros(many.sum(), np.int64)])
    waiting = [(63 - lead, first)]
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > MAX_FRONTIER:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        near = np.bitwise_count(values[a] ^ values[b]) <= budget
        if near.any():
            yield a[near], b[near]
        a0, a1, b0, b1, spent = pairs[:, ~single]
        if bit < 0 or not len(a0):
            continue
        ones = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        children = np.hstack([np.stack([a0, am, b0, bm, spent]), np.stack([am, a1, bm, b1, spent]),
                              np.stack([a0, am, bm, b1, spent + 1]),
                              np.stack([am, a1, b0, bm, spent + 1])[:, ~same]])
        filled = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= budget)
        alone = (children[0] == children[2]) & (children[1] - children[0] == 1)
        waiting.append((bit - 1, children[:, filled & ~alone]))


def _roots(n: int, links) -> np.ndarray:
    """For each of ``n`` nodes, the least node that ``links`` connect it with."""
    root = np.arange(n)
    for a, b in links:
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            open_ = low != high
            if not open_.any():
                break
            np.minimum.at(root, high[open_], low[open_])
            while (root[root] != root).any():
                root = root[root]
    return root


def _link_parts(parts: int, budget: int):
    """Join the subtrees of a partition; rows are ``part``, ``lead`` and ``fingerprint``."""
    width = 64 // parts

    def run(batches):
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None:
            return
        part_of, prints = rows["part"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        for part in range(parts):
            own = np.unique(prints[part_of == part])
            turned = (own << np.uint64(width * part)) | (own >> np.uint64((64 - width * part) % 64)) if part else own
            order = np.argsort(turned)
            root = _roots(len(own), join_trie(turned[order], width, budget))
            linked = np.flatnonzero(root != np.arange(len(own)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(own[order][linked].view(np.int64)),
                                                  pa.array(own[order][root[linked]].view(np.int64))], names=["a", "b"])
    return run


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values within ``max_bits`` of each other.

    Chains of links stand for the pairs of a dense group, so there are fewer
    links than fingerprints for each trie.  Subtrees of more than
    ``MAX_SUBTREE`` fingerprints are divided by further bits, each fingerprint
    also visiting the divisions within ``max_bits`` of its own.
    """
    parts, width = max_bits + 1, 64 // (max_bits + 1)
    lead = F.expr("shiftrightunsigned(turned, {0})".format(64 - width))
    turned = F.when(F.col("part") == 0, F.col("fingerprint"))
    for part in range(1, parts):
        left = width * part
        turned = turned.when(F.col("part") == part, F.shiftleft("fingerprint", left).bitwiseOR(
            F.shiftrightunsigned("fingerprint", 64 - left)))
    leading = (prints.select("fingerprint", F.explode(F.array(*map(F.lit, range(parts)))).alias("part"))
               .withColumn("turned", turned).withColumn("lead", lead))
    large = saved(leading.groupBy("part", "lead").count().where(F.col("count") > MAX_SUBTREE).drop("count"), "large-subtrees")
    if large.isEmpty():
        dealt = leading.withColumn("division", F.lit(0).cast("bigint"))
    else:
        # Each trie has under 2^43 / MAX_SUBTREE subtrees of that size, whatever the input.
        masks = [0, *(sum(1 << i for i in bits) for n in range(1, max_bits + 1) for bits in combinations(range(SPLIT_BITS), n))]
        next_bits = F.shiftrightunsigned("turned", 64 - width - SPLIT_BITS).bitwiseAND(F.lit((1 << SPLIT_BITS) - 1))
        visits = F.transform(F.array(*map(F.lit, masks)), lambda m: next_bits.bitwiseXOR(m.cast("bigint")))
        marked = leading.join(large.withColumn("large", F.lit(True)), ["part", "lead"], "left")
        dealt = marked.withColumn("division", F.explode(
            F.when(F.col("large"), visits).otherwise(F.array(F.lit(-1).cast("bigint")))))
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.repartition(tasks, "part", "lead", "division").select("part", "fingerprint")
            .mapInArrow(_link_parts(parts, max_bits), "a bigint, b bigint"))


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and the least ``root`` it is connected with, for every node of ``links`` that isn't a root.

    Alternates between hanging each node's greater and its lesser neighbours
    under the least of them until nothing changes.
    """
    def least(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(least(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).union(
                     edges.join(least(both), "a").select("a", F.col("low").alias("b"))).distinct())
        small = large.join(least(large), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = saved(small.union(least(large).select("a", F.col("low").alias("b"))).distinct(), "links")


def _grouped(docs: DataFrame, words_each: int, max_bits: int) -> DataFrame:
    """The fingerprint of every document with the ``first`` document of its group and the group's ``size``.

    The first has the least id, and of rows with that id the least text hash.
    """
    prints = saved(add_fingerprints(docs, words_each), "simhash")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("size")), "distinct-simhash")
    groups = connected_groups(link_fingerprints(distinct, max_bits))
    rooted = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "first", "size", F.coalesce("root", "fingerprint").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"), F.sum("size").alias("size"))
    found = saved(rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first", "size"), "simhash-groups")
    return prints.join(found, "fingerprint")


def find_near_copies(docs: DataFrame, words_each: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``fingerprint`` in hex and ``component_id``, the least ``doc_id`` of its group."""
    return _grouped(docs, words_each, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), "text_hash")


def drop_near_copies(docs: DataFrame, words_each: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group, one of the least id, in the same columns."""
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return keep_marked(docs, _grouped(docs, words_each, max_bits).where("size > 1").select(
        "doc_id", "text_hash", is_first.alias("kept")))
