"""Choosing documents that resemble a target text collection.

Each run of words (a feature) falls into one of a fixed number of buckets.  A
bucket's gain says how much more frequent its features are in the target than in
the documents; a document's weight is the mean gain of its features.  Weights with
random numbers from a Gumbel distribution added are ranked, which draws documents
without replacement in proportion to the importance of each.

The features of a batch of texts are interned in an open-addressed table: its
slots hold a hash, the place of the bytes behind it, a bucket and a count.  Every
occurrence knows its slot, so each distinct feature is looked up once per batch.

NULL texts have no words.  A document without features has weight 0.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from threadpulse.llm.batches import as_bytes, portions
from threadpulse.operators.ids import with_dense_index

BUCKETS = 10_000
PORTION_BYTES = 1 << 20
UNIFORM_STEPS = 1 << 32

# Bytes of words: digits, letters and all of UTF-8 beyond ASCII.  Capitals of ASCII become small.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
IN_WORD = np.array([48 <= c <= 57 or 97 <= c <= 122 or c >= 128 for c in range(256)])


class FeatureTable:
    """Distinct byte strings of one buffer, found by linear probing from their xxhash64.

    ``slots`` has the slot of each string; ``bucket`` and ``count`` have an entry per slot.
    """

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray, buckets: int):
        n = len(starts)
        size = 1 << max(4, (2 * n).bit_length())
        self.data = np.frombuffer(data, np.uint8)
        self.starts, self.ends = starts, ends
        keys = np.fromiter((xxh64_intdigest(data[s:e]) for s, e in zip(starts.tolist(), ends.tolist())), np.uint64, n)
        self.first = np.full(size, -1)  # the string that a slot was taken for
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(n)
        while len(waiting):
            at = self.slots[waiting]
            free = self.first[at] < 0
            # Of several strings that want a free slot the last one written gets it.
            self.first[at[free]] = waiting[free]
            owner = self.first[at]
            same = keys[owner] == keys[waiting]
            same[same] = self._equal(owner[same], waiting[same])
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        self.count = np.bincount(self.slots, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        for slot in np.flatnonzero(self.count).tolist():
            i = self.first[slot]
            self.bucket[slot] = zlib.crc32(data[starts[i]:ends[i]]) % buckets

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether strings ``a[i]`` and ``b[i]`` have the same bytes."""
        lengths = self.ends[a] - self.starts[a]
        equal = lengths == self.ends[b] - self.starts[b]
        other = np.flatnonzero(equal & (a != b))
        lengths = lengths[other]
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        differs = self.data[np.repeat(self.starts[a[other]], lengths) + within] != self.data[np.repeat(self.starts[b[other]], lengths) + within]
        equal[other[np.repeat(np.arange(len(other)), lengths)[differs]]] = False
        return equal


def features(texts: list[bytes], longest: int, buckets: int) -> tuple[FeatureTable, np.ndarray, np.ndarray]:
    """The table of all runs of 1 to ``longest`` words, the text of each occurrence, and the words of each text."""
    letters = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    word = IN_WORD[letters]
    ends_word = np.r_[False, word[:-1] & ~word[1:]]
    # Words joined by one space each.
    kept = np.where(ends_word, np.uint8(32), letters)[word | ends_word]
    ends = np.flatnonzero(kept == 32)
    starts = np.r_[0, ends[:-1] + 1][:len(ends)]
    text_ends = np.cumsum([len(x) + 1 for x in texts])
    text = np.searchsorted(text_ends, np.flatnonzero(ends_word) - 1, side="right")
    runs = [(starts[:len(starts) - n], ends[n:], text[:len(text) - n], text[n:]) for n in range(min(longest, len(starts)))]
    same = [first == last for _, _, first, last in runs]
    joined = [np.concatenate([r[c][s] for r, s in zip(runs, same)]) if runs else np.empty(0, np.int64) for c in range(3)]
    return FeatureTable(kept.tobytes(), joined[0], joined[1], buckets), joined[2], np.bincount(text, minlength=len(texts))


def feature_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in portions(batches, most=PORTION_BYTES):
            table, _, _ = features(as_bytes(batch), longest, buckets)
            np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket a thousand times the logarithm of its share in the target over that in the source, rounded down."""
    buckets = len(source)
    all_source, all_target = float(source.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log(float(t + 1) * all_source / (float(s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of the features rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches):
        for batch in portions(batches, most=PORTION_BYTES):
            table, text, words = features(as_bytes(batch), longest, len(shared.value))
            n = np.bincount(text, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, text, shared.value[table.bucket][table.slots])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.astype(np.int64)), pa.array(n.astype(np.int64)), pa.array(total // np.maximum(n, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return keyed.mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel(doc_id: Column, seed: int) -> Column:
    """A thousandfold Gumbel number that depends on the seed and ``doc_id`` alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(UNIFORM_STEPS)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             seed: int = 2024, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more words, by their likeness to ``target``.

    One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which
    counts the drawn ones from 1 by falling score and is NULL for all others.  Of equal
    scores the smaller ``doc_id`` comes first, a NULL id last.
    """
    gains = bucket_gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))
    scored = document_weights(docs, gains, longest).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    fits = F.col("n_words") >= least_words
    ranked = with_dense_index(scored.withColumn("_fits", fits), [F.desc("_fits"), F.desc("score"), F.asc_nulls_last("doc_id")], 0, "rank")
    drawn = percent * ranked.where("_fits").count() // 100
    return ranked.withColumn("rank", F.when(F.col("_fits") & (F.col("rank") <= drawn), F.col("rank"))).select(
        "doc_id", "n_features", "weight", "score", "rank")
