"""Removing repeated passages by parsing documents relative to the corpus.

The corpus is its own reference, indexed in blocks by runs of ``window`` words:
a block holds, for the runs whose hash falls to it, the least ``doc_id`` that has
each.  A document is parsed from left to right into literals and factors, runs
of words that earlier documents have too.  A factor reaches as far as each next
word still ends an indexed run; runs across the boundary of two factors are
looked up like all others, so none is missed where the source changes.

Only texts' 64-bit run hashes are exchanged, each once per task and document of the least id.
NULL texts have no words.  A NULL id counts as greater than every other, and
rows with equal ids don't take words from each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.batches import as_bytes, portions
from threadpulse.llm.storage import pick, saved, with_key

# Odd factors; those of words make up a polynomial modulo 2^64.
BYTE_FACTOR, WORD_FACTOR = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
# Text that an index block stands for, about, so that a task can hold its runs.
BLOCK_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max
PORTION_BYTES = 1 << 20
RUNS_AT_ONCE = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

ENTRY = pa.schema([("block", pa.int32()), ("hashes", pa.binary()), ("ids", pa.list_(pa.int64())),
                   ("text_hashes", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
ENTRY_SQL = "block int, hashes binary, ids array<bigint>, text_hashes array<bigint>, counts array<bigint>"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles each number so that sums of the results say nothing about sums of the numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class RunHasher:
    """Hashes of all words and runs of words of many texts at once."""

    def __init__(self, window: int):
        self.window = window
        self.tables = np.empty(0, np.uint64), None

    def _words(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each word: the sum of a number for each letter and its place in the word."""
        place = np.arange(len(letters), dtype=np.int64)
        place[starts[0] if len(starts) else 0:] -= np.repeat(starts, np.diff(np.r_[starts, len(letters)]))
        total = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_mixed((place.astype(np.uint64) * np.uint64(256) + letters) * np.uint64(BYTE_FACTOR)), out=total[1:])
        return _mixed(total[ends] - total[starts])

    def _runs(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The polynomial hash of ``window`` words from each start, wherever it lies."""
        powers, inverse = self.tables
        if len(powers) <= len(words):
            n = 2 * len(words) + 1
            powers, inverse = self.tables = _powers(WORD_FACTOR, n), _powers(pow(WORD_FACTOR, -1, 1 << 64), n)
        total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers[:len(words)], out=total[1:])
        return _mixed((total[starts + self.window] - total[starts]) * inverse[starts])

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hashes of all runs, and the numbers of words and of runs of each text."""
        letters = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        space = SPACE[letters]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        firsts = np.cumsum([1, *(len(x) + 1 for x in texts)])
        words = np.diff(np.searchsorted(starts, firsts))
        runs = np.maximum(words - self.window + 1, 0)
        hashes = self._words(letters, starts, ends)
        first_word = np.repeat(np.cumsum(words) - words - (np.cumsum(runs) - runs), runs)
        at = first_word + np.arange(len(first_word))
        return self._runs(hashes, at), words, runs


def first_owners(hashes: np.ndarray, ids: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the entries that a lesser id has too, and of those with the least id for each hash.

    ``doc`` is the ascending row of each entry's document; of equal hashes of one document only the first counts.
    """
    later, owners = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    if len(hashes):
        order = np.argsort(hashes, kind="stable")
        ordered, docs = hashes[order], doc[order]
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        once = new | np.r_[True, docs[1:] != docs[:-1]]
        begins = np.flatnonzero(new)
        least = np.repeat(np.minimum.reduceat(ids[order], begins), np.diff(np.r_[begins, len(order)]))
        mine = ids[order] == least
        later[order[once & ~mine]] = True
        owners[order[once & mine]] = True
    return later, owners


def _entries(blocks: np.ndarray, hashes: np.ndarray, doc: np.ndarray, ids: pa.Array, text_hashes: pa.Array):
    """Rows of ``ENTRY``, one per block; entries lie in the order of ``doc``, the row of their document."""
    order = np.argsort(blocks.astype(np.int32), kind="stable")
    bounds = np.flatnonzero(np.r_[1, np.diff(blocks[order]), 1])
    for start, end in zip(bounds, bounds[1:]):
        own = order[start:end]
        docs, counts = np.unique(doc[own], return_counts=True)
        take = pa.array(docs)
        yield pa.RecordBatch.from_pylist([{
            "block": int(blocks[own[0]]), "hashes": hashes[own].tobytes(), "ids": ids.take(take).to_pylist(),
            "text_hashes": text_hashes.take(take).to_pylist(), "counts": counts.tolist()}], schema=ENTRY)


def _index(blocks: int, window: int):
    """Every run goes to its block once for each document that has the least id of the task's documents with it.

    Rows of equal id and text are one document here.  Repeats already found inside the task need no look-up: their blocks are negative.
    """
    def run(batches):
        hasher = RunHasher(window)

        def flush():
            hashes, runs = np.concatenate([h for h, _, _ in waiting]), np.concatenate([r for _, r, _ in waiting])
            table = pa.Table.from_batches([b for _, _, b in waiting]).combine_chunks()
            ids, text_hashes = table["doc_id"].combine_chunks(), table["text_hash"].combine_chunks()
            if not len(hashes):
                return
            doc = np.repeat(np.arange(len(runs)), runs)
            firsts = (table.append_column("row", pa.array(np.arange(len(runs))))
                      .group_by(["doc_id", "text_hash"], use_threads=False).aggregate([("row", "min")]))["row_min"].to_numpy()
            if len(firsts) < len(runs):
                first = np.zeros(len(runs), bool)
                first[firsts] = True
                hashes, doc = hashes[first[doc]], doc[first[doc]]
            later, owners = first_owners(hashes, ids.fill_null(NO_ID).to_numpy(zero_copy_only=False)[doc], doc)
            if later.any():
                known = np.full(later.sum(), -1 - TaskContext.get().partitionId() % blocks)
                yield from _entries(known, hashes[later], doc[later], ids, text_hashes)
            own = hashes[owners]
            to = ((own >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
            yield from _entries(to, own, doc[owners], ids, text_hashes)

        waiting, size = [], 0
        for batch in portions(batches, most=PORTION_BYTES):
            hashes, _, runs = hasher(as_bytes(batch))
            waiting.append((hashes, runs, batch.select(["doc_id", "text_hash"])))
            size += len(hashes)
            if size >= RUNS_AT_ONCE:
                yield from flush()
                waiting, size = [], 0
        if waiting:
            yield from flush()
    return run


def _flat(table: pa.Table) -> tuple:
    """The run hashes of several entries, and the ids, text hashes and counts of their documents."""
    hashes = np.concatenate([np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()])
    return hashes, *(table[c].combine_chunks().flatten() for c in ("ids", "text_hashes", "counts"))


def _bucket_of(ids: pa.Array, text_hashes: pa.Array, buckets: int) -> np.ndarray:
    """The bucket of each document, by id and text: copies of one text spread over all buckets."""
    mixed = ids.fill_null(NO_ID).to_numpy(zero_copy_only=False).view(np.uint64) * np.uint64(BYTE_FACTOR)
    mixed = (mixed ^ text_hashes.to_numpy().view(np.uint64)) * np.uint64(WORD_FACTOR)
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _look_up(buckets: int):
    """Of all entries of a block, send those whose run has a lesser id to their document's bucket."""
    def run(table: pa.Table) -> pa.Table:
        hashes, ids, text_hashes, counts = _flat(table)
        doc = np.repeat(np.arange(len(ids)), counts.to_numpy())
        if table["block"][0].as_py() >= 0:
            later, _ = first_owners(hashes, ids.fill_null(NO_ID).to_numpy(zero_copy_only=False)[doc], doc)
            hashes, doc = hashes[later], doc[later]
        if not len(hashes):
            return ENTRY.empty_table()
        bucket = _bucket_of(ids, text_hashes, buckets)
        return pa.Table.from_batches(_entries(bucket[doc], hashes, doc, ids, text_hashes))
    return run


def _by_document(table: pa.Table) -> pa.Table:
    """All repeated runs of each document of a bucket."""
    hashes, ids, text_hashes, counts = _flat(table)
    ends = np.cumsum(counts.to_numpy()).tolist()
    found = {}
    for key, start, end in zip(zip(ids.to_pylist(), text_hashes.to_pylist()), [0, *ends], ends):
        found.setdefault(key, []).append(hashes[start:end])
    return pa.table({"doc_id": pa.array([k[0] for k in found], pa.int64()), "text_hash": pa.array([k[1] for k in found], pa.int64()),
                     "found": pa.array([(x[0] if len(x) == 1 else np.unique(np.concatenate(x))).tobytes() for x in found.values()],
                                       pa.binary())})


def factors(repeated: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The spans of words covered by runs, given which runs are repeated."""
    at = np.flatnonzero(repeated)
    if not len(at):
        return []
    breaks = np.flatnonzero(np.diff(at) > window)
    return list(zip(at[np.r_[0, breaks + 1]].tolist(), (at[np.r_[breaks, len(at) - 1]] + window).tolist()))


def _parse(window: int):
    def run(batches):
        hasher = RunHasher(window)
        for batch in portions(batches, most=PORTION_BYTES):
            texts = as_bytes(batch)
            hashes, words, runs = hasher(texts)
            ends = np.cumsum(runs)
            kept, removed = [], []
            for i, found in enumerate(batch.column("found").to_pylist()):
                own = hashes[ends[i] - runs[i]:ends[i]]
                every = texts[i].split()
                if found:
                    for start, end in reversed(factors(np.isin(own, np.frombuffer(found, np.uint64)), window)):
                        del every[start:end]
                kept.append(b" ".join(every))
                removed.append(int(words[i]) - len(every))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(words.astype(np.int64)),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "text_hash", "n_words", "n_removed", "kept"])
    return run


def remove_repeats(docs: DataFrame, window: int = 13, blocks: int | None = None) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces.

    A word goes if it lies in a run of ``window`` words that a document with a
    lesser id has too.  ``blocks`` is the number of index blocks, each of which a
    task holds in memory; by default it follows from the size of all texts.
    """
    keyed = with_key(docs)
    if not blocks:
        size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        blocks = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES)
    buckets = -(-blocks // 4)
    repeats = keyed.mapInArrow(_index(blocks, window), ENTRY_SQL).groupBy("block").applyInArrow(_look_up(buckets), ENTRY_SQL)
    found = saved(repeats.groupBy("block").applyInArrow(_by_document, "doc_id bigint, text_hash bigint, found binary"), "repeated-runs")
    parse = _parse(window)
    result = "doc_id bigint, text_hash bigint, n_words bigint, n_removed bigint, kept string"
    clean = pick(keyed, found, "left_anti").withColumn("found", F.lit(None).cast("binary")).mapInArrow(parse, result)
    lists = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "found")
    dirty = pick(keyed, found, "left_semi")
    dirty = (dirty.join(lists, dirty["doc_id"].eqNullSafe(lists["_id"]) & (dirty["text_hash"] == lists["_hash"]))
             .drop("_id", "_hash").mapInArrow(parse, result))
    return clean.union(dirty)
