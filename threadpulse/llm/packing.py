"""Packing tokenised documents into training sequences by harmonic classes.

A piece whose length lies in (capacity / (j + 1), capacity / j] belongs to class
j, whose sequences take exactly j pieces.  Documents are cut so that j pieces of
a length nearly fill a sequence.  Every task packs its own documents, class by
class; what is left of its classes at its end shares sequences, longest first.

NULL texts count as empty: they consist of the closing token alone.
"""

from __future__ import annotations

import json
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CLOSING_TOKEN = 0
# The share of a sequence that a class may leave empty before its pieces are cut to fit.
SLACK = 1 / 32
REMEMBERED = 400_000

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32()))])
PIECE_SQL = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
             "sequence_id bigint, offset bigint, ids array<int>")


class ByteLevelEncoder(dict):
    """Token ids of a byte-level BPE tokenizer file, as little-endian 32-bit integers.

    Splits never reach across a space that follows and precedes other
    characters, so such texts are encoded word by word, and words remembered.
    """

    def __init__(self, definition: str):
        vocabulary = json.loads(definition)["model"]["vocab"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        self.whole = Tokenizer.from_str(definition)
        self.special = [x["content"] for x in json.loads(definition)["added_tokens"]]
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in self.special}
        self.parts = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spaces = re.compile(r" \s| $")
        # tiktoken's patterns overflow the stack on white space of several hundred thousand characters.
        self.long_blank = re.compile(r"\s{10000}")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = np.array(self.parts.encode_ordinary(" " + word), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        if any(x in text for x in self.special) or self.long_blank.search(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if self.spaces.search(text):
            return np.array(self.parts.encode_ordinary(text), "<u4").tobytes()
        first, *words = text.split(" ")
        return np.array(self.parts.encode_ordinary(first), "<u4").tobytes() + b"".join(map(self.__getitem__, words))


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of pieces that each nearly fill a sequence when as many as fit are put together."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        each = capacity // rest
        if each * rest >= capacity * (1 - SLACK):
            pieces.append(rest)
            break
        pieces.append(capacity // (each + 1))
        rest -= pieces[-1]
    return pieces


def share_out(pieces: list, capacity: int) -> list[list]:
    """Put the pieces (their length first) into sequences, longest first, each into the first with room."""
    sequences, room = [], []
    for piece in sorted(pieces, key=lambda x: -x[0]):
        at = next((i for i, free in enumerate(room) if free >= piece[0]), len(room))
        if at == len(room):
            sequences.append([])
            room.append(capacity)
        sequences[at].append(piece)
        room[at] -= piece[0]
    return sequences


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, with_ids: bool = True) -> DataFrame:
    """One row per piece: where it comes from (``doc_id``, ``start``), its ``length`` and ``ids``, and
    its place (``sequence_id``, ``offset``).

    Readers pad sequences to ``capacity``.  ``with_ids`` leaves the ids out if false.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder = ByteLevelEncoder(definition.value)
        sequence = TaskContext.get().partitionId() << 33
        classes: dict[int, list] = {}
        rows = []

        def close(pieces):
            nonlocal sequence
            offset = 0
            for length, doc_id, start, tokens, ids in pieces:
                rows.append((doc_id, start, length, zlib.crc32(ids), tokens, sequence, offset,
                             np.frombuffer(ids, "<i4") if with_ids else None))
                offset += length
            sequence += 1

        def written():
            columns = zip(*rows)
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE)], schema=PIECE)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + CLOSING_TOKEN.to_bytes(4, "little")
                tokens, start = len(ids) // 4, 0
                for length in cut(tokens, capacity):
                    each = capacity // length
                    waiting = classes.setdefault(each, [])
                    waiting.append((length, doc_id, start, tokens, ids[4 * start:4 * (start + length)]))
                    start += length
                    if len(waiting) == each:
                        close(classes.pop(each))
                if len(rows) >= 10_000:
                    yield written()
        for pieces in share_out([p for waiting in classes.values() for p in waiting], capacity):
            close(pieces)
        if rows:
            yield written()

    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = keyed.mapInArrow(run, PIECE_SQL)
    return packed if with_ids else packed.drop("ids")
