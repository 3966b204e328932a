"""Training examples from conversations, one for each assistant turn.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only its own text is to be learned.  What follows the last
assistant turn (or a conversation without one) makes a last example with
nothing to learn, so that no turn is lost.

A turn is written as ``<turn>role``, its text and ``</turn>``, each on lines of
its own.  A text may hold these marks: each gets a backslash more than it has,
which reading takes away again, so every text comes back unchanged.

Turns are ordered by ``turn`` (NULL last), then role and text.  NULL texts and
roles count as empty.  All rows of a conversation count, repeated ones too, and rows
without a ``conv_id`` form one conversation.

An example is as long as its conversation up to the reply, so the examples of
a conversation grow with the square of its length.  They are written one after
the other; a task holds one conversation's text at a time, never its examples.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
BATCH_CHARS = 4 << 20

ESCAPED = re.compile(r"\\+(?=</?turn>)")
MARK = re.compile(r"\\*</?turn>")
TURN = re.compile(r"<turn>(.*?)\n(.*?)\n</turn>\n", re.S)
# A role stands on one line and holds no marks.
ROLE_CODES = {"\\": "\\\\", "\n": "\\n", "<": "\\l"}
ROLE_CODE = re.compile(r"\\(.)")
ROLE_CHARS = {v[1]: k for k, v in ROLE_CODES.items()}

EXAMPLE = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("n_turns", pa.int64()), ("text", pa.large_string()),
                     ("reply_start", pa.int64()), ("reply_end", pa.int64()), ("is_last", pa.bool_())])
EXAMPLE_SQL = ("conv_id bigint, example bigint, n_turns bigint, text string, reply_start bigint, reply_end bigint, "
               "is_last boolean")
DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
DIGEST_SQL = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")


def escape(text: str) -> str:
    """``text`` with one more backslash before each mark in it."""
    return MARK.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0][1:], text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text of a turn, the text as written, and what follows it."""
    return f"<turn>{''.join(ROLE_CODES.get(c, c) for c in role)}\n", escape(text), "\n</turn>\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(ROLE_CODE.sub(lambda m: ROLE_CHARS[m[1]], role), unescape(text)) for role, text in TURN.findall(formatted)]


def _turns(batches) -> Iterator[tuple[int | None, str, str, bool]]:
    """Conversation, role and text of each row in order, and whether its conversation ends there."""
    last = None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if last is not None:
                yield *last, row[0] != last[0]
            last = row
    if last is not None:
        yield *last, True


def _expand(batches) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0

    def written() -> pa.RecordBatch:
        nonlocal held
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), EXAMPLE)], schema=EXAMPLE)
        rows.clear()
        held = 0
        return batch

    context, chars, turns, example = [], 0, 0, 0
    for conv_id, role, text, ends in _turns(batches):
        before, body, after = format_turn(role, text)
        context += [before, body, after]
        start = chars + len(before)
        chars = start + len(body) + len(after)
        turns += 1
        learned = role == LEARNED_ROLE
        if learned or ends:
            context = ["".join(context)]
            span = (start, start + len(body)) if learned else (chars, chars)
            rows.append((conv_id, example, turns, context[0], *span, ends))
            held += chars
            example += 1
            if held >= BATCH_CHARS:
                yield written()
        if ends:
            context, chars, turns, example = [], 0, 0, 0
    if rows:
        yield written()


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``text`` is the formatted context with the reply at its end; the characters from
    ``reply_start`` to before ``reply_end`` are the ones to learn.  ``n_turns`` counts
    the turns in the example, and ``is_last`` marks the one that holds the whole
    conversation.  Examples of a conversation follow each other in one partition.
    """
    turns = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.mapInArrow(_expand, EXAMPLE_SQL)


def _read_back(batches) -> Iterator[pa.RecordBatch]:
    learned, loss_chars, formatted = hashlib.sha256(), 0, 0
    for batch in batches:
        found = []
        columns = [batch.column(c) for c in ("conv_id", "text", "reply_start", "reply_end", "is_last")]
        for i in range(batch.num_rows):
            conv_id, text, start, end, is_last = (c[i].as_py() for c in columns)
            reply = unescape(text[start:end])
            learned.update(reply.encode())
            loss_chars += len(reply)
            formatted += len(text)
            if is_last:
                turns = read_turns(text)
                every = hashlib.sha256()
                for role, said in turns:
                    every.update(f"{role}\n{said}\n".encode())
                found.append((conv_id, len(turns), every.hexdigest(), loss_chars, learned.hexdigest(), formatted))
                learned, loss_chars, formatted = hashlib.sha256(), 0, 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), DIGEST)], schema=DIGEST)


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, one row per conversation.

    ``turns_sha256`` is the digest of all turns (role, line break, text, line break), read
    from the last example, and ``loss_sha256`` that of all text to learn, in order.
    ``formatted_chars`` counts the characters of all examples.  ``examples`` must lie as
    :func:`expand_replies` returns them.
    """
    return examples.mapInArrow(_read_back, DIGEST_SQL)
