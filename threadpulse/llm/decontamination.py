"""Removing benchmark passages from training documents.

The items' words form a generalised suffix automaton.  Each document's words
are streamed through it, which tells at every word the longest run of words
ending there that some item has too.  Runs of ``window`` words are hits; an
item of fewer words is hit as a whole.  Words are runs of ASCII letters and
digits and of characters beyond ASCII, with A-Z in lower case.

Benchmarks are taken in blocks of at most ``BLOCK_WORDS`` words, each sent to the
executors and held against every document.  NULL texts and items have no words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from threadpulse.llm.batches import as_bytes
from threadpulse.llm.storage import pick, saved, with_key

BLOCK_WORDS = 200_000
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

FOUND = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_words", pa.int64()),
                   ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
FOUND_SQL = ("doc_id bigint, text_hash bigint, n_words bigint, starts array<bigint>, ends array<bigint>, "
             "items array<string>")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


def build_automaton(items: list[tuple[str, list[bytes]]], window: int) -> dict:
    """The automaton of all items, with the items that each run of ``window`` words belongs to.

    Items follow each other with a mark between them that no text contains.
    """
    steps, links, lengths = [{}], [-1], [0]
    last = 0
    for number, (_, words) in enumerate(items):
        for word in [*words, number]:
            new = len(steps)
            steps.append({})
            links.append(0)
            lengths.append(lengths[last] + 1)
            at = last
            while at >= 0 and word not in steps[at]:
                steps[at][word] = new
                at = links[at]
            if at >= 0:
                to = steps[at][word]
                if lengths[to] == lengths[at] + 1:
                    links[new] = to
                else:
                    copy = len(steps)
                    steps.append(dict(steps[to]))
                    links.append(links[to])
                    lengths.append(lengths[at] + 1)
                    links[to] = links[new] = copy
                    while at >= 0 and steps[at].get(word) == to:
                        steps[at][word] = copy
                        at = links[at]
            last = new

    run_state, run_items, short_items = list(range(len(steps))), {}, {}
    for state in sorted(range(1, len(steps)), key=lengths.__getitem__):
        if lengths[links[state]] >= window:
            run_state[state] = run_state[links[state]]
    short = []
    for item, words in items:
        state = 0
        for i, word in enumerate(words):
            state = steps[state][word]
            if i + 1 >= window:
                # The run may lie in a state that also stands for longer ones.
                run_items.setdefault(run_state[state], set()).add(item)
        if 0 < len(words) < window:
            short.append(len(words))
            short_items.setdefault(state, []).append((len(words), item))
    if short_items:
        for state in sorted(range(1, len(steps)), key=lengths.__getitem__):
            if above := short_items.get(links[state]):
                short_items[state] = short_items.get(state, []) + above
    return {"steps": steps, "links": links, "lengths": lengths, "run_state": run_state, "run_items": run_items,
            "short_items": short_items, "least": min([window, *short])}


def find_runs(words: list[bytes], automaton: dict, window: int) -> tuple[list[list[int]], set[str]]:
    """The spans of hit words, merged and in order, and the items they come from."""
    steps, links, lengths = automaton["steps"], automaton["links"], automaton["lengths"]
    short_items, least = automaton["short_items"], automaton["least"]
    spans, items = [], set()
    state = length = 0
    for i, word in enumerate(words):
        to = steps[state].get(word)
        if to is None:
            while to is None and state:
                state = links[state]
                to = steps[state].get(word)
            if to is None:
                length = 0
                continue
            length = lengths[state]
        state = to
        length += 1
        if length < least:
            continue
        longest = 0
        if length >= window:
            longest = window
            items |= automaton["run_items"][automaton["run_state"][state]]
        for size, item in short_items.get(state, ()):
            if size <= length:
                longest = max(longest, size)
                items.add(item)
        if longest:
            add_span(spans, i + 1 - longest, i + 1)
    return spans, items


def add_span(spans: list[list[int]], start: int, end: int) -> None:
    """Add a span that ends last to sorted spans, merging those it touches."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append([start, end])


def _blocks(benchmark: DataFrame, window: int) -> Iterator[dict]:
    items, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        words = words_of((row[1] or "").encode())
        if items and size + len(words) > BLOCK_WORDS:
            yield build_automaton(items, window)
            items, size = [], 0
        items.append((row[0] or "", words))
        size += len(words)
    yield build_automaton(items, window)


def _scan(automaton, window: int):
    def run(batches):
        for batch in batches:
            rows = []
            for text in as_bytes(batch):
                words = words_of(text)
                spans, items = find_runs(words, automaton.value, window)
                rows.append((len(words), [x[0] for x in spans], [x[1] for x in spans], sorted(items)))
            found = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(FOUND)[2:])] if rows else [pa.array([], f.type) for f in list(FOUND)[2:]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *found], schema=FOUND)
    return run


def _merge(batches):
    """Join the spans and items that several blocks gave for a document."""
    for batch in batches:
        starts, ends, items = [], [], []
        for first, last, names in zip(*(batch.column(c).to_pylist() for c in ("starts", "ends", "items"))):
            spans = []
            for start, end in sorted(zip(first, last), key=lambda x: x[1]):
                add_span(spans, start, end)
            starts.append([x[0] for x in spans])
            ends.append([x[1] for x in spans])
            items.append(sorted(set(names)))
        columns = [batch.column(c) for c in ("doc_id", "text_hash", "n_words")]
        yield pa.RecordBatch.from_arrays([*columns, *(pa.array(x, FOUND.field(n).type) for n, x in (("starts", starts), ("ends", ends), ("items", items)))],
                                         schema=FOUND)


def find_benchmark_runs(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``n_words``, the hit spans (``starts``, ``ends`` in words) and ``items`` found.

    A large benchmark is cut into blocks, each scanned for in a pass over all
    documents; of all passes but the last only the documents with hits are stored.
    """
    context, keyed = docs.sparkSession.sparkContext, with_key(docs)
    earlier, blocks = [], _blocks(benchmark, window)
    block = next(blocks)
    for following in blocks:
        hits = keyed.mapInArrow(_scan(context.broadcast(block), window), FOUND_SQL).where(F.size("starts") > 0)
        earlier.append(saved(hits, "benchmark-runs").dropDuplicates(["doc_id", "text_hash"]))
        block = following
    found = keyed.mapInArrow(_scan(context.broadcast(block), window), FOUND_SQL)
    if not earlier:
        return found
    lists = ["starts", "ends", "items"]
    before = (reduce(DataFrame.unionByName, earlier).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
              .agg(*[F.flatten(F.collect_list(c)).alias(f"_{c}") for c in lists]))
    both = found.join(before, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "doc_id", "text_hash", "n_words", *[F.when(F.col("_hash").isNull(), F.col(c)).otherwise(F.concat(c, f"_{c}")).alias(c) for c in lists])
    return both.mapInArrow(_merge, FOUND_SQL)


def hit_words() -> F.Column:
    """The number of words inside the spans of :func:`find_benchmark_runs`."""
    return F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("bigint"), lambda x, y: x + y)


@F.pandas_udf(StringType())
def without_words(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts without the words of the given spans and what stands between them."""
    out = []
    for text, first, last in zip(texts, starts, ends):
        places = [m.span() for m in WORD.finditer(text)]
        kept, at = [], 0
        for start, end in zip(first, last):
            kept.append(text[at:places[start][0]])
            at = places[end - 1][1]
        out.append("".join([*kept, text[at:]]))
    return pd.Series(out, dtype=object)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Documents with more than ``max_coverage`` of their words in such passages
    go; the others lose the passages, and ``n_chars``, if there, follows.
    """
    found = find_benchmark_runs(docs, benchmark, window).where(F.size("starts") > 0)
    found = saved(found.select("doc_id", "text_hash", "starts", "ends", (hit_words() / F.col("n_words")).alias("coverage"))
                  .dropDuplicates(["doc_id", "text_hash"]), "contaminated")
    # New columns, told apart from those of docs by their table whatever their names.
    part = found.where(F.col("coverage") <= max_coverage).select(*[F.col(c).alias(f"run_{c}") for c in ("doc_id", "text_hash", "starts", "ends")])
    dirty = pick(docs, found, "left_semi")
    same = dirty["doc_id"].cast("bigint").eqNullSafe(part["run_doc_id"]) & (F.xxhash64(dirty["text"]) == part["run_text_hash"])
    text = without_words(dirty["text"], part["run_starts"], part["run_ends"])
    columns = {c: dirty[c] for c in docs.columns} | {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    cleaned = dirty.join(part, same).select(*[column.alias(name) for name, column in columns.items()])
    return pick(docs, found, "left_anti").unionByName(cleaned)
