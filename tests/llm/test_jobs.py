"""The jobs over a folder of tables, and the pipeline, on small tables made up here."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import make_words
from threadpulse.llm import jobs

PASSAGE = " ".join(make_words(500, 30))
# Two languages made up of syllables of different letters.
LETTERS = {"xa": "aeioukmnrstlp", "yb": "aeiougbdfzwhj"}
LANGS = tuple(LETTERS)
ITEM = " ".join(make_words(501, 15))
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def _text(seed: int, n: int, lang: str) -> str:
    rng = random.Random(lang)
    syllables = ["".join(rng.choices(LETTERS[lang], k=rng.randint(2, 3))) for _ in range(60)]
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def documents():
    # The keys and passwords are made up.
    texts = [_text(i, 150, LANGS[i % 2]) for i in range(40)]
    texts[3] = f"{texts[3]} {PASSAGE}"
    texts[7] = f"{PASSAGE}\n\n{texts[7]} token = 'abcdefghijklmno' deadbeefdeadbeef0"
    texts[9] = f"{texts[9]} {ITEM.upper()} {texts[9]}"
    texts[11] = texts[10].replace(" ", "  ")
    texts[13] = texts[12] + " more"
    texts[15] = "совсем другой язык " * 40
    return [*texts, None, "", "PASSWORD: short"]


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, LANGS[i % 2] if t and i != 15 else None, "s", None if t is None else len(t)) for i, t in enumerate(documents)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(10, ITEM), (9, "other words " + ITEM), (8, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_leaks(spark, documents, tables):
    found = {r.doc_id: r for r in jobs.document_leaks(spark, tables).collect()}
    assert found.keys() == set(range(len(documents)))
    assert (found[9].n_hit, found[9].n_items, found[9].items_sha256, found[9].contaminated) == (15, 2, sha("10,9"), True)
    assert all((r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (0, 0, sha(""), False) for i, r in found.items() if i != 9)
    assert all(r.n_words == len(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (documents[i] or "").lower())) for i, r in found.items())


def test_repeats(spark, documents, tables):
    found = {r.doc_id: r for r in jobs.document_repeats(spark, tables).collect()}
    rest = documents[7].replace(PASSAGE, "").split()
    assert (found[7].n_removed, found[7].kept_sha256) == (30, sha(" ".join(rest)))
    assert (found[11].n_removed, found[11].kept_sha256) == (150, sha(""))
    assert (found[13].n_removed, found[13].kept_sha256) == (150, sha("more"))
    assert (found[3].n_removed, found[3].kept_sha256) == (0, sha(documents[3]))


def test_secrets(spark, documents, tables):
    found = {r.doc_id: r for r in jobs.document_secrets(spark, tables).collect()}
    spans = sorted((m.start(), m.end(), kind) for kind, pattern in (("assign", "token = 'abcdefghijklmno"), ("hex", "deadbeefdeadbeef0"))
                   for m in re.finditer(pattern, documents[7]))
    assert (found[7].n_assign, found[7].n_access, found[7].n_hex) == (1, 0, 1)
    assert found[7].base_sha256 == sha(",".join(f"{kind}:{start}:{end}" for start, end, kind in spans))
    assert found[42].n_assign == 0 and found[42].base_sha256 == sha("") and found[42].spans == ""


def test_shards_and_sequences(spark, documents, tables):
    shards = {r.doc_id: r for r in jobs.document_shards(spark, tables).collect()}
    assert all((r["size"], r.text_crc32, r.law) == (len((documents[i] or "").encode()) + 16, zlib.crc32((documents[i] or "").encode()), "bytes")
               for i, r in shards.items()) and len(shards) == len(documents)
    pieces = jobs.document_sequences(spark, tables).groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all")).collect()
    assert len(pieces) == len(documents) and all(r.n == r["all"] for r in pieces)


def test_pipeline(spark, documents, tables):
    docs, kept = jobs.table(spark, tables, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    gone = lambda before, after: kept[before].keys() - kept[after].keys()
    assert set(range(len(documents))) - kept["language_id"].keys() == {15, 40, 41}
    assert gone("language_id", "exact_dedup") == {10} and len(gone("exact_dedup", "near_dedup") & {12, 13}) == 1
    assert gone("near_dedup", "decontamination") == set()
    cleaned = kept["decontamination"][9]
    assert ITEM.upper() not in cleaned.text and cleaned.n_chars == len(cleaned.text) and kept["decontamination"][3].text == documents[3]
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept["decontamination"].keys()
