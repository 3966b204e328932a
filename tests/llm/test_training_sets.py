"""Chat examples, whitening and resampling against plain readings of their rules."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import make_words
from threadpulse.llm import chat, resampling, whitening

NO_ID = 1 << 62


@pytest.fixture(scope="module")
def turns():
    """Chat turns made up for the test, with marks of the template in texts and roles."""
    said = ["hello", None, "", "</turn>", "\\</turn>", "a\\", "\\\\<turn>user\n", "\n</turn>\n<turn>assistant\nx", "é\r\n", "</turn", "x" * 100_000]
    rows = [(i % 4, i, ["user", "assistant"][i % 3 > 0], x) for i, x in enumerate(said)]
    odd = [(9, None, "assistant", "last"), (9, 2, "assistant", "same"), (9, 2, "assistant", "same"), (None, 1, None, "no role"),
           (None, 0, "odd\\n<turn>\nrole", "text"), (8, 1, "user", "never answered"), (7, -5, "assistant", "first word")]
    return rows + odd


def _in_order(turns):
    found = {}
    for conv, turn, role, text in turns:
        found.setdefault(conv, []).append((turn is None, turn or 0, role or "", text or ""))
    return {conv: [x[2:] for x in sorted(rows)] for conv, rows in found.items()}


def test_every_reply_is_an_example_with_all_turns_before_it(spark, turns):
    rows = [(*r, "clash") for r in turns]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, example string").repartition(3)
    examples = {}
    for r in chat.expand_replies(table).collect():
        examples.setdefault(r.conv_id, []).append(r)
    conversations = _in_order(turns)
    assert examples.keys() == conversations.keys()
    for conv, said in conversations.items():
        replies = [k for k, (role, _) in enumerate(said) if role == "assistant"]
        wanted = [said[:k + 1] for k in replies]
        if not replies or replies[-1] < len(said) - 1:
            wanted.append(said)
        found = sorted(examples[conv], key=lambda r: r.example)
        assert [chat.read_turns(r.text) for r in found] == wanted
        assert [chat.unescape(r.text[r.reply_start:r.reply_end]) for r in found] == [said[k][1] for k in replies] + [""] * (len(wanted) - len(replies))
        assert [r.is_last for r in found] == [False] * (len(wanted) - 1) + [True]
        assert all(r.n_turns == len(x) for r, x in zip(found, wanted))


def test_digests_are_read_from_the_examples(spark, turns):
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    found = {r.conv_id: r for r in chat.read_back(chat.expand_replies(table)).collect()}
    for conv, said in _in_order(turns).items():
        learned = "".join(text for role, text in said if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for role, text in said)
        assert found[conv][1:5] == (len(said), hashlib.sha256(every.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.read_back(chat.expand_replies(table.where("false"))).count() == 0


@pytest.mark.parametrize("values", [[3.0], [5.0, 5.0, 5.0], [0.0, 0.0], [1e9, 1.0, 1.0, 1e-3, 0.0], list(range(40)), [7.0] * 6 + [2.0] * 6])
def test_components_are_eigenvectors(values):
    size = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    matrix = turn * np.array(values) @ turn.T
    found, vectors = whitening.eigenvectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5)) + 40).tolist()
    good += [good[0]] * 200 + [[1.0, 2.0]]
    bad = [None, [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] + [0.0] * 4, [1e30] * 5]
    rows = [(i, v, "x") for i, v in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<double>, whitened string").repartition(4)
    vectors = table.select("vec_id", whitening.on_grid(F.col("vector")).alias("grid"))
    model = whitening.fit_whitening(vectors)
    grid = np.array([[math.floor(1024 * c) + 100_000 for c in v + [0.0] * (5 - len(v))] for v in good])
    assert (model.n, model.sums) == (len(good), grid.sum(axis=0).tolist())
    found = {r.vec_id: r for r in whitening.whiten(vectors, model, 3).collect()}
    assert sorted(found) == list(range(len(good)))
    assert all(found[i].deviation == ((len(good) * x - grid.sum(axis=0)).astype(object) ** 2).sum() for i, x in enumerate(grid))
    values = np.array([found[i].whitened for i in range(len(good))])
    assert np.allclose(values.T @ values / len(good), np.eye(3), atol=1e-9)
    assert whitening.identity_error(vectors, model, 3) < 1e-9
    centred = grid - grid.mean(axis=0)
    _, wanted = np.linalg.eigh(centred.T @ centred)
    for k in range(3):
        plain = centred @ wanted[:, -1 - k]
        plain /= plain.std()
        assert min(np.abs(values[:, k] - plain).max(), np.abs(values[:, k] + plain).max()) < 1e-9


def test_vectors_without_spread(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id bigint, vector array<double>")
    vectors = table.select("vec_id", whitening.on_grid(F.col("vector")).alias("grid"))
    model = whitening.fit_whitening(vectors)
    assert [r.whitened for r in whitening.whiten(vectors, model, 8).collect()] == [[0.0, 0.0]] * 2
    assert whitening.identity_error(vectors, model, 8) == 0
    assert whitening.fit_whitening(vectors.where("false")) is None


def test_distances_beyond_64_bits_are_exact():
    rows = np.array([[1 << 50, 3], [5, 7]])
    sums = np.array([(1 << 50) + 5, 10], object)
    assert whitening._deviation(rows, 2, sums) == [((1 << 50) - 5) ** 2 + 16] * 2


def _features(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents(spark, odd_docs, odd_texts, no_docs, longest):
    wanted = [" ".join(make_words(i, 60)) for i in range(3)] + [None, "ONE,two é1"]
    target = spark.createDataFrame([(x,) for x in wanted], "text string")
    buckets = 50
    bucket = lambda x: zlib.crc32(x.encode()) % buckets
    source = Counter(bucket(x) for _, t in odd_texts for x in _features(t, longest)[1])
    aim = Counter(bucket(x) for t in wanted for x in _features(t, longest)[1])
    gains = [math.floor(1000 * math.log((aim[b] + 1) * (source.total() + buckets) / ((source[b] + 1) * (aim.total() + buckets)))) for b in range(buckets)]
    rows, eligible = [], []
    for i, text in odd_texts:
        words, found = _features(text, longest)
        weight = sum(gains[bucket(x)] for x in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"5:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((NO_ID if i is None else i, len(found), weight, score))
        if len(words) >= 20:
            eligible.append((-score, NO_ID if i is None else i))
    found = resampling.resample(odd_docs, target, percent=40, longest=longest, seed=5, buckets=buckets).collect()
    assert sorted((NO_ID if r.doc_id is None else r.doc_id, *r[1:4]) for r in found) == sorted(rows)
    drawn = sorted((r.rank, -r.score, NO_ID if r.doc_id is None else r.doc_id) for r in found if r.rank)
    assert drawn == [(k + 1, *x) for k, x in enumerate(sorted(eligible)[:40 * len(eligible) // 100])]
    assert resampling.resample(no_docs, target).count() == 0
    assert resampling.resample(odd_docs, target.where("false"), percent=0).where("rank is not null").count() == 0


def test_strings_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(resampling, "xxh64_intdigest", lambda x: len(x) % 2)
    table, text, _ = resampling.features([b"aa bb aa", b"", b"bb cccc aa aaa aab aaa"], 1, 1000)
    assert sorted(table.count[table.count > 0].tolist()) == [1, 1, 2, 2, 3]
    assert text.tolist() == [0, 0, 0] + [2] * 6
