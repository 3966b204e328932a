"""Operators on documents against plain readings of their rules."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import make_words
from threadpulse.llm import decontamination, exact_dedup, language, packing, secret_scan, sharding, simhash, storage, substring_dedup

LATE = 1 << 62
order = lambda i: LATE if i is None else i


def test_copies(odd_docs, odd_texts, no_docs):
    groups = {}
    for i, text in odd_texts:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), order(i)))
    rows = exact_dedup.find_copies(odd_docs, owners=5).collect()
    assert len(rows) == len(odd_texts)
    by_sha = {hashlib.sha256(k.encode()).hexdigest(): sorted(v) for k, v in groups.items()}
    for r in rows:
        group = by_sha[r.text_sha256]
        assert (order(r.keep_id), r.group_size) == (group[0][1], len(group))
    assert exact_dedup.find_copies(no_docs).count() == 0
    left = exact_dedup.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == len(groups) == sum(r.kept for r in rows)


def test_one_row_stays_of_each_group_in_a_table_loaded_twice(spark, odd_docs):
    # NULL ids with different texts of one length, too.
    rows = [(None, "a b c"), (None, "a b\nc"), (None, "a b c"), (7, "other words here"), (7, "other words\there")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    for drop in (exact_dedup.drop_copies, simhash.drop_near_copies):
        left = drop(docs.union(docs)).collect()
        assert sorted((order(r.doc_id), "".join(r.text.split())) for r in left) == [(7, "otherwordshere"), (LATE, "abc")]
    groups = {r.component_id for r in simhash.find_near_copies(odd_docs.where("doc_id is not null")).collect()}
    left = simhash.drop_near_copies(odd_docs.where("doc_id is not null").union(odd_docs.where("doc_id is not null")))
    assert left.columns == odd_docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(groups)


def test_many_keys_are_picked_without_shuffling_all_texts(spark, odd_docs, monkeypatch):
    docs = storage.with_key(odd_docs)
    chosen = storage.saved(docs.where("doc_id % 3 = 0 or doc_id is null").select("doc_id", "text_hash"), "chosen")
    rows = lambda df: sorted(map(repr, df.collect()))
    few = {how: rows(storage.pick(odd_docs, chosen, how)) for how in ("left_semi", "left_anti")}
    monkeypatch.setattr(storage, "MAX_BROADCAST_KEYS", 10)
    for how, wanted in few.items():
        picked = storage.pick(odd_docs, chosen, how)
        assert picked.columns == odd_docs.columns and rows(picked) == wanted
    # The filter lets hardly any other row into the join.
    keys = chosen.toDF("_key_id", "_key_hash")
    assert storage._possible(odd_docs, keys).where("_possible").count() == len(few["left_semi"])


def test_operators_with_many_suspects(odd_docs, odd_texts, no_docs, monkeypatch):
    monkeypatch.setattr(storage, "MAX_BROADCAST_KEYS", 3)
    test_copies(odd_docs, odd_texts, no_docs)
    test_repeated_passages(odd_docs, odd_texts, no_docs)


def test_words_that_polynomials_modulo_powers_of_two_confuse():
    # The Thue-Morse word and its opposite have equal polynomial hashes for every factor.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [" ".join([x, *"bcdefghijklm"]).encode() for x in (word, word.translate(str.maketrans("ab", "ba")))]
    hashes, _, runs = substring_dedup.RunHasher(13)(texts)
    assert runs.tolist() == [1, 1] and hashes[0] != hashes[1]


def test_columns_keep_their_names(spark):
    passage = " ".join(make_words(99, 20))
    names = ["_hash", "_size", "_piece", "_row", "_shard", "_first", "_id", "_starts", "_ends", "doc", "starts", "ends", "items", "text_hash", "coverage"]
    docs = spark.createDataFrame([(i, f"{passage if i % 2 else ''} " + " ".join(make_words(i, 60)), *range(len(names))) for i in range(20)],
                                 f"doc_id bigint, text string, {', '.join(f'{n} int' for n in names)}")
    clean = decontamination.decontaminate(docs, spark.createDataFrame([(1, passage)], "item_id bigint, text string"))
    assert clean.columns == docs.columns and clean.where(F.contains("text", F.lit(passage))).count() == 0
    for result in (clean, sharding.assign_shards(docs, 3)):
        assert {tuple(r[n] for n in names) for r in result.collect()} == {tuple(range(len(names)))} and result.count() == 20


def test_golomb_codes_round_trip():
    values = np.unique(np.random.default_rng(1).integers(1 << 40, 1 << 63, 500).astype(np.uint64))
    for part in (values, values[:1], np.array([1 << 40], np.uint64)):
        assert (exact_dedup.golomb_decode(len(part), *exact_dedup.golomb_encode(part, 1 << 40), 1 << 40) == part).all()


@pytest.mark.parametrize("rows_per_task", [4, 1_000_000])
def test_shards(odd_docs, no_docs, rows_per_task):
    found = sharding.assign_shards(odd_docs, shards=4, rows_per_task=rows_per_task)
    rows = found.collect()
    assert len(rows) == odd_docs.count() and set(found.columns) == {*odd_docs.columns, "slot"}
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r["size"] == len((r.text or "").encode()) + 16 for r in rows)
    assert sharding.assign_shards(no_docs).count() == 0


def test_shards_have_equal_bytes(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.repeat(F.lit("a"), F.lit(50))).alias("text"))
    sizes = [r.b for r in sharding.assign_shards(docs, 10).groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) < 0.02 * sum(sizes) / 10 + 2 * 66


def test_benchmark_runs(spark, odd_docs, odd_texts, no_docs, monkeypatch):
    passage = " ".join(make_words(99, 20))
    items = [(1, passage.upper()), (2, "one, TWO"), (3, None), (10, " ".join(make_words(5, 60)[20:32])), (4, "!"), (None, "é")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    words_of = lambda t: re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, text in odd_texts:
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            item = words_of(item)
            size = min(10, len(item))
            runs = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if item else ()
            for k in range(len(words) - size + 1) if item else ():
                if tuple(words[k:k + size]) in runs:
                    hit.update(range(k, k + size))
                    names.add("" if name is None else str(name))
        want.append((order(i), len(words), len(hit), sorted(names)))
    for block_words in (200_000, 12):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        found = decontamination.find_benchmark_runs(odd_docs, benchmark).withColumn("n_hit", decontamination.hit_words())
        assert sorted((order(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found.collect()) == sorted(want)
    clean = decontamination.decontaminate(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns
    assert clean.where(F.contains("text", F.lit(passage))).count() == 0
    assert {r.doc_id for r in clean.collect()} >= {order(i) for i, _, hits, _ in want if not hits} - {LATE}
    assert decontamination.decontaminate(no_docs, benchmark).count() == 0
    assert decontamination.decontaminate(odd_docs, benchmark.where("false")).count() == len(odd_texts)


def test_repeated_passages(odd_docs, odd_texts, no_docs):
    runs = {}
    for i, text in odd_texts:
        words = (text or "").encode().split()
        for k in range(len(words) - 12):
            key = tuple(words[k:k + 13])
            runs[key] = min(runs.get(key, LATE), order(i))
    want = []
    for i, text in odd_texts:
        words = (text or "").encode().split()
        gone = {k + j for k in range(len(words) - 12) if runs[tuple(words[k:k + 13])] < order(i) for j in range(13)}
        want.append((order(i), len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    found = substring_dedup.remove_repeats(odd_docs, blocks=3).collect()
    assert sorted((order(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == sorted(want)
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_texts_of_equal_ids_lose_what_a_lesser_id_has(spark):
    shared = " ".join(make_words(99, 20))
    table = lambda rows: spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    docs = table([(None, f"one {shared}"), (None, f"two {shared}"), (None, f"two {shared}"), (8, "short")]).union(table([(5, shared)]))
    found = substring_dedup.remove_repeats(docs, blocks=3).collect()
    assert sorted((order(r.doc_id), r.kept) for r in found) == [(5, shared), (8, "short"), (LATE, "one"), (LATE, "two"), (LATE, "two")]


def test_repeated_runs_of_copies_spread_over_buckets():
    copies = pa.table({"block": [-1], "hashes": [np.arange(800, dtype=np.uint64).tobytes()], "ids": [[*range(399), None]],
                       "text_hashes": [[7] * 400], "counts": [[2] * 400]}, schema=substring_dedup.ENTRY)
    sent = substring_dedup._look_up(8)(copies)
    sizes = {b: sum(sum(c) for c in counts) for b, counts in zip(sent["block"].to_pylist(), zip(sent["counts"].to_pylist()))}
    assert len(sizes) == 8 and sum(sizes.values()) == 800 and max(sizes.values()) < 200


def _simhash(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("subtree", [1 << 20, 2])
def test_near_copies(odd_docs, odd_texts, no_docs, monkeypatch, subtree):
    monkeypatch.setattr(simhash, "MAX_SUBTREE", subtree)
    prints = [_simhash(t) for _, t in odd_texts]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group = [group[a] if g == group[b] else g for g in group]
    least = {g: min(order(i) for (i, _), h in zip(odd_texts, group) if h == g) for g in group}
    found = simhash.find_near_copies(odd_docs).collect()
    assert sorted((order(r.doc_id), r.fingerprint, order(r.component_id)) for r in found) == sorted(
        (order(i), f"{p:016x}", least[g]) for (i, _), p, g in zip(odd_texts, prints, group))
    assert simhash.find_near_copies(no_docs).count() == 0


def test_trie_join_finds_all_close_pairs():
    rng = np.random.default_rng(3)
    values = np.unique(np.uint64(0xABC << 52) | np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 12, (300, 3)).astype(np.uint64), axis=1))
    found = {(int(a), int(b)) for x, y in simhash.join_trie(values, 12, 2) for a, b in zip(x, y)}
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if int(values[i] ^ values[j]).bit_count() <= 2}


def test_connected_groups_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id * 7 % 201 as a", "(id + 1) * 7 % 201 as b")
    rows = simhash.connected_groups(links).collect()
    assert {r.root for r in rows} == {0} and len(rows) == 200


def test_packing(odd_docs, odd_texts, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<i4") for _, t in odd_texts]
    rows = packing.pack(odd_docs, path).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids))
    known = {(order(i), len(x)): x for (i, _), x in zip(odd_texts, ids)}
    sequences = {}
    for r in rows:
        piece = known[order(r.doc_id), r.doc_tokens][r.start:r.start + r.length]
        assert r["ids"] == piece.tolist() and r.ids_crc32 == zlib.crc32(piece.tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack(no_docs, path).count() == 0


@pytest.mark.parametrize("run", [" ", "\n", "a", " \n"])
def test_very_long_runs_are_encoded(run):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = f"x {run * (2_000_000 // len(run))}end"
    with open(path, encoding="utf-8") as file:
        ids = np.frombuffer(packing.ByteLevelEncoder(file.read()).encode(text), "<u4")
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_secrets(spark, no_docs):
    # All passwords and keys here are made up for the test.
    cases = {
        1: 'x PassWord: "abcdefghijkl" token: secret: abcdefghijklmnop',
        2: "AKIAABCDEFGHIJKLMN AKIASHORT éé deadbeefdeadbeef 0123456789abcde",
        3: "see q7Zk2LmX9vB4tR8wYc3Nf6Hs1Jd5Gp0A and the-quick-brown-fox-jumped-over-2-lazy-dogs",
        4: None, 5: "", 6: "api_key=" + "a1" * 5000,
        7: "ACCESS_KEY=q7Zk2LmX9vB4tR8wYc3Nf6Hs1Jd5Gp0A"}
    docs = spark.createDataFrame(list(cases.items()), "doc_id bigint, text string")
    found = {r.doc_id: r.s for r in secret_scan.find_secrets(docs).select("doc_id", secret_scan.span_list(F.col("found")).alias("s")).collect()}
    assert found == {1: "assign:2:25", 2: "access:0:18,hex:32:48", 3: "random:4:36", 4: "", 5: "", 6: "assign:0:10008,hex:8:10008",
                     7: "random:11:43"}
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_random_letters_are_told_from_long_names(spark):
    # Keys drawn at random for the test, and names as programmers write them.
    rng = random.Random(2)
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(40)]
    names = """AbstractSingletonProxyFactoryBean getElementsByTagNameAndAttribute InternalFrameInternalFrameTitlePaneMaximizeButtonPainter
        SimpleBeanFactoryAwareAspectInstanceFactory setDefaultUncaughtExceptionHandler TransactionAwarePersistenceManagerFactoryProxy
        Donaudampfschifffahrtsgesellschaft Incomprehensibilities
        donaudampfschifffahrtsgesellschaftsKapitaen RequestMappingHandlerAdapterConfiguration isEnabledForCurrentUserAndOrganisation""".split()
    docs = spark.createDataFrame(list(enumerate(keys + names)), "doc_id bigint, text string")
    found = {r.doc_id for r in secret_scan.find_secrets(docs).where(F.size("found") > 0).collect()}
    assert len(found & set(range(40))) >= 36 and len(found - set(range(40))) <= len(names) // 4


def test_very_many_secrets_in_one_text(spark):
    # All strings here are made up for the test.
    text = " ".join(f"{i:05d}deadbeefcafe token={i:05d}-value-{i:05d}" for i in range(20_000))
    want = [("hex", m.span()) for m in re.finditer("[0-9a-f]{16,}", text)] + [("assign", m.span()) for m in re.finditer("token=[^ ]+", text)]
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    found = secret_scan.find_secrets(docs).select(secret_scan.span_list(F.col("found"))).first()[0]
    assert found == ",".join(f"{kind}:{start}:{end}" for kind, (start, end) in sorted(want, key=lambda x: x[1]))


def test_languages(spark, odd_docs, no_docs):
    rows = [(i, " ".join(make_words(i, 5 + i % 40, lang)), lang) for i in range(400) for lang in ("xa", "yb")]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_language_model(labelled.where("doc_id % 2 = 0"))
    unseen = language.predict_languages(labelled.where("doc_id % 2 = 1"), model)
    assert unseen.where("lang = lang_pred").count() >= 0.98 * unseen.count()
    odd = language.predict_languages(odd_docs, model)
    assert odd.columns == [*[c for c in odd_docs.columns], "lang_pred"]
    for r in odd.collect():
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.score <= 1
    assert language.predict_languages(no_docs, model).count() == 0
    nothing = language.fit_language_model(labelled.where("false"))
    assert {r.lang_pred for r in language.predict_languages(odd_docs, nothing).collect()} == {"und"}
    assert language.drop_unreadable(odd_docs, nothing).count() == language.drop_unreadable(odd_docs, model).count()


def test_a_language_does_not_depend_on_other_rows(spark):
    rows = [(i, " ".join(make_words(i, 1 + i % 9, lang)), lang) for i in range(300) for lang in ("xa", "yb")]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_language_model(labelled)
    judge = lambda texts: language._classify(pd.Series(texts), model.languages, model.columns, model.landmarks, model.weights)
    texts = [x for _, x, _ in rows]
    together, alone = judge(texts), pd.concat([judge([x]) for x in texts], ignore_index=True)
    assert (together["lang"] == alone["lang"]).all() and np.allclose(together["score"], alone["score"], atol=1e-4)


def test_texts_in_unknown_languages_go(spark):
    rows = [(i, " ".join(make_words(i, 80, "xa")), "xa") for i in range(40)]
    docs = spark.createDataFrame(rows + [(100, "жил был кот и пёс " * 30, None), (101, "жил был", None), (102, None, None), (103, "1 2", None)],
                                 "doc_id bigint, text string, lang string")
    left = language.drop_unreadable(docs, language.fit_language_model(docs))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [*range(40), 101]


def test_few_texts_are_used_of_each_of_many_languages(spark):
    rows = [(i, f"{i % 50} " + " ".join(make_words(i, 20)), f"l{i % 50}") for i in range(1000)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), most_texts=500, most_landmarks=60)
    assert len(model.languages) == len(model.landmarks) == 50
