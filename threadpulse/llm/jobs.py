"""Runnable jobs over a folder of tables, with production parameters.

Each takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``, works on every
row and whole text, and returns one row per document, page, packed piece or
component of a vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm import (decontamination, exact_dedup, html_text, language, packing, resampling, secret_scan, sharding, simhash,
                             substring_dedup, warc, whitening)
from threadpulse.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, on which language identification never learns."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def language_model(docs: DataFrame) -> language.LanguageModel:
    return language.fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that have a label and aren't held out."""
    docs = table(spark, tables_dir, "documents")
    return language.predict_languages(docs.select("doc_id", "text"), language_model(docs)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays of all texts equal but for white space."""
    return exact_dedup.find_copies(table(spark, tables_dir, "documents")).drop("text_hash")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, by runs of ten words."""
    found = decontamination.find_benchmark_runs(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", decontamination.hit_words().alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("starts") > 0).alias("contaminated"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more that earlier ones have."""
    return substring_dedup.remove_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.find_near_copies(table(spark, tables_dir, "documents")).drop("text_hash")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every part of every tokenised document lies in training sequences of 1024 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_file(), with_ids=False)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of passwords, keys and random strings in every document."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.KINDS[:3])]
    base = F.filter("found", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("found")).alias("spans"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page after a round trip through WARC archives in the shared work folder."""
    path = new_work_dir(spark, "warc")
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_components(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """Every vector's whitened values on the first components of all embeddings.

    ``deviation`` is NULL where it doesn't fit into 64 bits.
    """
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", whitening.on_grid(F.col("embedding")).alias("grid"))
    model = whitening.fit_whitening(vectors)
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*[F.lit(float(e / model.total) if model.total else 0.0) for e in model.eigenvalues[:components]])
    error = whitening.identity_error(vectors, model, components)
    return (whitening.whiten(vectors, model, components).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                    F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", shares[F.col("at")].alias("explained"),
                    F.lit(error).alias("identity_error")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of all documents of 20 words or more that a draw by likeness to the benchmark texts picks, and everyone's score."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
