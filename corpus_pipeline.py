"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame.  All but the last return
documents, in the columns they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadpulse.llm import decontamination, exact_dedup, jobs, language, packing, simhash
from threadpulse.session import new_work_dir


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are written in none of the languages learned from the labelled ones."""
    return language.drop_unreadable(docs, jobs.language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that mostly consist of them."""
    return decontamination.decontaminate(docs, jobs.table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, dealt to training sequences."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("language_id", keep_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"pipeline-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
