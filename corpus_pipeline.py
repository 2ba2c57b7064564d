"""Prepares a corpus for training a language model, in five stages.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` has the columns of the documents
table, and works on every document that the stage before it kept. Results are written as
Parquet between stages, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graincheck.llm import decontamination, language_id, pii, queries, simhash
from graincheck.llm._shared import pinned
from graincheck.sources.store import shared_root


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rejected ids; a document without an id stays."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language of the corpus."""
    return without(docs, queries.languages_of(docs).where(F.col("language") == language_id.UNKNOWN))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    groups = simhash.near_duplicates(docs)
    return without(docs, groups.where(F.col("component_id") != F.col("doc_id")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    found = decontamination.contamination(docs, queries.table(spark, data_dir, "benchmark"))
    return without(docs, found.where("contaminated"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    # Stored in between: two Python functions in one Spark stage would keep two workers per core in memory.
    found = pinned(docs.withColumn("personal_data", pii.find_personal_data("text")))
    masked = found.withColumn("text", pii.mask_personal_data("text", "personal_data")).select(docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with the digests that prove the round trip."""
    return queries.bpe_tokens(docs, queries.byte_level_vocabulary())


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("personal_data", mask_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
