"""Corpus jobs: each applies one operator to a whole table of a data folder.

Every job is a function of ``(spark, data_dir)``; ``data_dir`` holds one Parquet table
per name (``documents.parquet``, ``pages.parquet``, ...). Vocabulary files are read from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graincheck.llm import (
    bpe,
    decontamination,
    language_id,
    language_model,
    pii,
    quality,
    sentence_pieces,
    simhash,
    spelling,
    token_files,
    toxicity,
    url_filters,
    vector_codes,
)
from graincheck.llm._shared import pinned, whole_text
from graincheck.sources.store import shared_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_level_vocabulary() -> str:
    """Content of the byte-level BPE vocabulary file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then list what the files hold.

    One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (the closing id included) and ``ids_crc32`` of its packed ids.
    """
    vocabulary = byte_level_vocabulary()
    folder = f"{shared_root(spark)}/token-files/{uuid.uuid4().hex}"
    files = token_files.write_token_files(
        table(spark, data_dir, "documents"), folder, partial(token_files.tokenize, tokenizer_json=vocabulary)
    )
    return token_files.read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256`` (of the decoded text).
    """
    return bpe_tokens(table(spark, data_dir, "documents"), byte_level_vocabulary()).drop("ids")


def bpe_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The token ids of every document, their number, and digests of the ids and of the decoded text."""
    coded = docs.select("doc_id", bpe.encode_and_decode(whole_text("text"), vocabulary).alias("coded"))
    return coded.select(
        "doc_id",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages of 13 words.

    One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (of the sorted item ids joined by commas), ``contaminated`` (at least a twentieth of the
    words is hit) and ``n_near_items`` (items matched with words up to two places off).
    """
    found = decontamination.contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), slop=2
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of 3-word shingles link at two bits or fewer.

    One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id in its group.
    """
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate personal data in every document.

    One row per document: ``doc_id``, the number of plain spans per kind, ``base_sha256`` of
    the plain spans, and ``spans``: all of them, disguised ones too, as ``kind:start:end``.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", pii.find_personal_data("text").alias("found"))

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("found", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS
    ]
    return docs.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


#: Which hosts and paths to block; a rule covers all subdomains.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the longest rule that fits; others are allowed.

    One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.
    """
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(table(spark, data_dir, "pages"), rules)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and apply the table of quality rules.

    One row per document: ``doc_id``, counts of words, their characters, symbols, repeated
    lines and repeated words, ``base_failed`` (under 20 words, or over 30 % repeated), and
    ``kept`` (no rule is broken).
    """
    docs = quality.measures(table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return docs.select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines", "quality.n_repeat_words",
        quality.verdict().alias("passed"),
    ).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("passed")).drop("passed")


def compression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by models of the corpus, trained on six sevenths of it.

    One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (word model) and ``score`` (byte model), both log10 probabilities.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = language_model.score_corpus(table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict toxicity for every document with a chain of models fitted on the labelled ones.

    The chain follows the labels: quality, then toxicity. One row per document: ``doc_id``, the
    probabilities ``quality`` and ``toxicity``, and ``toxic`` (the latter is at least one half).
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    chain = toxicity.train(docs, labels, {"quality": F.col("quality") == 1, "toxicity": F.col("toxic") == 1})
    scored = docs.select("doc_id", toxicity.category_probabilities("text", chain).alias("p"))
    return scored.select("doc_id", "p.*").withColumn("toxic", F.col("toxicity") >= 0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document from its text, declared language and source.

    One row per document: ``doc_id``, ``language``, ``probability``, ``text_language`` and
    ``kept`` (the text fits a language of the corpus).
    """
    return languages_of(table(spark, data_dir, "documents")).withColumn("kept", F.col("language") != language_id.UNKNOWN)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page from its text, its markup, and the address it lies at.

    One row per page: ``page_id``, ``language``, ``probability`` and ``text_language``.
    """
    host = F.nullif(url_filters.host_of(F.col("url")), F.lit(""))
    pages = table(spark, data_dir, "pages").select(
        "page_id", host.alias("host"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1)), F.lit("")).alias("lang"),
    )
    profiles = language_id.language_profiles(pages)
    return language_id.identify(
        pages, profiles, id_col="page_id", declared=F.col("lang"), suffix=F.element_at(F.split("host", r"\."), -1), host=F.col("host"))


def languages_of(docs: DataFrame) -> DataFrame:
    profiles = language_id.language_profiles(docs)
    return language_id.identify(docs, profiles, declared=F.col("lang"), host=F.col("source"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece vocabulary, decode it again, and return digests of both.

    One row per document: ``doc_id``, ``n_tokens`` (begin and end ids included), ``ids_sha256`` (of the
    ids as little-endian 32-bit integers) and ``decoded_sha256`` (of the decoded text).
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = table(spark, data_dir, "documents")
    coded = docs.select("doc_id", sentence_pieces.encode_and_decode(whole_text("text"), model).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.tokens", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to four bytes with codebooks fitted on all of them.

    Embeddings that are missing or hold missing or infinite components are left out. One row per
    other: ``vec_id``, ``code`` (two hex digits per part), ``error`` (squared distance to its
    entries), ``label_error`` (summed over equal labels) and ``codebooks_sha256``.
    """
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    vectors = vectors.where(vector_codes.usable("embedding"))
    books = vector_codes.fit_codebooks(vectors, "vec_id", "embedding")
    if books is None:
        return vectors.select(
            "vec_id", *(F.lit(None).cast(kind).alias(c) for c, kind in
                        [("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string")])
        )
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    coded = pinned(vector_codes.encode_vectors(vectors, "embedding", books))
    code = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return vector_codes.with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every word of the documents to the common form that it is one letter away from.

    Words have five letters or more and occur three times or more. A 97th of all occurrences, chosen
    by a hash of document and word, loses one letter first, so that every corpus holds misspellings
    whose right form is known. One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", F.explode(spelling.words_of(F.col("text"))).alias("word")).where(F.length("word") >= 5)
    key = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word"))
    found = found.select("word", F.crc32(key.cast("binary")).alias("hash"))
    at = (F.col("hash") % F.length("word")).cast("int")
    cut = F.concat(F.col("word").substr(F.lit(1), at), F.col("word").substr(at + 2, F.length("word")))
    words = found.select(F.when(F.col("hash") % 97 == 0, cut).otherwise(F.col("word")).alias("word"))
    counted = words.where(F.length("word") >= 5).groupBy("word").agg(F.count("*").alias("n")).where("n >= 3")
    return spelling.variants(counted)
