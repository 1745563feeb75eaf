"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.llm import (
    byte_pairs, decontaminate, neighbours, page_text, quality, repeats, resample, similar_sets, token_counts, token_store, url_rules,
)
from casetrail.session import scratch_location, stored
from casetrail.sources.tables import read_table

TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.5
END_OF_DOCUMENT = 1

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair ids of every document and the text they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return neighbours.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, reworded in numbers and names or not."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), listed)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def held_out(id: str = "doc_id"):
    """One third of the documents, whose labels are never learnt from."""
    return F.crc32(F.col(id).cast("string")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality, learnt from labelled ones."""
    return scored_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def scored_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    features = stored(quality.text_features(docs))
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(features.join(known, "doc_id"), "label")
    return quality.score(features, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a binary token store and read it back, as digests."""
    path = os.path.join(scratch_location(spark, "token-stores"), os.urandom(16).hex())
    docs = read_table(spark, folder, "documents")
    token_store.write_store(docs, path, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word runs."""
    return similar_sets.similar_documents(read_table(spark, folder, "documents"), words=3, numerator=90, denominator=100)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and a twentieth of the documents drawn by it."""
    return resample.draw_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_articles(read_table(spark, folder, "pages"))
