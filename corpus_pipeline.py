"""A training corpus from raw documents, in stages that build on one another.

Poor documents go, one of each group of near copies stays, passages that occur more
than once are cut out, documents holding benchmark items go, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.llm import byte_pairs, decontaminate, jobs, repeats, similar_sets
from casetrail.llm.sizes import small_side
from casetrail.session import stored
from casetrail.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Rows without an id get a negative one made from their text, so that every stage judges them.
    """
    made = F.xxhash64("text").bitwiseOR(F.lit(-(2**63)))
    docs = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), made))
    poor = stored(jobs.scored_quality(docs, read_table(spark, folder, "labels")).where("predicted = 0").select("doc_id"))
    return docs.join(small_side(poor), "doc_id", "left_anti")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group that shares most five-word runs: that with the smallest id.

    Rows are told apart by id and text, as an id may stand on several rows.
    """
    rows = docs.withColumn("row_id", F.xxhash64("doc_id", "text"))
    groups = similar_sets.similar_documents(rows, words=5, numerator=8, denominator=10, id="row_id")
    named = groups.select("row_id", "component_id").distinct().join(rows.select("row_id", "doc_id").distinct(), "row_id")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_id")).alias("first"))
    kept = stored(first.select("first.row_id"))
    return rows.join(small_side(kept), "row_id", "left_semi").dropDuplicates(["row_id"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of over 50 words that occur more than once; every document stays."""
    cut = repeats.remove_repeats(docs, whole_letters=True, words=51)
    text = F.when(F.col("text").isNotNull(), F.decode("kept", "UTF-8"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    leaks = stored(decontaminate.find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct())
    return docs.join(small_side(leaks), "doc_id", "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers."""
    encoded = byte_pairs.encode(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus of the folder's documents; each stage is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
