"""Incremental case state from a stream of bronze captures.

Captures may arrive in any order and any micro-batch split. The winning
capture per case is a streaming ``max`` aggregate over the capture order, held
in Spark's checkpointed state store; because max is order-independent, a late,
older capture never replaces a newer one. Each micro-batch emits only the
cases whose winner changed ("update" mode), and ``foreachBatch`` merges those
into three tables: cases, their collapsed events and their first milestone
dates.

The tables are partitioned by a hash bucket of the case number. A micro-batch
rewrites only the buckets it touches (dynamic partition overwrite), and every
merge is idempotent, so replaying a micro-batch after a failure is harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.config import DEFAULT, CaseModel
from casetrail.operators import rules as rule_ops
from casetrail.operators import silver
from casetrail.session import cut_lineage
from casetrail.sources import tables

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("raw_payload", T.StringType()),
        T.StructField("tribunal_origem", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)

BUCKET = "_bucket"
FOUND = "_has_milestone"

FIRST_MILESTONES = {
    "marco_proc_r9": "grant_textual",
    "marco_proc_estrito": "grant_strict",
    "marco_homologacao": "confirmation",
    "marco_falencia": "decree",
    "marco_extincao": "extinction",
    "marco_encerramento": "closure",
    "marco_tutela": "relief",
}


def read_capture_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Bronze captures arriving as Parquet files in ``folder`` (optionally only
    the file names matching ``file_glob``)."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def winners_stream(captures: DataFrame) -> DataFrame:
    """Streaming aggregate: the current winning capture of every case."""
    keyed = silver.capture_keys(captures).where(F.col("numero_processo").isNotNull())
    return keyed.groupBy("numero_processo").agg(
        F.max(F.struct(silver.capture_order().alias("o"), F.col("tribunal_origem"))).alias("w")
    )


def first_milestones(milestone_rows: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Earliest date per milestone category, one row per case with any milestone."""
    aggs = [
        F.min(F.when(F.col("categoria_evento") == model.categories[key], F.col("data_movimento"))).alias(name)
        for name, key in FIRST_MILESTONES.items()
    ]
    return milestone_rows.groupBy("numero_processo").agg(*aggs)


class BucketedTable:
    """A Parquet table partitioned by a hash bucket of one key column."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int):
        self.spark, self.path, self.key, self.buckets = spark, path, key, buckets

    def bucket_of(self, col: str | None = None) -> F.Column:
        return F.pmod(F.xxhash64(F.col(col or self.key)), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame | None:
        if not tables.table_exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path)

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace every row of the given keys by ``rows`` (which may hold
        fewer keys: the others are deleted). Only touched buckets are rewritten."""
        keys = keys.select(self.key).distinct().withColumn(BUCKET, self.bucket_of())
        new_rows = rows.withColumn(BUCKET, self.bucket_of())
        current = self.read()
        if current is not None:
            touched = keys.select(BUCKET).distinct()
            kept = current.join(touched, BUCKET, "left_semi").join(keys.select(self.key), self.key, "left_anti")
            new_rows = kept.unionByName(new_rows, allowMissingColumns=False)
            # The new content is computed from the files it replaces.
            new_rows = cut_lineage(new_rows)
        (
            new_rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.path)
        )


class CaseStateSink:
    """``foreachBatch`` target keeping cases, events and first milestones."""

    def __init__(self, spark: SparkSession, root: str, rules: DataFrame | None, model: CaseModel = DEFAULT, buckets: int = 16):
        self.spark = spark
        self.model = model
        self.rules = rules
        self.cases = BucketedTable(spark, os.path.join(root, "cases"), "numero_processo", buckets)
        self.events = BucketedTable(spark, os.path.join(root, "events"), "numero_processo", buckets)
        self.firsts = BucketedTable(spark, os.path.join(root, "first_milestones"), "numero_processo", buckets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        winners = batch.select(
            "numero_processo",
            F.col("w.tribunal_origem").alias("tribunal_origem"),
            F.col("w.o.ingestion_timestamp").alias("ingestion_timestamp"),
            F.col("w.o.raw_payload").alias("raw_payload"),
        )
        # The one place that reads the batch: its state is merged and its documents are written once.
        cases_full = cut_lineage(silver.cases_from_captures(winners, self.model))
        keys = cases_full.select("numero_processo")
        self.cases.replace_keys(keys, cases_full.drop("movimentos", "assuntos"))
        events = silver.silver_events(cases_full)
        self.events.replace_keys(keys, events)
        if self.rules is not None:
            milestone_rows = rule_ops.milestones(rule_ops.classify_events(events, self.rules))
            firsts = first_milestones(milestone_rows, self.model).withColumn(FOUND, F.lit(True))
            # Every case keeps a row, or a bucket that loses its last milestone would never be overwritten.
            self.firsts.replace_keys(keys, keys.join(firsts, "numero_processo", "left"))

    def read_first_milestones(self) -> DataFrame | None:
        """First milestone dates of the cases that have any; None before the first batch."""
        rows = self.firsts.read()
        return None if rows is None else rows.where(FOUND).select("numero_processo", *FIRST_MILESTONES)


def run_case_state(
    spark: SparkSession,
    bronze_folder: str,
    root: str,
    rules: DataFrame | None = None,
    model: CaseModel = DEFAULT,
    files_per_batch: int | None = None,
    buckets: int = 16,
    file_glob: str | None = None,
) -> CaseStateSink:
    """Consume every capture available in ``bronze_folder`` and stop.

    Progress and aggregation state live in ``root/_checkpoint``; starting the
    job again resumes where it stopped, and later files are picked up by the
    next run.
    """
    sink = CaseStateSink(spark, root, rules, model, buckets)
    query = (
        winners_stream(read_capture_stream(spark, bronze_folder, file_glob, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink


def hourly_counts_stream(captures: DataFrame) -> DataFrame:
    """Rows per aligned UTC hour and tribunal. No watermark: late rows always
    reach their own window; the state holds one counter per (hour, tribunal)."""
    return captures.groupBy(F.window("ingestion_timestamp", "1 hour"), "tribunal_origem").agg(
        F.count(F.lit(1)).alias("rows")
    )


class CountSink:
    """``foreachBatch`` target keeping one row per (hour, tribunal): each
    micro-batch carries the new totals of the windows it touched, which
    replace the stored rows of those windows."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        self.table = BucketedTable(spark, path, "_key", buckets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "tribunal_origem",
            F.col("rows").cast("bigint").alias("rows"),
        ).withColumn("_key", F.concat_ws("|", F.col("window_start").cast("string"), F.coalesce("tribunal_origem", F.lit(""))))
        rows = cut_lineage(rows)
        self.table.replace_keys(rows.select("_key"), rows)


def run_hourly_counts(
    spark: SparkSession, bronze_folder: str, root: str, files_per_batch: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Consume every capture available in ``bronze_folder`` and return the
    hourly counts; progress and counters are checkpointed under ``root``."""
    sink = CountSink(spark, os.path.join(root, "hourly_counts"))
    query = (
        hourly_counts_stream(read_capture_stream(spark, bronze_folder, file_glob, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(root, "_checkpoint_hourly"))
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.table.read().select("window_start", "window_end", "tribunal_origem", "rows")
