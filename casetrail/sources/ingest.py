"""Restartable append of saved search pages to a bronze table.

The bronze table is partitioned by tribunal and load batch. The source's own captures are one
batch, copied again under a new name whenever the source has changed; a mark in ``_bases``, made
last, says which copy counts, so rows that left the source leave the table too. Every page is a
batch of its own, written with dynamic partition overwrite: a run stopped anywhere can simply be
started again, and batches already present are skipped (the table's partitions are the record of
loaded pages). The pages' hits are landed once, apart by batch. A commit reads only its own pages
and moves each one's finished folder into the table, so a stop leaves pages whole or absent.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.session import stored
from casetrail.sources import search_pages, tables

BRONZE_COLUMNS = ["raw_payload", "tribunal_origem", "ingestion_timestamp"]
BATCH_COL = "lote"
PAGE_PREFIX = "p_"
BASES = "_bases"
# Written by one Spark job: a job for every page would take longer to start than to run.
PAGES_PER_COMMIT = 200


def page_batch_id(tribunal: Column, page_no: Column) -> Column:
    """Batch id of one page: tribunal and zero-padded page number."""
    return F.concat(F.lit(PAGE_PREFIX), F.upper(tribunal), F.lit("_"), F.lpad(page_no.cast("string"), 8, "0"))


def _write_batches(df: DataFrame, target: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("tribunal_origem", BATCH_COL)
        .parquet(target)
    )


def loaded_batches(spark: SparkSession, target: str) -> set[str]:
    """Batch ids present in the target table (partition values only)."""
    if not tables.table_exists(spark, target):
        return set()
    return {r[0] for r in spark.read.parquet(target).select(BATCH_COL).distinct().collect()}


def current_base(spark: SparkSession, target: str) -> str | None:
    """The batch that holds the latest complete copy of the source's captures."""
    return max(tables.names_in(spark, os.path.join(target, BASES)), default=None)


def current_rows(spark: SparkSession, target: str) -> str:
    """The condition that keeps the current copy of the source and all pages; it prunes partitions."""
    return f"startswith({BATCH_COL}, '{PAGE_PREFIX}') OR {BATCH_COL} = '{current_base(spark, target)}'"


def _copy_base(spark: SparkSession, target: str, bronze: DataFrame) -> None:
    last = current_base(spark, target)
    base = f"base_{int(last.split('_')[1]) + 1 if last else 1:06d}"
    # A partitioned write sorts its rows: with a tribunal's rows together in even parts, that fits in memory.
    rows = bronze.select(*BRONZE_COLUMNS).hint("rebalance", "tribunal_origem")
    _write_batches(rows.withColumn(BATCH_COL, F.lit(base)), target)
    tables.make_mark(spark, os.path.join(target, BASES, base))


def _holds_loads(spark: SparkSession, target: str, bronze: DataFrame) -> bool:
    """Whether the base copy has as many rows of every load as ``bronze``."""
    load = ["tribunal_origem", "ingestion_timestamp"]
    base = current_base(spark, target)
    if base is None:
        return False
    copied = spark.read.parquet(target).where(F.col(BATCH_COL) == base).groupBy(*load).count()
    given = bronze.groupBy(*load).count()
    return given.exceptAll(copied).isEmpty() and copied.exceptAll(given).isEmpty()


def landed_pages(pages: DataFrame) -> DataFrame:
    """Bronze rows of every loadable page, stamped with its fetch time and batch id."""
    chosen = search_pages.loadable_pages(pages).withColumn(BATCH_COL, page_batch_id(F.col("tribunal"), F.col("page_no")))
    return search_pages.land_pages(chosen, keep=(BATCH_COL,))


def ingest_pages(
    spark: SparkSession,
    bronze: DataFrame,
    pages: DataFrame,
    target: str,
    pages_per_commit: int = PAGES_PER_COMMIT,
    stop_after: int | None = None,
    parallel_commits: int = 4,
) -> DataFrame:
    """Copy ``bronze`` into ``target``, then append each loadable page.

    The copy is made again when a stopped run left it incomplete or ``bronze``
    has other loads by now.

    A page is (upper-cased tribunal, page number); of several saved copies the
    lowest page id that yields hits is loaded, stamped with its fetch time.
    ``pages_per_commit`` pages are written together; ``stop_after`` ends the
    run after that many pages, in page order (to exercise restarts).
    Returns the table.
    """
    if not _holds_loads(spark, target, bronze):
        _copy_base(spark, target, bronze)
    done = loaded_batches(spark, target)
    landed = stored(landed_pages(pages), partition_by=[BATCH_COL])
    # Page keys only (no bodies) come to the driver to drive the commits.
    keys = [r[0] for r in landed.select(BATCH_COL).distinct().orderBy(BATCH_COL).collect()]
    todo = [k for k in keys if k not in done][:stop_after]
    size = max(1, pages_per_commit)
    groups = [todo[i : i + size] for i in range(0, len(todo), size)]

    def commit(group: list[str]) -> None:
        _write_batches(landed.where(F.col(BATCH_COL).isin(*group)), target)

    if groups:
        with ThreadPoolExecutor(max_workers=max(1, parallel_commits)) as pool:
            list(pool.map(commit, groups))
    return read_bronze_table(spark, target)


def land_and_append(pages: DataFrame, target: str, loaded_at) -> DataFrame:
    """Append every hit of ``pages`` to the bronze table at ``target``,
    partitioned by tribunal, stamped with ``loaded_at``; returns the one-row
    count of loadable pages and of pages skipped as unparseable, error or
    empty."""
    rows = search_pages.land_pages(pages, loaded_at)
    tables.append_table(rows, target, partition_by=["tribunal_origem"])
    return search_pages.page_report(pages)


def read_bronze_table(spark: SparkSession, target: str) -> DataFrame:
    """The bronze table in its published three-column shape: the current copy of the source and all pages."""
    return spark.read.parquet(target).where(current_rows(spark, target)).select(*BRONZE_COLUMNS)
