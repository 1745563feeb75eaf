"""Reading the source tables and writing layer tables.

Sources are Parquet files named after their table inside one folder. Layer
tables are written as Parquet; overwrite replaces data and schema, so a re-run
leaves no residue.

Published tables keep every write as a version of its own, ``v000001`` and so on. An empty
``v000001.published`` beside it, made last, makes a version the current one: readers never
see half a table, and a stopped write leaves the version before it in place. Older versions
stay until their storage expires them.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

BRONZE = "bronze_captures"
SEARCH_PAGES = "search_pages"
MARKING_RULES = "marking_rules"
METRIC_BASELINE = "metric_baseline"
TRIBUNAL_CATALOG = "tribunal_catalog"
COLUMN_NOTES = "column_notes"

PUBLISHED = ".published"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one source table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BRONZE)


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MARKING_RULES)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Full refresh of a table's data and schema at ``path``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _folder(spark: SparkSession, path: str):
    """The file system of ``path``, and the path in its terms."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders at ``path`` in order; none if it does not exist."""
    files, place = _folder(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []


def make_mark(spark: SparkSession, path: str) -> None:
    """Create an empty file: it is there at once or not at all."""
    files, place = _folder(spark, path)
    files.create(place, False).close()


def published_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version of the published table at ``path``; None before the first."""
    marked = [name for name in names_in(spark, path) if name.endswith(PUBLISHED)]
    return os.path.join(path, marked[-1].removesuffix(PUBLISHED)) if marked else None


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path`` and make it the current one.

    ``df`` may read the version before it. One writer at a time.
    """
    spark = df.sparkSession
    taken = [int(name[1:7]) for name in names_in(spark, path)]
    version = os.path.join(path, f"v{max(taken, default=0) + 1:06d}")
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(version)
    make_mark(spark, version + PUBLISHED)
    return version


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files rather than a single one."""
    files, place = _folder(spark, path)
    return files.getFileStatus(place).isDirectory()


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a readable table of format ``fmt`` exists at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True
