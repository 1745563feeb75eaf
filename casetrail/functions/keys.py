"""Keys: parent-child link keys and dense surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.session import cut_lineage


def link_root(case_number: Column) -> Column:
    """Digits 1-7 of a case number: the sequential root shared with child cases."""
    return F.substring(case_number, 1, 7)


def link_origin(case_number: Column) -> Column:
    """Digits 17-20 of a case number: the originating unit."""
    return F.substring(case_number, 17, 4)


def link_key(case_number: Column, positions: tuple[tuple[int, int], ...]) -> Column:
    """The characters at the given ``(first, last)`` positions, counted from 1, as one text."""
    return F.concat(*[F.substring(case_number, first, last - first + 1) for first, last in positions])


def dense_keys(df: DataFrame, order_cols: list[str], key_name: str, key_type: str = "bigint") -> DataFrame:
    """Number rows 1..N without gaps in ascending ``order_cols`` order.

    A plain ``row_number() OVER (ORDER BY ...)`` would move every row into one
    task. Rows are range-partitioned on the order columns instead, ranked inside
    each range, and shifted by the row counts of all earlier ranges. The ranged
    rows are checkpointed first: range bounds come from a sample, and the
    ranks and the per-range counts must see the same ranges. The offset table
    has one row per partition, so it is small by construction. NULLs sort
    first, and the order columns must identify a row (ties would get
    arbitrary but still dense keys).
    """
    spark = df.sparkSession
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_local_rank", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    keyed = local.join(F.broadcast(offsets), "_range").withColumn(
        key_name, (F.col("_local_rank") + F.col("_offset")).cast(key_type)
    )
    return keyed.drop("_range", "_local_rank", "_offset")
