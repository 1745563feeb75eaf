"""Pair counting without materialising pairs.

Questions such as "how many (child, parent) pairs share a link key and have
the child filed inside a window of the parent" are answered from per-key,
per-date counts: each side is pre-aggregated to (key, date, count) before any
shuffle, and the window condition becomes a difference of running sums over
the sorted dates of one key. Work per key is bounded by its distinct dates,
never by the product of the two sides, so a key shared by thousands of cases
costs no more than its distinct filing days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pairs_on_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """One row: the number of (left, right) row pairs with equal non-NULL keys."""
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_r"))
    return lc.join(rc, keys).agg(F.coalesce(F.sum(F.col("_l") * F.col("_r")), F.lit(0)).cast("bigint").alias("pairs"))


def pairs_in_windows(
    points: DataFrame,
    point_date: str,
    ranges: DataFrame,
    keys: list[str],
    lo: str | None,
    hi: str | None,
    lo_inclusive: bool = True,
    hi_inclusive: bool = True,
) -> DataFrame:
    """One row: the number of (point, range) pairs with equal keys and the
    point's date inside the range.

    ``points`` holds ``keys`` and ``point_date``; ``ranges`` holds ``keys`` and
    the bound columns ``lo`` and ``hi`` (either may be None for an open side).
    A NULL date or bound fails the comparison, as in SQL. A range whose lower
    bound lies above its upper bound holds no point.
    """
    present = F.col(point_date).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    pts = (
        points.where(present)
        .groupBy(*keys, F.col(point_date).alias("_d"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, "_d", F.lit(1).alias("_ord"), F.col("_n").alias("_pts"), F.lit(0).cast("bigint").alias("_w"))
    )
    usable = ranges
    for bound in (lo, hi):
        if bound is not None:
            usable = usable.where(F.col(bound).isNotNull())
    if lo is not None and hi is not None:
        # Counts are differences of running sums; an inverted range must add nothing.
        usable = usable.where(F.col(lo) <= F.col(hi))
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())

    # Query marks: the running count of points strictly before a mark in
    # (date, order) order is what the mark reads. An upper mark that includes
    # its day sorts after that day's points; a lower mark that includes its
    # day sorts before them.
    marks = []
    if hi is not None:
        marks.append(
            usable.groupBy(*keys, F.col(hi).alias("_d"))
            .agg(F.count(F.lit(1)).alias("_c"))
            .select(*keys, "_d", F.lit(2 if hi_inclusive else 0).alias("_ord"), F.lit(0).cast("bigint").alias("_pts"), F.col("_c").alias("_w"))
        )
    else:
        marks.append(
            usable.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_c"))
            .select(*keys, F.lit(None).cast("date").alias("_d"), F.lit(3).alias("_ord"), F.lit(0).cast("bigint").alias("_pts"), F.col("_c").alias("_w"))
        )
    if lo is not None:
        marks.append(
            usable.groupBy(*keys, F.col(lo).alias("_d"))
            .agg(F.count(F.lit(1)).alias("_c"))
            .select(*keys, "_d", F.lit(0 if lo_inclusive else 2).alias("_ord"), F.lit(0).cast("bigint").alias("_pts"), (-F.col("_c")).alias("_w"))
        )
    rows = pts
    for m in marks:
        rows = rows.unionByName(m)
    # Open upper side: the mark sorts after every date of its key.
    order = [F.col("_d").asc_nulls_last(), F.col("_ord")]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("_before", F.coalesce(F.sum("_pts").over(w), F.lit(0)))
    return counted.agg(F.coalesce(F.sum(F.col("_w") * F.col("_before")), F.lit(0)).cast("bigint").alias("pairs"))


def rank_probability(values: DataFrame, group: str, value: str, by: list[str] | None = None) -> DataFrame:
    """Mann-Whitney probability P(a < b) + P(a = b) / 2 per ``by`` group.

    ``group`` is a boolean: true rows form A, false rows B. Equivalent to
    comparing every (a, b) pair, but computed from a count per distinct value:
    wins = sum over values v of b(v) * (A below v + a(v) / 2). The window runs
    over distinct values only.
    """
    by = by or []
    hist = values.groupBy(*by, value).agg(
        F.count_if(F.col(group)).cast("bigint").alias("_a"),
        F.count_if(~F.col(group)).cast("bigint").alias("_b"),
    )
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_a_below", F.coalesce(F.sum("_a").over(w), F.lit(0)))
    return hist.groupBy(*by).agg(
        F.coalesce(F.sum("_a"), F.lit(0)).alias("n_a"),
        F.coalesce(F.sum("_b"), F.lit(0)).alias("n_b"),
        F.coalesce(F.sum(F.col("_b") * (F.col("_a_below") + F.col("_a") / 2.0)), F.lit(0.0)).alias("wins"),
    )
