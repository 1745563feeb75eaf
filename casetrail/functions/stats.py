"""Aggregate expressions shared by the analytical queries.

Percentiles are exact and discrete: pN of a set is its smallest value v with at
least N% of the values <= v, so the median of {1, 2, 3, 4} is 2. They run as
Spark's ``percentile_disc`` aggregate, which keeps a value histogram per group
and merges partial histograms across partitions, so a group never has to be
gathered in one place. Day counts have few distinct values, which keeps the
histograms small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_disc(sql_expr: str, q: float) -> Column:
    """Exact discrete percentile ``q`` of the non-NULL values of ``sql_expr``.

    ``sql_expr`` is a column name or SQL expression; wrap it in
    ``CASE WHEN ... THEN col END`` to restrict the set. NULL on an empty set.
    """
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {sql_expr})")


def only_when(sql_cond: str, sql_col: str) -> str:
    """SQL text of ``sql_col`` restricted to rows where ``sql_cond`` holds."""
    return f"CASE WHEN {sql_cond} THEN {sql_col} END"


def round1(col: Column) -> Column:
    """Round half away from zero to one decimal, as a double."""
    return F.round(col.cast("double"), 1)


def share(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 x part / whole rounded; NULL when whole is zero."""
    return F.round(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), digits)


def ratio(part: Column, whole: Column, digits: int) -> Column:
    return F.round(F.try_divide(part.cast("double"), whole.cast("double")), digits)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false. Always a bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def mean1(col: Column) -> Column:
    return round1(F.avg(col))


def pct1(sql_expr: str, q: float) -> Column:
    """Discrete percentile rounded to one decimal."""
    return round1(pct_disc(sql_expr, q))


def median1(sql_expr: str) -> Column:
    return pct1(sql_expr, 0.5)
