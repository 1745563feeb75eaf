"""Date parsing of the raw text fields, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw filing-date layouts, tried in this order: an ISO date prefix, 14 bare
# digits (date and time) and 8 bare digits (date only).
FILING_LAYOUTS = (
    (r"^(\d{4}-\d{2}-\d{2})", "yyyy-MM-dd"),
    (r"^(\d{14})", "yyyyMMddHHmmss"),
    (r"^(\d{8})", "yyyyMMdd"),
)


def _try_date(text: Column, fmt: str) -> Column:
    return F.try_to_date(text, fmt)


def normalize_date(raw: Column) -> Column:
    """First successful parse of the known layouts; NULL for anything else.

    Impossible dates (``20100230``) do not parse and give NULL, never an error.
    """
    attempts = []
    for pattern, fmt in FILING_LAYOUTS:
        prefix = F.regexp_extract(raw, pattern, 1)
        attempts.append(F.when(prefix != "", _try_date(prefix, fmt)))
    return F.coalesce(*attempts)


def date_precision(raw: Column) -> Column:
    """Grade a raw event timestamp by its length."""
    n = F.length(raw)
    return (
        F.when(n > 10, F.lit("dia_hora"))
        .when(n == 10, F.lit("dia"))
        .when(n == 7, F.lit("mes"))
        .when(n == 4, F.lit("ano"))
        .otherwise(F.lit("invalida"))
    )


def day_date(raw: Column, precision: Column) -> Column:
    """Day of an event when its precision is a day or finer and it parses."""
    return F.when(
        precision.isin("dia", "dia_hora"),
        _try_date(F.substring(raw, 1, 10), "yyyy-MM-dd"),
    )


def date_key(day: Column) -> Column:
    """``yyyymmdd`` integer key of a day."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
