"""Saved search response pages: unwrap their hits into bronze capture rows.

A response page is a JSON document whose ``hits.hits`` array holds one case
document per hit under ``_source``. Error responses, truncated bodies and empty
pages contribute no rows. Each page is parsed where it is stored; only the
hits travel on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ``_source`` is kept as raw JSON text so the capture is stored as received.
RESPONSE = "struct<hits:struct<hits:array<struct<_source:string>>>>"


def page_hits(pages: DataFrame) -> DataFrame:
    """Pages with their parsed hit arrays; NULL when the body holds none."""
    body = F.from_json("body", RESPONSE)
    return pages.withColumn("_hits", body["hits"]["hits"])


def land_pages(pages: DataFrame, loaded_at: Column | dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One bronze row per hit: its ``_source`` as JSON text, the upper-cased
    tribunal and the load time (``loaded_at``, or each page's fetch time)."""
    when = F.col("fetched_at") if loaded_at is None else (loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at))
    hits = page_hits(pages).withColumn("_when", when)
    return hits.select(
        F.explode("_hits").alias("h"),
        F.upper("tribunal").alias("tribunal_origem"),
        F.col("_when").cast("timestamp").alias("ingestion_timestamp"),
        *keep,
    ).select(F.col("h._source").alias("raw_payload"), "tribunal_origem", "ingestion_timestamp", *keep)


def page_report(pages: DataFrame) -> DataFrame:
    """Counts of loadable pages and of pages skipped as unparseable, error or empty."""
    hits = page_hits(pages)
    parsed_object = F.json_object_keys("body").isNotNull()
    return hits.agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.size("_hits") > 0).alias("loadable"),
        F.count_if(~F.coalesce(parsed_object, F.lit(False))).alias("unparseable"),
        F.count_if(F.coalesce(parsed_object, F.lit(False)) & F.col("_hits").isNull()).alias("error_or_no_hits"),
        F.count_if(F.size("_hits") == 0).alias("empty"),
    )


def loadable_pages(pages: DataFrame) -> DataFrame:
    """One copy per (upper-cased tribunal, page number): the lowest page id
    whose body yields hits. A min aggregate, so copies never meet in a window."""
    good = page_hits(pages).where(F.size("_hits") > 0).withColumn("tribunal_key", F.upper("tribunal"))
    first = good.groupBy("tribunal_key", "page_no").agg(F.min("page_id").alias("page_id"))
    return good.join(first, ["tribunal_key", "page_no", "page_id"]).drop("_hits", "tribunal_key")
