"""Verdicts on URLs by listed hosts and path prefixes.

A listed entry covers its host with all subdomains and every path that begins with
its own. Each URL is spelled as all canonical entries that could cover it. A blocked
Bloom filter of the listed entries (one 64-bit word per block) lets few others pass,
and an exact hash join removes those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.llm.sizes import small_side
from casetrail.session import stored

# Listed entries per 64-bit block and bits set for each: under 1 in 100 others pass.
ENTRIES_PER_BLOCK = 4
BITS_PER_ENTRY = 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host (with any port) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _block_and_bits(entry: Column, blocks: int) -> tuple[Column, Column]:
    spread = F.xxhash64(entry, F.lit(1))
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_ENTRY):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int")))
    return F.pmod(F.xxhash64(entry), F.lit(blocks)), bits


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    ``listed`` has ``host``, ``path`` (beginning with ``/``) and ``verdict``. The longest
    entry that covers a URL decides; of two verdicts for one entry, the alphabetically
    last. URLs that no entry covers, NULL and malformed ones get ``default`` and no rule.
    Every row of ``pages`` is returned once, with its other columns; columns of ``pages``
    named like a result are replaced.
    """
    entries = stored(
        listed.where(F.col("path").startswith("/"))
        .groupBy(F.concat(F.translate("host", UPPER, LOWER), "path").alias("entry"), F.length("path").alias("size"))
        .agg(F.max("verdict").alias("found_verdict"))
    )
    # At most one length for each character of the longest listed path.
    lengths = sorted(r["size"] for r in entries.select("size").distinct().collect())
    blocks = max(1, entries.count() // ENTRIES_PER_BLOCK)
    block, bits = _block_and_bits(F.col("entry"), blocks)
    bloom = stored(entries.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("word")))

    results = ("host", "path", "rule", "verdict")
    host, path = url_parts(F.col("url"))
    parsed = pages.select(*(c for c in pages.columns if c not in results), host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.filter(
        F.transform(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: F.when(n <= F.length("path"), F.substring(F.col("path"), F.lit(1), n))),
        lambda prefix: prefix.isNotNull(),
    )
    spelled = (
        parsed.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "path", F.explode(F.transform("prefixes", lambda p: F.concat("suffix", p))).alias("entry"))
    )
    block, bits = _block_and_bits(F.col("entry"), blocks)
    possible = (
        spelled.withColumn("block", block).withColumn("bits", bits)
        .join(small_side(bloom), "block")
        .where(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits"))
    )
    best = (
        possible.join(small_side(entries), "entry")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("entry").alias("n"), F.col("entry"), F.col("found_verdict"))).alias("best"))
    )
    return parsed.join(best, ["host", "path"], "left").select(
        *(c for c in parsed.columns if c not in results),
        "host",
        "path",
        F.col("best.entry").alias("rule"),
        F.coalesce("best.found_verdict", F.lit(default)).alias("verdict"),
    )
