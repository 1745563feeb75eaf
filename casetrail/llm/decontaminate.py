"""Documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: numbers, names inside sentences and units after numbers
turn into typed slots. Windows of template words are joined by hash with those of
the benchmark. Where they meet, the whole item is laid beside the document: enough
of its template must agree, and each value in a slot must always have been
replaced by the same other value. An item may lie beside a document in several ways;
one that passes is enough, and else they count together, as words may have been put in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.llm.sizes import small_side
from casetrail.session import stored

# Template words that must agree in a row; all of them in shorter items.
WINDOW = 8
# Share of an item's template words that must agree.
LEAST_SHARE = 0.6

# Private-use characters that mark a slot and part its type from its value.
SLOT, PART = "\ue000", "\ue001"
UNITS = "km|cm|mm|m|kg|mg|g|lb|oz|ml|l|ms|s|min|h|hours?|days?|weeks?|months?|years?|miles?|feet|inches|percent|dollars?|euros?"


def template_words(text: Column) -> Column:
    """The words of a text in lower case; slots read ``SLOT type PART value``."""
    names = F.regexp_replace(text, r"([\p{Ll},;] )(\p{Lu}\p{L}*)", f"$1{SLOT}name{PART}$2")
    numbers = F.regexp_replace(names, r"(?<![\p{L}\p{N}])(\p{N}+)(?![\p{L}\p{N}])", f"{SLOT}number{PART}$1")
    units = F.regexp_replace(numbers, rf"({SLOT}number{PART}\p{{N}}+ )({UNITS})(?!\p{{L}})", f"$1{SLOT}unit{PART}$2")
    words = F.split(F.lower(units), rf"[^\p{{L}}\p{{N}}{SLOT}{PART}]+")
    return F.filter(words, lambda word: word != "")


def _template(words: Column) -> Column:
    return F.transform(words, lambda word: F.substring_index(word, PART, 1))


def _windows(words: Column, length: Column) -> Column:
    """``at`` and ``hash`` of the windows of ``length`` words; fewer words are one window."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0)))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(words, at + 1, length)).alias("hash")))


def _judged(pairs: Column, n_words: Column) -> Column:
    """``share`` and ``verbatim`` of an item's words and those they agree with; NULL if they do not make the item."""
    slots = F.filter(pairs, lambda p: p["item"].startswith(SLOT))
    values = F.array_distinct(F.transform(slots, lambda p: p["item"]))
    replacements = F.array_distinct(F.transform(slots, lambda p: F.struct(p["item"], p["doc"])))
    share = F.size(F.array_distinct(F.transform(pairs, lambda p: p["at"]))) / n_words
    verbatim = F.forall(pairs, lambda p: p["item"] == p["doc"])
    # With other values, nothing is left of slots alone.
    same = verbatim | (F.size(slots) < F.size(pairs))
    return F.when(
        (share >= LEAST_SHARE) & (F.size(values) == F.size(replacements)) & same,
        F.struct(share.alias("share"), verbatim.alias("verbatim")),
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per (``doc_id``, ``item_id``) of a document that holds an item.

    ``share`` of the item's template words were found, and ``changed`` says whether a
    slot holds another value than in the item. Items without words and rows without an
    id or text find nothing; repeated rows give one result; other columns are left out.
    """
    items = stored(
        benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
        .select("item_id", template_words(F.col("text")).alias("item_words")).distinct()
        .where(F.size("item_words") > 0).withColumn("length", F.least(F.size("item_words"), F.lit(WINDOW)))
    )
    lengths = [row["length"] for row in items.select("length").distinct().collect()] or [WINDOW]
    keys = stored(
        items.select("item_id", F.explode(_windows(_template(F.col("item_words")), F.col("length"))).alias("w"))
        .select("item_id", F.col("w.at").alias("item_at"), F.col("w.hash").alias("hash"))
    )
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    met = (
        texts.select("doc_id", _template(template_words(F.col("text"))).alias("words"))
        .select("doc_id", F.explode(F.concat(*(_windows(F.col("words"), F.lit(n)) for n in lengths))).alias("w"))
        .select("doc_id", F.col("w.at").alias("at"), F.col("w.hash").alias("hash"))
        .join(small_side(keys), "hash")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    )
    met = stored(met.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "shift")).alias("met")))

    beside = (
        texts.join(small_side(met), "doc_id")
        .select("doc_id", "met", template_words(F.col("text")).alias("words"))
        .select("doc_id", "words", F.explode("met").alias("m"))
        .select("doc_id", "words", "m.item_id", "m.shift")
        .join(small_side(items), "item_id")
    )
    pairs = F.transform(
        "item_words",
        lambda word, i: F.struct(i.alias("at"), word.alias("item"), F.get("words", F.col("shift") + i).alias("doc")),
    )
    agree = F.filter(pairs, lambda p: F.substring_index(p["item"], PART, 1) == F.substring_index(p["doc"], PART, 1))
    laid = beside.select("doc_id", "item_id", F.size("item_words").alias("n_words"), agree.alias("pairs"))
    judged = (
        laid.withColumn("alone", _judged(F.col("pairs"), F.col("n_words")))
        .groupBy("doc_id", "item_id", "n_words")
        .agg(F.max("alone").alias("alone"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
        .withColumn("found", F.coalesce("alone", _judged(F.col("pairs"), F.col("n_words"))))
    )
    return judged.where(F.col("found").isNotNull()).select(
        "doc_id", "item_id", F.col("found.share").alias("share"), (~F.col("found.verbatim")).alias("changed")
    )
