"""Hard negatives: rows of other labels that score nearly as high as an anchor's own kind.

Vectors are scaled to whole numbers and compared by exact inner products. These come from
products of remainders modulo several primes, which stay exact in 32-bit floating point, and
Chinese remaindering puts the signed scores together. Anchors and rows meet in blocks; each
pair of blocks keeps the few best rows of every window, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.session import stored

POSITIVES = 5
NEGATIVES = 5
SCALE = 256
# A negative scores at least this share of the positive, and at most as much.
LEAST_PERCENT = 80

# Anchors and rows that one task compares at once.
ANCHOR_BLOCK = 256
ROW_BLOCK = 16384
# Labels share this many places, so that a positive is only sought where its label is.
LABEL_SLOTS = 64

# Scaled vectors below this squared length have scores that 64 bits hold a hundred times over.
SQUARED_LENGTH = 1 << 54
# Stands for a pair that is left out.
NOTHING = -(1 << 62)
# 32-bit floats hold every whole number up to this one.
EXACT = 1 << 24
# Sums of 64 products of remainders stay exact for these primes.
PRIMES = [1021, 1019, 1013, 1009, 997, 991]


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows below ``SQUARED_LENGTH``."""
    lengths = [np.sqrt((side.astype(float) ** 2).sum(1).max(initial=0)) for side in (left, right)]
    bound = int(lengths[0] * lengths[1] * 1.000001) + 1
    scores, place = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        # The next digit in the mixed radix of the primes is what the earlier ones leave over.
        rest = (_product(left, right, prime) - scores) % prime
        scores += _centred(rest * pow(place, -1, prime), prime) * place
        place *= prime
        if place > 2 * bound:
            break
    return scores


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between minus and plus half the prime."""
    rest = values % prime
    return rest - prime * (rest > prime // 2)


def _product(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    """The matrix product modulo ``prime``, from products in 32-bit floating point."""
    width = EXACT // (prime // 2) ** 2
    a, b = (_centred(side, prime).astype(np.float32) for side in (left, right))
    total = np.zeros((len(left), len(right)), np.int64)
    for begin in range(0, left.shape[1], width):
        total += (a[:, begin : begin + width] @ b[:, begin : begin + width].T).astype(np.int64)
    return total


def _in_blocks(anchors: DataFrame, rows: DataFrame, place: list[str], choose: Callable, columns: str) -> DataFrame:
    """``choose`` applied to every block of anchors with every block of rows of the same place."""
    count = lambda size, name: F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name)
    # One row per vector length and slot.
    a_blocks = F.broadcast(anchors.groupBy(*place).agg(count(ANCHOR_BLOCK, "a_blocks")))
    r_blocks = F.broadcast(rows.groupBy(*place).agg(count(ROW_BLOCK, "r_blocks")))
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    # Both sides may come from one table; columns of their own keep them apart.
    renewed = lambda side: side.select(*(F.col(c).alias(c) for c in side.columns))
    anchors, rows = (renewed(side.join(a_blocks, place).join(r_blocks, place)) for side in (anchors, rows))
    anchors = anchors.withColumn("a", own("a_blocks")).withColumn("r", every("r_blocks")).drop("a_blocks", "r_blocks")
    rows = rows.withColumn("r", own("r_blocks")).withColumn("a", every("a_blocks")).drop("a_blocks", "r_blocks")

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("id")
        both = len(some) and len(others)
        scores = exact_scores(*(np.stack(side["vector"].to_numpy()).astype(np.int64) for side in (some, others))) if both else None
        return choose(some, others, scores)

    groups = [*place, "a", "r"]
    return anchors.groupBy(*groups).cogroup(rows.groupBy(*groups)).applyInPandas(compare, columns)


def _falling(scores: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns of each line by falling score, ties in order, and those scores; others come last."""
    kept = np.where(allowed, scores, NOTHING)
    order = np.argsort(-kept, 1, kind="stable")
    return order, np.take_along_axis(kept, order, 1)


def _positives(some: pd.DataFrame, others: pd.DataFrame, scores: np.ndarray | None, count: int) -> pd.DataFrame:
    if scores is None:
        return pd.DataFrame({"anchor": [], "id": [], "score": []})
    same = some["label"].to_numpy()[:, None] == others["label"].to_numpy()
    order, kept = _falling(scores, same & (some["id"].to_numpy()[:, None] != others["id"].to_numpy()))
    lines, places = np.nonzero(kept[:, :count] > NOTHING)
    return pd.DataFrame(
        {"anchor": some["id"].to_numpy()[lines], "id": others["id"].to_numpy()[order[lines, places]], "score": kept[lines, places]}
    )


def _negatives(some: pd.DataFrame, others: pd.DataFrame, scores: np.ndarray | None, count: int, least_percent: int) -> pd.DataFrame:
    columns = ["anchor", "positive", "positive_score", "id", "score"]
    if scores is None:
        return pd.DataFrame([], columns=columns)
    order, kept = _falling(scores, some["label"].to_numpy()[:, None] != others["label"].to_numpy())
    ids, found = others["id"].to_numpy(), []
    for line, (anchor, positives) in enumerate(zip(some["id"], some["positives"])):
        for positive in positives:
            high = positive["score"]
            low = -(-least_percent * high // 100)
            first = np.searchsorted(-kept[line], -high)
            for place in range(first, min(first + count, len(ids))):
                if kept[line, place] >= low:
                    found.append((anchor, positive["id"], high, ids[order[line, place]], kept[line, place]))
    return pd.DataFrame(found, columns=columns)


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
    scale: int = SCALE, id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components become ``floor(scale * x)``, and scores are whole inner products. An anchor's
    positives are its ``positives`` best other rows of the same label. For each of them, the best
    ``negatives`` rows of other labels are given that score at most as much and at least
    ``least_percent`` hundredths of it. Ties go to the smaller id.

    Rows without an id, label or vector, with a NULL or non-finite component, or with a scaled
    vector too long for exact scores take no part. Vectors of another length are not compared.
    Of rows with one id, that with the smallest label and vector counts. Other columns are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fits = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < float(SQUARED_LENGTH)
    whole = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    named = whole.select(F.col(id).cast("long").alias("id"), is_anchor.alias("asks"), F.col(label).alias("label"), scaled.alias("vector"))
    typed = named.where(fits).withColumn("vector", F.col("vector").cast("array<int>"))
    first = typed.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    points = stored(first.withColumn("size", F.size("vector")).withColumn("slot", F.pmod(F.xxhash64("label"), F.lit(LABEL_SLOTS)).cast("int")))

    anchors, held = points.where("asks").drop("asks"), points.drop("asks")
    near = _in_blocks(anchors, held, ["size", "slot"], partial(_positives, count=positives), "anchor long, id long, score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    best = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives)
    wanted = stored(best.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives")))

    asking = anchors.join(wanted, F.col("anchor") == F.col("id")).drop("anchor", "slot")
    found = _in_blocks(
        asking, held.drop("slot"), ["size"], partial(_negatives, count=negatives, least_percent=least_percent),
        "anchor long, positive long, positive_score long, id long, score long",
    )
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select(
            F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        )
    )
