"""Approximate nearest neighbours by cross-polytope hashing.

Fast Hadamard transforms with random signs turn unit vectors pseudo-randomly; the nearest
signed axes of two such turns name a vector's bucket, one per table. Queries look into the
buckets whose axes lie nearest to them, and all vectors found there are ranked by the exact
inner product. How many buckets that takes is measured: a bounded sample of the queries is
compared with every vector. Neighbours in larger tables are nearer, so that the share of
vectors compared falls as a table grows. Equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.session import stored

TABLES = 8
# Share of the sampled queries' true neighbours that the probed buckets must hold, and queries sampled.
LEAST_RECALL = 0.95
SAMPLE = 64
# First axes whose buckets one task compares, and vectors or queries of theirs at most; more are split.
SLOT_AXES = 16
BLOCK_ROWS = 8192
# Nearest axes of each turn among which the last probed bucket is sought; leaving some out only adds buckets.
NEAREST_AXES = 256


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """Products of the turned vectors with every signed axis: first all positive ones."""
    rows, size = vectors.shape
    width = 1 << max(0, size - 1).bit_length()
    turned = np.zeros((rows, width))
    turned[:, :size] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        turned *= sign
        step = 1
        while step < width:
            pairs = turned.reshape(rows, -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, width)
            step *= 2
        turned /= np.sqrt(width)
    return np.concatenate([turned, -turned], 1)


def _turns(vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """Products with every signed axis in the two turns of a table."""
    return _axes(vectors, 2 * table), _axes(vectors, 2 * table + 1)


def _sums(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Each query's sums over the buckets of its nearest axes, largest first."""
    near = [-np.sort(-turn, 1)[:, :NEAREST_AXES] for turn in (first, second)]
    return -np.sort(-(near[0][:, :, None] + near[1][:, None, :]).reshape(len(first), -1), 1)


def _per_table(vectors: DataFrame, tables: int, place: Callable, schema: str) -> DataFrame:
    """Rows of ``vectors`` as ``place`` deals them out by the two turns of every table."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, same in frame.groupby(frame["vector"].map(len)):
                for start in range(0, len(same), 1024):
                    some = same.iloc[start : start + 1024]
                    stacked = np.stack(some["vector"].to_numpy()).astype(float)
                    for table in range(tables):
                        yield place(some, *_turns(stacked, table)).assign(size=size, table=table)

    return vectors.select("leader", "vector").mapInPandas(run, f"leader long, vector array<float>, size int, table int, slot int, {schema}")


def _held(rows: pd.DataFrame, first: np.ndarray, second: np.ndarray) -> pd.DataFrame:
    axis = first.argmax(1)
    return rows.assign(slot=axis // SLOT_AXES, first=axis, second=second.argmax(1))


def _asked(probes: int | None) -> Callable:
    """Places queries in every slot that holds one of their ``probes`` nearest buckets (None: all)."""

    def place(rows: pd.DataFrame, first: np.ndarray, second: np.ndarray) -> pd.DataFrame:
        least = np.full(len(rows), -np.inf)
        if probes is not None:
            sums = _sums(first, second)
            least = sums[:, min(probes, sums.shape[1]) - 1] - 1e-9
        best = np.maximum.reduceat(first, range(0, first.shape[1], SLOT_AXES), 1) + second.max(1)[:, None]
        row, slot = np.nonzero(best >= least[:, None])
        return rows.iloc[row].assign(slot=slot, least=least[row])

    return place


def _probes(queries: DataFrame, vectors: DataFrame, k: int, tables: int) -> int:
    """The least power of two of probed buckets that finds ``LEAST_RECALL`` of a sample's neighbours."""
    sample = [(r["leader"], np.array(r["vector"], float)) for r in queries.orderBy(F.xxhash64("leader"), "leader").limit(SAMPLE).collect()]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels = {}
        for leader, query in sample:
            turns = [_turns(query[None], table) for table in range(tables)]
            sums = [_sums(*turn)[0] for turn in turns]
            levels[leader] = turns, [s[(1 << np.arange(len(s).bit_length())) - 1] for s in sums]
        for frame in frames:
            for size, same in frame.groupby(frame["vector"].map(len)):
                stacked = np.stack(same["vector"].to_numpy()).astype(float)
                places = None
                for leader, query in sample:
                    if len(query) != size:
                        continue
                    places = places or [[turn.argmax(1) for turn in _turns(stacked, table)] for table in range(tables)]
                    scores = stacked @ query
                    best = np.argsort(-scores, kind="stable")[:k]
                    needed = [
                        np.searchsorted(-least, -(a[0, first[best]] + b[0, second[best]]) - 1e-9)
                        for (a, b), least, (first, second) in zip(*levels[leader], places)
                    ]
                    yield pd.DataFrame({"query": leader, "score": scores[best], "level": np.min(needed, 0)})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "level")
    seen = vectors.select("vector").mapInPandas(run, "query long, score double, level int")
    nearest = seen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k)
    level = nearest.agg(F.percentile("level", LEAST_RECALL)).first()[0]
    return 1 << int(np.ceil(level or 0))


def _nearest(queries: DataFrame, vectors: DataFrame, k: int, tables: int, probes: int | None) -> DataFrame:
    """``query``, ``leader`` and ``score`` of the best ``k`` found for each distinct query vector."""
    # Neighbouring buckets share a task, which keeps them apart again.
    place = ["size", "table", "slot"]
    asked = _per_table(queries, tables, _asked(probes), "least double")
    held = _per_table(vectors, tables, _held, "first int, second int")
    # One row per table and slot: its size depends on the vectors' length alone.
    split = lambda name: F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name)
    asked_blocks = F.broadcast(asked.groupBy(*place).agg(split("asked_blocks")))
    held_blocks = F.broadcast(held.groupBy(*place).agg(split("held_blocks")))
    all_of = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    own = lambda name: F.pmod(F.xxhash64("leader"), F.col(name)).cast("int")
    asked = asked.join(held_blocks, place).join(asked_blocks, place).withColumn("a", own("asked_blocks")).withColumn("h", all_of("held_blocks"))
    held = held.join(held_blocks, place).join(asked_blocks, place).withColumn("h", own("held_blocks")).withColumn("a", all_of("asked_blocks"))

    def rank(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = {"query": [np.empty(0, int)], "leader": [np.empty(0, int)], "score": [np.empty(0)]}
        if len(left) and len(right):
            right = right.sort_values(["first", "second", "leader"])
            axes = right[["first", "second"]].to_numpy()
            starts = np.flatnonzero(np.append(True, (axes[1:] != axes[:-1]).any(1)))
            counts, (first, second) = np.diff(np.append(starts, len(axes))), axes[starts].T
            leaders, vectors = right["leader"].to_numpy(), np.stack(right["vector"].to_numpy()).astype(float)
            for at in range(0, len(left), 1024):
                some = left.iloc[at : at + 1024]
                asking = np.stack(some["vector"].to_numpy()).astype(float)
                turns = _turns(asking, int(left["table"].iloc[0]))
                for query, vector, least, a, b in zip(some["leader"], asking, some["least"], *turns):
                    probed = np.flatnonzero(a[first] + b[second] >= least)
                    sizes = counts[probed]
                    rows = np.repeat(starts[probed] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    scores = vectors[rows] @ vector
                    best = np.lexsort((leaders[rows], -scores))[:k]
                    found["query"].append(np.full(len(best), query))
                    found["leader"].append(leaders[rows[best]])
                    found["score"].append(scores[best])
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in found.items()})

    groups = [*place, "a", "h"]
    asked, held = asked.select("leader", "vector", "least", *groups), held.select("leader", "vector", "first", "second", *groups)
    pairs = asked.groupBy(*groups).cogroup(held.groupBy(*groups)).applyInPandas(rank, "query long, leader long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "leader")
    distinct = pairs.groupBy("query", "leader").agg(F.max("score").alias("score"))
    return distinct.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def search(
    rows: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding",
    tables: int = TABLES, probes: int | None = None,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest rows found.

    Queries are the rows where ``is_query`` holds; a query never finds its own id. Ties go
    to the smaller id. Rows without an id or a ``usable`` vector take no part, vectors of
    another length are not compared, and repeated ids count once for each distinct vector.
    A query that finds fewer than ``k`` rows looks into every bucket, so small tables are
    searched whole. ``probes`` sets the number of buckets to look into in each table instead
    of having it measured. Other columns are left out.
    """
    named = rows.where(F.col(id).isNotNull() & usable(F.col(vector)))
    points = named.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"), is_query.alias("asks")).distinct()
    # Of equal vectors, only the k + 1 smallest ids can be among a query's k nearest.
    first = points.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= k + 1)
    vectors = stored(first.groupBy("vector").agg(F.min("id").alias("leader"), F.collect_set("id").alias("ids")))
    asking = stored(points.where("asks").join(vectors, "vector").select("id", "leader", "vector"))
    queries = asking.select("leader", "vector").distinct()

    found = stored(_nearest(queries, vectors, k + 1, tables, probes or _probes(queries, vectors, k + 1, tables)))
    counts = found.join(vectors.select("leader", F.size("ids").alias("n")), "leader").groupBy("query").agg(F.sum("n").alias("n"))
    short = stored(
        queries.join(counts, F.col("leader") == F.col("query"), "left").where(F.coalesce("n", F.lit(0)) <= k).select("leader", "vector")
    )
    if not short.isEmpty():
        again = _nearest(short, vectors, k + 1, 1, None)
        found = found.join(short.select(F.col("leader").alias("query")), "query", "left_anti").unionByName(again)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asking.select(F.col("id").alias("query_id"), F.col("leader").alias("query"))
        .join(found, "query")
        .join(vectors.select("leader", "ids"), "leader")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
