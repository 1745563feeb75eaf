"""Connected components of an edge table, computed with joins and aggregates.

Each round contracts the graph twice: every node hands its larger neighbours
the smallest id it knows (large star), then every node moves its smaller
neighbours onto the smallest of them (small star). Both steps keep components
intact and the number of rounds grows with the logarithm of the longest chain.
Rounds end once every node hangs directly on the smallest one of its component,
at any size: there is no cap. Links between numbers that are few enough for one task
are contracted there, since rounds over them would cost more than they move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.session import stored

# About 60 MB of arrays in one Python worker.
TASK_LINKS = 250_000


def connected_components(edges: DataFrame, left: str, right: str, task_links: int = TASK_LINKS) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``left`` and ``right`` name two columns of one orderable type. Repeated
    edges, self links and edges with a NULL end change nothing; a node without
    a link to another node is not returned. Up to ``task_links`` links are joined in one task.
    """
    links = stored(
        edges.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )
    if links.schema["low"].dataType == T.LongType() and links.limit(task_links + 1).count() <= task_links:
        links = stored(links.coalesce(1).mapInArrow(_contract, links.schema))
    while not _settled(links):
        links = stored(_small_star(_large_star(links)))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node linked to the smallest one of its component, for all links of one task."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None:
        return
    nodes, ends = np.unique(np.stack([table["high"].to_numpy(), table["low"].to_numpy()]), return_inverse=True)
    high, low = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[high] != root[low]).any():
        np.minimum.at(root, np.maximum(root[high], root[low]), np.minimum(root[high], root[low]))
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], ["high", "low"])


def _settled(links: DataFrame) -> bool:
    """Whether each node has links to larger nodes only, or just one link, to a smaller node."""
    ends = F.array(
        F.struct(F.col("high").alias("node"), F.lit(1).alias("up")), F.struct(F.col("low").alias("node"), F.lit(0).alias("up"))
    )
    nodes = links.select(F.inline(ends)).groupBy("node").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("n"))
    return not nodes.agg(F.bool_or(F.expr("up > 0 AND n > 1"))).first()[0]


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("least_other"))
    # Only the smaller end of an edge passes its minimum on, so one direction joins.
    return links.join(smallest.withColumnRenamed("node", "low"), "low").select("high", F.least("low", "least_other").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(smallest, "high").where(F.col("low") != F.col("root"))
    return (
        moved.select(F.col("low").alias("high"), F.col("root").alias("low"))
        .unionByName(smallest.select("high", F.col("root").alias("low")))
        .distinct()
    )
