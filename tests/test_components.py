"""Connected components against a union-find and on long chains."""

from __future__ import annotations

import random
from functools import partial

import pytest

from casetrail.functions.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


@pytest.fixture(params=[0, 1000], ids=["rounds", "one task"])
def found(request, spark):
    return partial(_found, spark, request.param)


def _found(spark, task_links, edges):
    frame = spark.createDataFrame(edges, "a long, b long")
    return {r["node"]: r["component"] for r in connected_components(frame, "a", "b", task_links).collect()}


def test_random_graph_matches_union_find(found):
    rng = random.Random(5)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    edges = [(a, b) for a, b in edges if a != b]
    assert found(edges + edges[:9] + [(3, 3), (None, 4)]) == union_find(edges)


def test_long_chain_is_one_component(found):
    order = list(range(150))
    random.Random(1).shuffle(order)
    assert set(found(list(zip(order, order[1:]))).values()) == {0}


def test_no_edges(found):
    assert found([]) == {}
