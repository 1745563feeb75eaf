"""Property tests: the scalable formulations equal their brute-force definitions."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casetrail.functions.keys import dense_keys
from casetrail.functions.pairs import pairs_in_windows, pairs_on_key, rank_probability
from casetrail.functions.stats import pct_disc

SETTINGS = settings(max_examples=12, deadline=None)
BASE = dt.date(2020, 1, 1)

values = st.lists(st.tuples(st.booleans(), st.integers(0, 6)), min_size=0, max_size=25)


@SETTINGS
@given(values)
def test_rank_probability_equals_pairwise(spark, rows):
    df = spark.createDataFrame(rows or [(True, 0)], "g boolean, v int")
    if not rows:
        df = df.limit(0)
    out = rank_probability(df, "g", "v").collect()
    a = [v for g, v in rows if g]
    b = [v for g, v in rows if not g]
    wins = sum(1.0 if x < y else 0.5 if x == y else 0.0 for x in a for y in b)
    (row,) = out
    assert row["n_a"] == len(a) and row["n_b"] == len(b)
    assert math.isclose(row["wins"], wins)


points_st = st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 12))), max_size=20)
ranges_st = st.lists(
    st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 12)), st.one_of(st.none(), st.integers(0, 12))), max_size=12
)


def _d(x):
    return None if x is None else BASE + dt.timedelta(days=x)


@SETTINGS
@given(points_st, ranges_st, st.booleans(), st.booleans(), st.sampled_from(["both", "lo", "hi"]))
def test_pairs_in_windows_equals_pairwise(spark, points, ranges, lo_inc, hi_inc, sides):
    pts = spark.createDataFrame([(k, _d(x)) for k, x in points], "k int, d date")
    rng = spark.createDataFrame([(k, _d(lo), _d(hi)) for k, lo, hi in ranges], "k int, lo date, hi date")
    lo = "lo" if sides in ("both", "lo") else None
    hi = "hi" if sides in ("both", "hi") else None
    got = pairs_in_windows(pts, "d", rng, ["k"], lo, hi, lo_inc, hi_inc).first()["pairs"]

    def inside(x, lo_v, hi_v):
        if x is None:
            return False
        if lo is not None:
            if lo_v is None or (x < lo_v if lo_inc else x <= lo_v):
                return False
        if hi is not None:
            if hi_v is None or (x > hi_v if hi_inc else x >= hi_v):
                return False
        return True

    want = sum(1 for pk, x in points for rk, lo_v, hi_v in ranges if pk == rk and inside(x, lo_v, hi_v))
    assert got == want


@SETTINGS
@given(st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=15))
def test_pairs_on_key_equals_pairwise(spark, left, right):
    l_df = spark.createDataFrame([(k,) for k in left], "k int")
    r_df = spark.createDataFrame([(k,) for k in right], "k int")
    got = pairs_on_key(l_df, r_df, ["k"]).first()["pairs"]
    assert got == sum(1 for x in left for y in right if x == y)


@SETTINGS
@given(st.lists(st.text(alphabet="abc", max_size=3), min_size=1, max_size=30, unique=True))
def test_dense_keys_follow_order(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(3)
    keyed = {r["name"]: r["sk"] for r in dense_keys(df, ["name"], "sk").collect()}
    assert [keyed[n] for n in sorted(names)] == list(range(1, len(names) + 1))


@SETTINGS
@given(st.lists(st.integers(-5, 30), min_size=1, max_size=40), st.sampled_from([0.25, 0.5, 0.9]))
def test_discrete_percentile_definition(spark, xs, q):
    df = spark.createDataFrame([(x,) for x in xs], "v int")
    got = df.agg(pct_disc("v", q).alias("p")).first()["p"]
    ordered = sorted(xs)
    want = next(v for v in ordered if sum(1 for y in ordered if y <= v) >= q * len(ordered))
    assert got == want


def test_keys_survive_repartitioning(spark):
    df = spark.range(0, 200).select(F.format_string("%05d", (F.col("id") * 7) % 1000).alias("k")).distinct()
    a = {r["k"]: r["sk"] for r in dense_keys(df.repartition(1), ["k"], "sk").collect()}
    b = {r["k"]: r["sk"] for r in dense_keys(df.repartition(9), ["k"], "sk").collect()}
    assert a == b == {k: i for i, k in enumerate(sorted(a), 1)}
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_event_multiplicities_sum_to_exploded_rows(spark):
    from conftest import data_folder

    from casetrail.operators import silver
    from casetrail.plans.layers import Layers

    for name in ("odd", "sf0.01"):
        layers = Layers.from_folder(spark, data_folder(name))
        exploded = silver.exploded_events(layers.cases_full).count()
        assert layers.events.agg(F.sum("qtd_ocorrencias")).first()[0] == exploded
