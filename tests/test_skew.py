"""Hot keys: one case captured thousands of times and one link key shared by
hundreds of child cases. Results must stay exact (checked by brute force)."""

from __future__ import annotations

import datetime as dt

from conftest import LOAD, bronze_of, case_doc, day, event, number
from pyspark.sql import functions as F

from casetrail.plans import questions as q
from casetrail.plans.layers import Layers


def test_hot_case_and_hot_link_key(spark, rules):
    hot = number(1, year="2010")
    captures = [
        (case_doc(hot, doc_id=f"H_{i:05d}", events=[event(11010, "Despacho de expediente", day("2010-03-04", 30 + i % 5))]),
         LOAD + dt.timedelta(minutes=i % 40))
        for i in range(2000)
    ]
    parents = [case_doc(number(1, year=str(2011 + i)), filed=f"{2011 + i}-01-01") for i in range(2)]
    claims = [case_doc(number(1, year="2012", origin="4180")[:7] + f"{i:02d}"[-2:] + "2012" + "801" + "4180", cls=111, filed="2012-02-01")
              for i in range(100)]
    appeals = [case_doc(f"{1:07d}{i % 100:02d}{2013 + i // 100}8014180", cls=202, filed=f"{2013 + i // 100}-06-01") for i in range(500)]
    layers = Layers(bronze_of(spark, captures + parents + claims + appeals).repartition(8), rules)

    cases = layers.cases.where(F.col("numero_processo") == hot).collect()
    assert len(cases) == 1
    # The latest load minute is 39; among those captures the largest id wins.
    winner_ids = [f"H_{i:05d}" for i in range(2000) if i % 40 == 39]
    raw = layers.cases_full.where(F.col("numero_processo") == hot).select("raw_payload").first()[0]
    assert f'"id": "{max(winner_ids)}"' in raw

    mart = layers.mart
    claims_per_parent = {r["numero_processo"]: r["qtd_habilitacoes"] for r in mart.where(F.col("classe_codigo") == 129).collect()}
    distinct_claims = len({c["numeroProcesso"] for c in claims})
    assert set(claims_per_parent.values()) == {distinct_claims}

    rj = [r for r in mart.where((F.col("classe_codigo") == 129) & F.col("escopo_lei_atual")).collect()]
    apps = [r for r in mart.where(F.col("classe_codigo") == 202).collect()]
    row = q.appeal_windows(mart).first()
    assert row["linked_pairs"] == len(rj) * len(apps)
    window_b = sum(
        1 for p in rj for a in apps
        if p["data_processamento_efetivo"] is None and a["data_ajuizamento"] > p["data_ajuizamento"]
    )
    window_a = sum(
        1 for p in rj for a in apps
        if p["data_processamento_efetivo"] is not None
        and p["data_ajuizamento"] <= a["data_ajuizamento"] <= p["data_processamento_efetivo"] + dt.timedelta(days=90)
    )
    assert (row["window_a"], row["window_b"]) == (window_a, window_b)
