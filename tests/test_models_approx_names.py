"""Approximate monitors within their bounds, name clusters against a brute
force, learned models on held-out rows, and plan shape."""

from __future__ import annotations

import contextlib
import io
import unicodedata

from conftest import data_folder
from pyspark.sql import functions as F

from casetrail.operators import names
from casetrail.plans import approx, jobs, models
from casetrail.plans.layers import Layers
from casetrail.plans.questions import GRANT_DAYS, TOTAL_DAYS, cohort


def test_approx_distinct_within_bound(spark):
    folder = data_folder("sf0.1")
    got = {r["tribunal_origem"]: r for r in jobs.approx_distinct_cases(spark, folder).collect()}
    from casetrail.operators.silver import capture_keys
    from casetrail.sources import tables

    exact = (
        capture_keys(tables.read_bronze(spark, folder))
        .where(F.col("numero_processo").isNotNull())
        .groupBy("tribunal_origem")
        .agg(F.count_distinct("numero_processo").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    for r in exact:
        assert got[r["tribunal_origem"]]["rows"] == r["rows"]
        assert abs(got[r["tribunal_origem"]]["approx_cases"] - r["n"]) <= 0.05 * r["n"]


def test_approx_percentiles_rank_error(spark):
    mart = Layers.from_folder(spark, data_folder("sf0.1")).mart
    got = approx.approx_duration_percentiles(mart).collect()
    base = cohort(mart).where(F.col("eh_especializada").isNotNull()).collect()
    for r in got:
        metric = GRANT_DAYS if r["metric"] == GRANT_DAYS else TOTAL_DAYS
        vals = sorted(x[metric] for x in base if x["eh_especializada"] == r["eh_especializada"] and x[metric] is not None and x[metric] >= 0)
        assert r["n"] == len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.9, "p90")):
            if not vals:
                assert r[col] is None
                continue
            lo, hi = (q - 0.01) * len(vals), (q + 0.01) * len(vals)
            positions = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(lo - 1 <= p <= hi + 1 for p in positions)


def test_top_event_codes_exact(spark):
    layers = Layers.from_folder(spark, data_folder("sf0.01"))
    top = approx.approx_top_event_codes(layers.events, k=5).collect()
    exact = (
        layers.events.where(F.col("movimento_codigo").isNotNull())
        .groupBy("movimento_codigo")
        .agg(F.sum("qtd_ocorrencias").alias("n"))
        .orderBy(F.desc("n"), "movimento_codigo")
        .limit(5)
        .collect()
    )
    assert [(r["movimento_codigo"], r["est_occurrences"]) for r in top] == [(r["movimento_codigo"], r["n"]) for r in exact]
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]


def _fold(name):
    text = unicodedata.normalize("NFKD", name.lower())
    text = "".join(c for c in text if not unicodedata.combining(c))
    return " ".join(text.split())


def _lev1(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1 :] == short for i in range(len(long_)))


def test_name_clusters_match_brute_force(spark):
    cases = Layers.from_folder(spark, data_folder("sf0.1")).cases
    got = {(r["orgao_julgador_codigo"], r["tribunal_origem"], r["orgao_julgador_nome"]): r for r in names.name_clusters(cases).collect()}
    groups = {}
    for (code, trib, name), r in got.items():
        groups.setdefault((code, trib), []).append((name, r["cases"]))
    for key, spellings in groups.items():
        folded = sorted({_fold(n) for n, _ in spellings})
        parent = {f: f for f in folded}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for i, a in enumerate(folded):
            for b in folded[i + 1 :]:
                if _lev1(a, b):
                    ra, rb = find(a), find(b)
                    parent[max(ra, rb)] = min(ra, rb)
        for name, n in spellings:
            root = find(_fold(name))
            members = [(s, c) for s, c in spellings if find(_fold(s)) == root]
            rep = sorted(members, key=lambda m: (-m[1], m[0]))[0][0]
            row = got[(*key, name)]
            assert row["cluster_key"] == min(f for f in folded if find(f) == root)
            assert row["representative"] == rep


def test_event_category_model_held_out(spark, rules):
    layers = Layers(Layers.from_folder(spark, data_folder("sf0.1")).bronze, rules)
    texts = models.event_texts(layers.classified).where(F.col("categoria_evento").isNotNull())
    split = F.abs(F.xxhash64("movimento_nome", "complementos_txt")) % 5 == 0
    fitted, labels = models.fit_categories(texts.where(~split))
    scored = models.predict_categories(fitted, labels, texts.where(split)).collect()
    assert scored
    accuracy = sum(r["suggested_category"] == r["categoria_evento"] for r in scored) / len(scored)
    assert accuracy >= 0.8


def test_conversion_risk_scores_every_granted_case(spark):
    layers = Layers.from_folder(spark, data_folder("sf0.1"))
    scored = models.conversion_risk(layers.mart, layers.cases)
    rows = scored.collect()
    granted = cohort(layers.mart).where(F.col("data_processamento_efetivo").isNotNull()).count()
    assert len(rows) == granted
    assert all(0.0 <= r["risk_score"] <= 1.0 for r in rows)
    converted = [r["risk_score"] for r in rows if r["convertido"] == 1 and not r["em_aberto"]]
    others = [r["risk_score"] for r in rows if r["convertido"] == 0 and not r["em_aberto"]]
    if converted and others:
        wins = sum(1.0 if c > o else 0.5 if c == o else 0.0 for c in converted for o in others)
        assert wins / (len(converted) * len(others)) >= 0.5


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_plans_have_no_python_udf_or_cartesian(spark):
    layers = Layers.from_folder(spark, data_folder("sf0.01"))
    from casetrail.plans import questions as q

    for df in (layers.mart, q.appeal_windows(layers.mart), q.court_rank_effect(layers.mart), q.relief_standalone(layers.mart)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_model_evaluations_report_held_out_quality(spark, rules):
    layers = Layers(Layers.from_folder(spark, data_folder("sf0.1")).bronze, rules)
    risk = models.evaluate_conversion_risk(layers.mart, layers.cases).first()
    known = models.risk_features(layers.mart, layers.cases).where(~F.col("is_open")).count()
    assert risk["n_train"] + risk["n_test"] == known
    assert risk["auc"] is None or 0.0 <= risk["auc"] <= 1.0
    cats = models.evaluate_categories(layers.classified).first()
    assert cats["texts"] > 0 and cats["accuracy"] >= 0.8
