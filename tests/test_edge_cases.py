"""Hand-built cases for the parsing, deduplication, rule and lifecycle decisions."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import LOAD, bronze_of, case_doc, day, event, number
from pyspark.sql import functions as F

from casetrail.operators import dimensions as dims
from casetrail.operators import quality
from casetrail.operators import rules as rule_ops
from casetrail.plans import questions as q
from casetrail.plans.layers import Layers

F0 = "2010-03-04"


def layers(spark, docs, rules=None, tribunal="TJ01"):
    return Layers(bronze_of(spark, docs, tribunal), rules)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def by_number(df):
    return {r["numero_processo"]: r for r in df.collect()}


def test_filing_formats_and_scope(spark):
    docs = [
        case_doc("A1", filed="2010-03-04T10:00:00Z"),
        case_doc("A2", filed="2010-03-04"),
        case_doc("A3", filed="20100304100000"),
        case_doc("A4", filed="20100304"),
        case_doc("B1", filed="20100230"),
        case_doc("B2", filed=""),
        case_doc("B3", filed=None),
        case_doc("CUT_A", filed="2005-06-08"),
        case_doc("CUT_B", filed="2005-06-09"),
    ]
    cases = by_number(layers(spark, docs).cases)
    for n in ("A1", "A2", "A3", "A4"):
        assert cases[n]["data_ajuizamento"] == dt.date(2010, 3, 4)
    for n in ("B1", "B2", "B3"):
        assert cases[n]["data_ajuizamento"] is None
        assert cases[n]["escopo_lei_atual"] is None
        assert cases[n]["regime_legal"] == "Lei 7.661/1945 (legado)"
    assert cases["CUT_A"]["escopo_lei_atual"] is False
    assert cases["CUT_B"]["escopo_lei_atual"] is True
    assert cases["CUT_B"]["regime_legal"] == "Lei 11.101/2005"


def test_same_load_time_winner_is_stable(spark):
    older = case_doc("TIE_A", doc_id="X_1")
    newer_id = case_doc("TIE_A", doc_id="X_2", cls=108)
    later = (case_doc("TIE_B", doc_id="Y_1", cls=108), LOAD + dt.timedelta(days=1))
    earlier = case_doc("TIE_B", doc_id="Y_9")
    bronze = bronze_of(spark, [older, newer_id, later, earlier])
    for parts in (1, 3, 7):
        cases = by_number(Layers(bronze.repartition(parts)).cases)
        assert cases["TIE_A"]["classe_codigo"] == 108  # larger id wins a tie on load time
        assert cases["TIE_B"]["classe_codigo"] == 108  # later load wins over a larger id


def test_invalid_payloads_and_quoted_codes(spark):
    good = case_doc("E1")
    good["classe"]["codigo"] = "129"  # a quoted number is not an integer
    # Made up for the test: a truncated document, an array instead of an object, and a NULL payload.
    docs = ['{"numeroProcesso": "E2", "classe": {"codigo": 1', '[{"numeroProcesso": "E3"}]', None, good]
    lay = layers(spark, docs)
    cases = by_number(lay.cases)
    assert set(cases) == {"E1"}
    assert cases["E1"]["classe_codigo"] is None
    report = {r["check"]: r["value"] for r in quality.validate_bronze(lay.bronze).collect()}
    assert report["invalid_json"] == 3
    assert report["null_metadata"] == 1


def test_event_precision_grades(spark):
    evs = [
        event(1, "a", "2010-03"),
        event(2, "b", "2010"),
        event(3, "c", "20100304"),
        event(4, "d", "2010-13-45"),
        event(5, "e", "2010-03-05"),
        event(6, "f", "2010-03-06T10:00:00.000Z"),
    ]
    ev = {r["movimento_codigo"]: r for r in layers(spark, [case_doc("F1", events=evs)]).events.collect()}
    assert ev[1]["precisao_data"] == "mes" and ev[2]["precisao_data"] == "ano"
    assert ev[3]["precisao_data"] == "invalida" and ev[4]["precisao_data"] == "dia"
    for code in (1, 2, 3, 4):
        assert ev[code]["data_movimento"] is None and ev[code]["precisao_suficiente"] is False
    assert ev[5]["data_movimento"] == dt.date(2010, 3, 5) and ev[5]["precisao_suficiente"]
    assert ev[6]["precisao_data"] == "dia_hora" and ev[6]["precisao_suficiente"]


def test_eventless_case_complements_and_repeats(spark):
    evs = [
        event(7, "Despacho", "2010-03-05T09:00:00Z", None),
        event(7, "Despacho", "2010-03-05T15:00:00Z", None),
        event(8, "Outro", "2010-03-06T09:00:00Z", [{"codigo": "1", "nome": None, "descricao": "x"}, {"codigo": "2", "nome": "n", "descricao": None}]),
    ]
    lay = layers(spark, [case_doc("G1", events=[]), case_doc("G2", events=evs)])
    rows = lay.events.collect()
    g1 = [r for r in rows if r["numero_processo"] == "G1"]
    assert len(g1) == 1 and g1[0]["movimento_codigo"] is None and g1[0]["sem_codigo"] and g1[0]["complementos_txt"] == ""
    g2 = {r["movimento_codigo"]: r for r in rows if r["numero_processo"] == "G2"}
    assert g2[7]["qtd_ocorrencias"] == 2 and g2[7]["complementos_txt"] == ""
    assert g2[8]["complementos_txt"] == ": x | n: "
    assert sum(r["qtd_ocorrencias"] for r in rows) == 4


def test_rule_precedence(spark, rules):
    evs = [
        event(12444, "Homologação do plano", "2010-03-05"),
        event(11022, "Não concedida a liminar", "2010-03-06"),
        event(11023, "nao concedida a tutela", "2010-03-07"),
    ]
    classified = {r["movimento_codigo"]: r for r in layers(spark, [case_doc("H1", events=evs)], rules).classified.collect()}
    assert (classified[12444]["categoria_evento"], classified[12444]["regra_aplicada"]) == ("homologacao_plano", "R12")
    assert classified[11022]["categoria_evento"] == "tutela_urgencia"
    assert classified[11023]["regra_aplicada"] == "R15"


def _mart_of(spark, rules, docs):
    return by_number(layers(spark, docs, rules).mart)


def test_proxy_window_edges(spark, rules):
    docs = [case_doc(f"P{d}", events=[event(11010, "Despacho de expediente", day(F0, d))]) for d in (14, 15, 180, 181)]
    mart = _mart_of(spark, rules, docs)
    assert mart["P14"]["data_processamento_efetivo"] is None
    assert mart["P15"]["dias_distribuicao_processamento"] == 15
    assert mart["P180"]["fonte_deferimento"] == "proxy11010_expediente"
    assert mart["P181"]["data_processamento_efetivo"] is None


def test_grant_cascade_prefers_textual_rule(spark, rules):
    evs = [
        event(1, "Deferido o processamento", day(F0, 90)),
        event(12444, "Deferimento de pedido", day(F0, 30)),
        event(11010, "Despacho de expediente", day(F0, 20)),
    ]
    row = _mart_of(spark, rules, [case_doc("CASCADE", events=evs)])["CASCADE"]
    assert row["dias_distribuicao_processamento"] == 90 and row["fonte_deferimento"] == "r9_despacho_textual"


def test_closure_checked_after_minimum(spark, rules):
    evs = [event(246, "Encerrado o processo", day(F0, -5)), event(246, "Encerrado o processo", day(F0, 50)), event(22, "Baixa definitiva", day(F0, 70))]
    row = _mart_of(spark, rules, [case_doc("R1", events=evs)])["R1"]
    assert row["data_encerramento"] == dt.date(2010, 3, 4) + dt.timedelta(days=70)
    assert row["cenario_desfecho"] == "extincao"


def test_stay_interval(spark, rules):
    evs = [
        event(1, "Deferido o processamento", day(F0, 10)),
        event(202, "Decretada a falência", day(F0, 100)),
        event(12444, "Homologado o plano de recuperação judicial", day(F0, 300)),
    ]
    reversed_ = [event(1, "Deferido o processamento", day(F0, 50)), event(202, "Decretada a falência", day(F0, 20))]
    mart = _mart_of(spark, rules, [case_doc("S1", events=evs), case_doc("S2", events=reversed_)])
    assert (mart["S1"]["dias_stay_period"], mart["S1"]["dias_stay_limite_superior"]) == (90, 290)
    assert mart["S1"]["cenario_desfecho"] == "homologacao_plano"
    assert mart["S2"]["dias_stay_period"] is None and mart["S2"]["ind_stay_period_excedido_180d"] == 0


def test_class_keys_and_court_canon(spark):
    docs = [case_doc("K1", cls=108), case_doc("K2", cls=108)]
    docs[1]["classe"]["nome"] = "Falencia"
    court_docs = [case_doc(f"V{i}", court=(5, "Vara A")) for i in range(5)] + [case_doc("V9", court=(5, "Vara B"))]
    lay = layers(spark, docs + court_docs + [case_doc("W1", court=(6, "Vara de Falências"))])
    classes = lay.class_dimension.where(F.col("classe_codigo") == 108).orderBy("sk_classe").collect()
    assert [r["classe_nome"] for r in classes] == ["Falencia", "classe 108"]
    dim = by_number(lay.case_dimension)
    assert dim["K1"]["sk_classe"] == dim["K2"]["sk_classe"] == classes[0]["sk_classe"]
    courts = {r["orgao_julgador_codigo"]: r for r in lay.court_dimension.collect()}
    assert courts[5]["orgao_julgador_nome"] == "Vara A" and courts[5]["qtd_variantes_nome"] == 2
    assert courts[6]["eh_especializada"] is False
    keys = sorted(r["sk_processo"] for r in lay.case_dimension.collect())
    assert keys == list(range(1, len(keys) + 1))


def test_shared_link_key_counts_for_each_parent(spark, rules):
    parent_a = case_doc(number(1, year="2010"), cls=129)
    parent_b = case_doc("0000001" + "99" + "2011" + "801" + "4180", cls=129, filed="2011-01-01")
    child = case_doc(number(1, year="2012"), cls=202, filed="2012-01-01")
    mart = layers(spark, [parent_a, parent_b, child], rules).mart
    row = one(q.appeal_windows(mart))
    assert row["linked_pairs"] == 2 and row["total_appeals"] == 1 and row["window_b"] == 2


def test_rank_effect_and_median_examples(spark):
    rows = [(True, 1), (True, 2), (False, 2), (False, 3)]
    mart = spark.createDataFrame(
        [(f"N{i}", 129, True, flag, v, v) for i, (flag, v) in enumerate(rows)],
        "numero_processo string, classe_codigo bigint, escopo_lei_atual boolean, eh_especializada boolean, "
        "dias_distribuicao_processamento int, dias_duracao_processo_total int",
    )
    effect = {r["metric"]: r for r in q.court_rank_effect(mart).collect()}
    assert effect["dias_distribuicao_processamento"]["pairs"] == 4
    assert effect["dias_distribuicao_processamento"]["p_specialised_lower"] == 0.875
    medians = spark.createDataFrame([(v,) for v in (1, 2, 3, 4)], "v int").agg(q.median1("v").alias("m"))
    assert one(medians)["m"] == 2.0


def test_empty_cohort_gives_zero_counts_and_null_ratios(spark, rules):
    mart = layers(spark, [case_doc("Z1", cls=108)], rules).mart
    row = one(q.conversion_rate(mart))
    assert row["total"] == 0 and row["gross_rate_pct"] is None and row["median_days_to_decree"] is None
    assert one(q.time_to_grant(mart))["cohort_cases"] == 0


def test_rule_table_validation(spark, rules):
    rule_ops.publish_rules(rules)
    bad = rules.withColumn("condicao_sql", F.when(F.col("regra_id") == "R9", F.lit("movimento_codigo +")).otherwise(F.col("condicao_sql")))
    with pytest.raises(rule_ops.RuleError):
        rule_ops.publish_rules(bad)
    dup = rules.withColumn("prioridade", F.when(F.col("regra_id") == "R9", F.lit(1)).otherwise(F.col("prioridade")))
    with pytest.raises(rule_ops.RuleError):
        rule_ops.publish_rules(dup)
    not_bool = rules.withColumn("condicao_sql", F.when(F.col("regra_id") == "R9", F.lit("movimento_codigo")).otherwise(F.col("condicao_sql")))
    with pytest.raises(rule_ops.RuleError):
        rule_ops.publish_rules(not_bool)


def test_collection_scope(spark):
    docs = [
        case_doc("CS1"),
        case_doc("CS2", filed="1994-12-31"),
        case_doc("CS3", subjects=[{"codigo": 1, "nome": "x"}]),
        case_doc("CS4", subjects=[]),
    ]
    kept = {r["numero_processo"] for r in dims.collection_scope(layers(spark, docs).cases_full).collect()}
    assert kept == {"CS1"}


def test_sql_views_answer_like_dataframes(spark):
    from conftest import data_folder

    lay = Layers.from_folder(spark, data_folder("sf0.01"))
    names = lay.register_views("t_")
    assert "t_gold_base_analitica" in names
    by_sql = spark.sql(
        """SELECT count(*) AS cohort_cases, count(dias_distribuicao_processamento) AS with_grant
           FROM t_gold_base_analitica WHERE classe_codigo = 129 AND escopo_lei_atual"""
    ).first()
    by_df = one(q.time_to_grant(lay.mart))
    assert (by_sql["cohort_cases"], by_sql["with_grant"]) == (by_df["cohort_cases"], by_df["with_grant"])


def test_ingestion_total_matches_summary(spark):
    from conftest import data_folder

    bronze = Layers.from_folder(spark, data_folder("odd")).bronze
    total = one(quality.ingestion_total(bronze))
    per_tribunal = quality.ingestion_summary(bronze).collect()
    assert total["total_rows"] == sum(r["total_rows"] for r in per_tribunal) == bronze.count()
    assert total["tribunals"] == len(per_tribunal)
    assert total["first_load"] == min(r["first_load"] for r in per_tribunal)
