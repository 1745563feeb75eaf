"""Expected results written by hand; all documents are made up for the tests."""

from __future__ import annotations

import datetime as dt

from conftest import BRONZE_DDL, LOAD, bronze_of, case_doc, event, number

from casetrail.config import DEFAULT
from casetrail.operators import silver
from casetrail.operators.dimensions import canonical_courts
from casetrail.plans import captures, decisions, linked_cases, refresh
from casetrail.streaming import state

DAY = dt.timedelta(days=1)


def test_history_starts_a_version_at_each_change_and_return(spark):
    loads = [case_doc("1", court=(c, "Vara")) for c in (7, 7, 8, 7)]
    bronze = bronze_of(spark, [(d, LOAD + i * DAY) for i, d in enumerate(loads)])
    rows = captures.case_history(bronze.unionByName(bronze)).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.loads, r.orgao_julgador_codigo, r.events) for r in rows] == [
        (1, LOAD, LOAD + 2 * DAY, 2, 7, 0),
        (2, LOAD + 2 * DAY, LOAD + 3 * DAY, 1, 8, 0),
        (3, LOAD + 3 * DAY, None, 1, 7, 0),
    ]


def test_unusable_captures_get_the_first_reason_that_applies(spark):
    good = '{"numeroProcesso": "1"}'
    texts = {
        None: "null_payload", "": "invalid_json", " ": "invalid_json", '{"numeroProcesso": "1"': "invalid_json",
        good + " x": "invalid_json", good + good: "invalid_json", good + "]": "invalid_json", good + "," + good: "invalid_json",
        "[" + good + "]": "not_object", '"text"': "not_object", "12": "not_object", "null": "not_object", "true": "not_object",
        "{}": "no_case_number", '{"numeroProcesso": null}': "no_case_number",
    }
    usable, rest = captures.split_captures(bronze_of(spark, [*texts, good, f" {good}\n"]))
    assert {r.raw_payload: r.reason for r in rest.collect()} == texts
    assert usable.count() == 2 and usable.columns == [c.split()[0] for c in BRONZE_DDL.split(", ")]
    assert silver.silver_cases(rest.drop("reason")).isEmpty()


def test_quality_history_drops_the_events_of_replaced_captures(spark, rules, tmp_path):
    two = [event(1, "a", "2020-01-01"), event(2, "b", "2020-01")]
    bronze = bronze_of(spark, [(case_doc("1", events=two), LOAD), ("[]", LOAD), (case_doc("1", events=two[:1]), LOAD + DAY)])
    history = captures.quality_history(bronze, rules)
    values = {(r.load_date, r.metrica): (r.valor, r.variacao) for r in history.collect()}
    first, second = LOAD.date(), (LOAD + DAY).date()
    assert len(values) == 16
    assert values[first, "events"] == (2, None) and values[second, "events"] == (1, -1)
    assert values[first, "bronze_rows"] == (2, None) and values[second, "bronze_rows"] == (3, 1)
    assert values[second, "cases"] == (1, 0) and values[second, "null_number_captures"] == (1, 0)
    for _ in range(2):
        captures.extend_history(history, str(tmp_path / "history"))
    assert spark.read.parquet(str(tmp_path / "history")).count() == 16


def linked(spark):
    docs = [
        case_doc(number(1), 129, "2010-01-01"), case_doc(number(1, year="2011"), 111, "2010-01-11"),
        case_doc(number(1, year="2012"), 111, "2010-01-04"), case_doc(number(1, year="2013"), 111, "2009-12-31"),
        case_doc(number(2), 108, "2010-01-01"), case_doc(number(2, year="2011"), 129, "2010-01-01"),
        case_doc(number(2, year="2012"), 202, "2010-01-02"), case_doc(number(3), 114, None),
    ]
    return silver.silver_cases(bronze_of(spark, docs))


def test_children_link_to_a_single_parent_or_count_several(spark):
    found = {r.numero_processo: tuple(r)[2:] for r in linked_cases.case_links(linked(spark)).collect()}
    assert found == {
        number(1, year="2011"): (1, number(1), True, 10),
        number(1, year="2012"): (1, number(1), True, 3),
        number(1, year="2013"): (1, number(1), True, -1),
        number(2, year="2012"): (2, None, None, None),
        number(3): (0, None, None, None),
    }
    wide = linked_cases.case_links(linked(spark), DEFAULT.with_changes(link_positions=((17, 20),)))
    assert {r.parents for r in wide.collect()} == {3}


def test_claim_lags_leave_out_claims_before_the_filing(spark):
    assert [tuple(r) for r in linked_cases.claim_filing_lag(linked(spark)).collect()] == [("TJ01", 111, 3, 1, 6.5, 3.0, 3.0, 10.0)]


def test_incidence_counts_open_cases_until_the_as_of_date(spark):
    grant = DEFAULT.as_of - 20 * DAY
    rows = [("falencia", 10), ("extincao", 10), ("falencia", 30), ("extincao", None), ("ativo", None)]
    mart = spark.createDataFrame(
        [(129, True, grant, *r) for r in rows],
        "classe_codigo int, escopo_lei_atual boolean, data_processamento_efetivo date, cenario_desfecho string, dias_stay_limite_superior int",
    )
    found = {(r.day, r.outcome): (r.at_risk, r.ended, r.incidence) for r in decisions.outcome_incidence_curve(mart).collect()}
    assert found == {(10, "falencia"): (4, 1, 0.25), (10, "extincao"): (4, 1, 0.25), (30, "falencia"): (1, 1, 0.75)}


def test_relief_wording_is_judged_by_every_rule(spark):
    rules = spark.createDataFrame(
        [("A", 1, "tutela_urgencia", "", "movimento_nome LIKE '%tutela%'"), ("B", 2, "tutela_deferida", "", "movimento_nome LIKE '%conced%'"),
         ("C", 3, "tutela_indeferida", "", "movimento_nome LIKE '%não conced%'")],
        "regra_id string, prioridade int, categoria_evento string, descricao string, condicao_sql string",
    )
    names = [("tutela concedida", "A", "tutela_urgencia"), ("não concedida", "B", "tutela_deferida"), ("tutela", "A", "tutela_urgencia"), ("concedida", "B", "tutela_deferida"), ("x", None, None)]
    events = spark.createDataFrame([("TJ01", 1, 1, n, "", r, c) for n, r, c in names], "tribunal_origem string, classe_codigo_mov int, movimento_codigo int, movimento_nome string, complementos_txt string, regra_aplicada string, categoria_evento string")
    found = {(r.decision, r.regra_aplicada): (r.shadowed, r.events, r.pct_of_tribunal) for r in decisions.relief_decision_mix(events, rules).collect()}
    assert found == {("granted", "A"): (True, 1, 25.0), ("denied", "B"): (True, 1, 25.0), ("unstated", "A"): (False, 1, 25.0), ("granted", "B"): (False, 1, 25.0)}


def test_accents_can_be_ignored_in_court_names(spark):
    names = ["Vara de Falências", "VARA DE FALÊNCIAS", "Vara Cível", "Vara Empresarial"]
    cases = silver.silver_cases(bronze_of(spark, [case_doc(str(i), court=(i, n)) for i, n in enumerate(names)]))
    review = decisions.specialised_court_review(canonical_courts(cases), cases).orderBy("orgao_julgador_codigo").collect()
    assert [(r.eh_especializada, r.especializada_sem_acento, r.rj_cases) for r in review] == [(False, True, 1), (False, True, 1), (False, False, 1), (True, True, 1)]
    folded = canonical_courts(cases, DEFAULT.with_changes(ignore_accents=True))
    assert folded.where("eh_especializada").count() == 3


def test_mart_changes_name_the_columns_that_differ(spark):
    ddl = "numero_processo string, cenario_desfecho string, qtd int"
    before = spark.createDataFrame([("1", "ativo", 1), ("2", "ativo", None), ("3", None, 1)], ddl)
    after = spark.createDataFrame([("1", "extincao", 2), ("2", "ativo", None), ("3", None, None), ("4", "ativo", 0)], ddl)
    assert sorted(tuple(r) for r in refresh.mart_changes(before, after).collect()) == [
        ("1", "updated", ["cenario_desfecho", "qtd"], "ativo", "extincao"),
        ("3", "updated", ["qtd"], None, None),
        ("4", "inserted", None, None, "ativo"),
    ]


def test_stream_forgets_milestones_that_a_newer_capture_lacks(spark, rules, tmp_path):
    decree = [event(202, "Decretação de falência", "2020-01-01")]
    source, root = str(tmp_path / "bronze"), str(tmp_path / "state")
    found = []
    for events, load in ((decree, LOAD), ([], LOAD + DAY)):
        bronze_of(spark, [(case_doc("1", cls=108, events=events), load)]).write.mode("append").parquet(source)
        found.append(state.run_case_state(spark, source, root, rules).read_first_milestones().count())
    assert found == [1, 0]
