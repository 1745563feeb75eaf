"""Reviews of the mart's settings, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from conftest import bronze_of, case_doc, number

from casetrail.config import DEFAULT
from casetrail.plans import reviews
from casetrail.plans.layers import Layers


def day(n):
    return dt.date(2010, 1, 1) + dt.timedelta(days=n)


def test_link_key_is_a_setting_of_the_mart(spark, rules):
    parent, same, elsewhere = number(1), number(1, year="2011"), number(1, year="2012")[:14] + "99" + "4180"
    docs = [case_doc(parent), case_doc(same, cls=111), case_doc(elsewhere, cls=111), case_doc(elsewhere[:9] + "2013" + elsewhere[13:], cls=114)]
    layers = Layers(bronze_of(spark, docs), rules)
    found = reviews.link_key_review(layers.mart, layers.incidents, reviews.SAME_TRIBUNAL)
    rows = {r["numero_processo"]: tuple(r)[1:] for r in found.collect()}
    assert rows[parent] == (129, 2, 1, 1, 0)
    assert reviews.link_key_review(layers.mart, layers.incidents, DEFAULT.link_positions).isEmpty()
    other = Layers(layers.bronze, rules, replace(DEFAULT, link_positions=reviews.SAME_TRIBUNAL)).mart
    assert [tuple(r) for r in other.where(f"numero_processo = '{parent}'").select("qtd_habilitacoes", "qtd_impugnacoes").collect()] == [(1, 0)]


def test_proxy_against_recorded_grants(spark):
    r9, tpu, proxy = DEFAULT.grant_sources
    mart = spark.createDataFrame(
        [("a", 129, True, r9, day(0), day(20)), ("b", 129, True, r9, day(0), day(10)), ("c", 129, True, r9, day(0), day(30)),
         ("d", 129, True, tpu, None, day(5)), ("e", 129, True, proxy, day(0), day(20)), ("f", 129, False, r9, day(0), day(20)),
         ("g", 108, True, r9, day(0), day(20))],
        "numero_processo string, classe_codigo long, escopo_lei_atual boolean, fonte_deferimento string, data_ajuizamento date, data_processamento_efetivo date",
    )
    dates = spark.createDataFrame([("a", day(20)), ("b", day(16)), ("c", day(27)), ("e", day(20))], "numero_processo string, proxy_grant date")
    found = {r[0]: tuple(r)[1:] for r in reviews.grant_proxy_check(mart, dates).collect()}
    assert found == {r9: (3, 1, 3, 1, 1, 1, -3, 0, 6), tpu: (1, 0, 0, 0, 0, 0, None, None, None)}


def test_steps_lead_to_every_step_of_the_next_day(spark):
    cases = spark.createDataFrame(
        [("a", 129, day(0)), ("b", 129, day(0)), ("c", 129, None), ("d", 202, day(0))], "numero_processo string, classe_codigo int, data_ajuizamento date"
    )
    milestones = spark.createDataFrame(
        [("a", "x", day(10)), ("a", "x", day(50)), ("a", "y", day(10)), ("a", "z", day(12)), ("b", "x", day(4)), ("c", "x", day(3)), ("d", "x", day(1))],
        "numero_processo string, categoria_evento string, data_movimento date",
    )
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reviews.milestone_transitions(cases, milestones).collect()}
    assert found == {
        (129, "ajuizamento", "x"): (2, 100.0, 4, 10),
        (129, "ajuizamento", "y"): (1, 50.0, 10, 10),
        (129, "x", "z"): (1, 33.3, 2, 2),
        (129, "y", "z"): (1, 100.0, 2, 2),
    }
