"""Layers updated by new captures equal layers built from all of them; documents are made up for the tests."""

from __future__ import annotations

import datetime as dt

from conftest import LOAD, bronze_of, case_doc, data_folder, event, number

from casetrail.plans import backfill, refresh
from casetrail.plans.layers import Layers
from casetrail.sources import ingest, tables

LATER = LOAD + dt.timedelta(days=1)


def same_rows(one, other):
    other = other.select(*one.columns)
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_rows_of_untouched_cases_change_with_claims_and_court_names(spark, rules):
    plain, special = (5, "Vara Cível"), (5, "Vara Empresarial")
    held = [
        case_doc(number(1)), case_doc(number(2), court=plain), case_doc(number(3), court=special),
        case_doc(number(4)), case_doc(number(4, year="2011"), cls=111), case_doc(number(9)),
    ]
    decree = [event(202, "Decretação de falência", "2020-01-01")]
    new = [
        (case_doc(number(1, year="2012"), cls=111), LATER),  # a claim against case 1
        (case_doc(number(6), court=special), LATER),  # makes the specialised spelling the commonest
        (case_doc(number(4, year="2011"), cls=202), LATER),  # was a claim against case 4
        (case_doc(number(9), events=decree), LOAD - dt.timedelta(days=9)),  # older than the capture held
        ("[]", LATER),
    ]
    layers = Layers(bronze_of(spark, held), rules, materialize=True)
    after, rows = backfill.with_captures(layers, bronze_of(spark, new))
    changes = {r.numero_processo: (r.change, r.changed_columns) for r in refresh.mart_changes(layers.mart, rows).collect()}
    assert changes == {
        number(1): ("updated", ["qtd_habilitacoes"]),
        number(1, year="2012"): ("inserted", None),
        number(2): ("updated", ["eh_especializada"]),
        number(3): ("updated", ["eh_especializada"]),
        number(4): ("updated", ["qtd_habilitacoes"]),
        number(4, year="2011"): ("updated", ["classe_codigo", "classe_nome", "qtd_habilitacoes"]),
        number(6): ("inserted", None),
    }
    again, none = backfill.with_captures(after, bronze_of(spark, new))
    assert none.isEmpty() and same_rows(again.mart, after.mart)


def test_updates_in_two_steps_equal_a_full_build(spark, rules):
    folder = data_folder("sf0.01")
    bronze = tables.read_bronze(spark, folder)
    landed = ingest.landed_pages(tables.read_table(spark, folder, tables.SEARCH_PAGES)).select(*bronze.columns)
    odd = "pmod(xxhash64(raw_payload), 2) = 1 AND raw_payload IS NOT NULL"
    start = Layers(bronze, rules, materialize=True)
    half, _ = backfill.with_captures(start, landed.where(odd))
    done, rows = backfill.with_captures(half, landed.where(f"NOT ({odd})"))
    built = Layers(bronze.unionByName(landed), rules, materialize=True)
    assert same_rows(built.mart, done.mart)
    assert same_rows(built.lifecycle, done.lifecycle)
    assert same_rows(built.events, done.events)
    assert 0 < rows.count() < built.mart.count()
