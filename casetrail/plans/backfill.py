"""Layers brought up to date after new captures, without building them again.

New captures change their own cases. Beyond those, they can change the mart rows of cases
that share a link key with a claim that came, went or moved, and of cases whose court's
specialisation flag turned because its commonest spelling did. Only these rows are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.functions.keys import link_key
from casetrail.operators import dimensions as dims
from casetrail.operators import lifecycle as life
from casetrail.operators import mart as mart_ops
from casetrail.operators import rules, silver
from casetrail.plans.layers import Layers
from casetrail.session import stored

CASE = "numero_processo"
COURT = ["orgao_julgador_codigo", "tribunal_origem"]


def _replaced(rows: DataFrame, by: DataFrame) -> DataFrame:
    """``rows`` with the cases of ``by`` taken from there."""
    return rows.join(by.select(CASE).distinct(), CASE, "left_anti").unionByName(by)


def _turned_courts(before: DataFrame, after: DataFrame, courts: DataFrame, layers: Layers) -> DataFrame:
    """Those of ``courts`` whose specialisation flag differs between two case tables."""
    old, new = (
        dims.canonical_courts(cases.join(courts, COURT, "left_semi"), layers.model).select(
            F.col("orgao_julgador_codigo"), F.col("tribunal_sigla").alias("tribunal_origem"), F.col("eh_especializada").alias(name)
        )
        for cases, name in ((before, "was"), (after, "now"))
    )
    return old.join(new, COURT).where(~F.col("was").eqNullSafe(F.col("now"))).select(*COURT)


def with_captures(layers: Layers, captures: DataFrame) -> tuple[Layers, DataFrame]:
    """``layers`` after ``captures`` were added to their bronze, and the mart rows computed for it.

    Equal to layers built from all captures at once, in any order of loads; captures that
    are there already change nothing. The result can take further captures.
    """
    model, cases = layers.model, layers.cases
    changed = stored(silver.changed_cases(layers.cases_full, captures, model))
    cases_now = _replaced(cases, changed.select(*silver.CASE_COLUMNS))
    # Changed cases as they were and as they are: both can have held a claim or a court's name.
    moved = stored(cases.join(changed.select(CASE), CASE, "left_semi").unionByName(changed.select(*silver.CASE_COLUMNS)))

    key = link_key(F.col(CASE), model.link_positions)
    claims = mart_ops.incident_fact(moved, model).select(key.alias("chave")).distinct()
    courts = moved.where(F.col(COURT[0]).isNotNull()).select(*COURT).distinct()
    turned = _turned_courts(cases, cases_now, courts, layers)
    keyed = cases_now.withColumn("chave", key)
    affected = stored(
        changed.select(CASE)
        .unionByName(keyed.join(claims, "chave", "left_semi").select(CASE))
        .unionByName(cases_now.join(turned, COURT, "left_semi").select(CASE))
        .distinct()
    )

    events = stored(silver.silver_events(changed, carry=["data_ajuizamento"]))
    dates = life.case_dates(rules.classify_events(events, layers.rules), model)
    lifecycle = _replaced(layers.lifecycle, stored(life.lifecycle(life.case_base(changed), dates, model)))

    # The affected cases with all cases of their courts and all claims of their link keys.
    own = stored(cases_now.join(affected, CASE, "left_semi"))
    peers = cases_now.join(own.select(*COURT).distinct(), COURT, "left_semi")
    linked = keyed.join(own.select(key.alias("chave")).distinct(), "chave", "left_semi")
    rows = stored(
        mart_ops.analytic_mart(
            lifecycle.join(affected, CASE, "left_semi"), own, dims.canonical_courts(peers, model), mart_ops.incident_fact(linked, model), model
        )
    )
    after = Layers(layers.bronze.unionByName(captures.select(*layers.bronze.columns)), layers.rules, model, layers.materialize)
    after.__dict__.update(
        cases_full=_replaced(layers.cases_full, changed),
        events_with_filing=_replaced(layers.events_with_filing, events),
        lifecycle=lifecycle,
        mart=_replaced(layers.mart, rows),
    )
    return after, rows
