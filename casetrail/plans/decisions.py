"""How cases end, how relief is decided, and which courts a name test misses."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.functions.stats import share
from casetrail.operators import dimensions, rules
from casetrail.plans.questions import cohort


def outcome_incidence_curve(mart: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Cumulative incidence of each outcome by days since the grant, open cases being censored.

    Cases are counted per day and outcome first; the windows run over distinct days only.
    """
    outcome, grant = F.col("cenario_desfecho"), F.col("data_processamento_efetivo")
    is_open = outcome == model.open_outcome
    days = F.when(is_open, F.datediff(F.lit(model.as_of), grant)).otherwise(F.col("dias_stay_limite_superior"))
    subjects = cohort(mart, model).where(grant.isNotNull()).select(days.cast("int").alias("day"), outcome.alias("outcome"), is_open.alias("open"))
    counts = subjects.where("day IS NOT NULL AND NOT (open AND day < 0)").groupBy("day", "outcome", "open").agg(F.count(F.lit(1)).alias("ended"))
    per_day = counts.groupBy("day").agg(F.sum("ended").alias("leave"), F.sum(F.when(~F.col("open"), F.col("ended")).otherwise(0)).alias("ends"))
    at_risk = F.sum("leave").over(Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    still_open = F.coalesce(F.product(1 - F.col("ends") / F.col("at_risk")).over(earlier), F.lit(1.0))
    risk = per_day.withColumn("at_risk", at_risk).withColumn("still_open", still_open).select("day", "at_risk", "still_open")
    so_far = Window.partitionBy("outcome").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return counts.where(~F.col("open")).join(risk, "day").select(
        "day", "outcome", "at_risk", "ended", F.sum(F.col("still_open") * F.col("ended") / F.col("at_risk")).over(so_far).alias("incidence")
    )


def relief_decision_mix(classified: DataFrame, rule_table: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Granted, denied and unstated relief events per tribunal and applied rule.

    The wording is judged by every rule of a category, whichever was applied, so ``shadowed``
    shows where an earlier rule hid the decision. A denial may quote the words of a grant.
    """
    conditions = rules.load_rules(rule_table)
    rules.check_rules(classified.sparkSession, conditions)

    def wording(kind: str) -> Column:
        own = [F.coalesce(F.expr(r["condicao_sql"]), F.lit(False)) for r in conditions if r["categoria_evento"] == model.categories[kind]]
        return reduce(or_, own, F.lit(False))

    applied = F.col("categoria_evento")
    decision = F.when(wording("relief_denied"), "denied").when(wording("relief_granted"), "granted").when(wording("relief"), "unstated")
    expected = F.when(F.col("decision") == "granted", model.categories["relief_granted"]).when(
        F.col("decision") == "denied", model.categories["relief_denied"]
    )
    return (
        classified.withColumn("decision", decision).where("decision IS NOT NULL")
        .groupBy("tribunal_origem", "decision", "regra_aplicada", applied)
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            "tribunal_origem",
            "decision",
            "regra_aplicada",
            "categoria_evento",
            F.coalesce(applied != expected, F.lit(False)).alias("shadowed"),
            "events",
            share(F.col("events"), F.sum("events").over(Window.partitionBy("tribunal_origem"))).alias("pct_of_tribunal"),
        )
    )


def specialised_court_review(courts: DataFrame, cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Courts with the name test as configured and with accents ignored, and their reorganisations."""
    filed = (
        cases.where((F.col("classe_codigo") == model.reorganisation_class) & F.col("escopo_lei_atual"))
        .groupBy(F.col("orgao_julgador_codigo").alias("code"), "tribunal_origem").agg(F.count(F.lit(1)).alias("n"))
    )
    same = (F.col("orgao_julgador_codigo") == F.col("code")) & F.col("tribunal_sigla").eqNullSafe(F.col("tribunal_origem"))
    folded = dimensions.specialised_flag(F.col("orgao_julgador_nome"), model.with_changes(ignore_accents=True))
    return courts.join(filed, same, "left").select(
        "orgao_julgador_codigo",
        "tribunal_sigla",
        "orgao_julgador_nome",
        "eh_especializada",
        folded.alias("especializada_sem_acento"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rj_cases"),
    )
