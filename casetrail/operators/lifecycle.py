"""Case lifecycle: milestone dates, grant cascade, outcome, stay interval,
phase durations and status flags, one row per case.

All per-case dates come out of one aggregation over the classified event log:
the filing date rides on every event row, so the proxy-grant window and the
discharge search are conditional minimums in the same pass instead of range
joins. The aggregate is combined map-side, so a case with a huge docket adds
one partial row per partition, not its whole history to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel

FACT_COLUMNS = [
    "numero_processo",
    "sk_processo",
    "tribunal_sigla",
    "classe_codigo",
    "data_inicio_processo",
    "data_deferimento_rj",
    "fonte_deferimento",
    "data_fim_stay",
    "data_homologacao_prj",
    "data_decretacao_falencia",
    "data_encerramento_processo",
    "data_primeira_tutela",
    "evento_fim",
    "cenario_desfecho",
    "ind_deferido",
    "ind_falencia",
    "ind_processo_encerrado",
    "dias_ate_deferimento_rj",
    "dias_stay_period",
    "dias_stay_limite_superior",
    "dias_ate_falencia",
    "dias_duracao_falencia",
    "dias_tramitacao_total",
    "ind_stay_period_excedido_180d",
    "data_sentenca_acordao",
]

# Milestone columns of the per-case pivot and the category each one reads.
PIVOT = {
    "m_proc_r9": "grant_textual",
    "m_proc_estrito": "grant_strict",
    "m_homologacao": "confirmation",
    "m_falencia": "decree",
    "m_extincao": "extinction",
    "m_encerramento": "closure",
    "m_tutela": "relief",
}


def first_date_of(category: str) -> Column:
    dated = F.col("precisao_suficiente") & (F.col("categoria_evento") == category)
    return F.min(F.when(dated, F.col("data_movimento")))


def case_dates(classified: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Per case: first date of each milestone category, proxy grant and discharge.

    ``classified`` must carry the case's filing date as ``data_ajuizamento``.
    """
    filing = F.col("data_ajuizamento")
    day = F.col("data_movimento")
    lo, hi = model.proxy_window_days
    proxy = F.min(
        F.when(
            (F.col("movimento_codigo") == model.proxy_grant_code)
            & (day >= F.date_add(filing, lo))
            & (day <= F.date_add(filing, hi)),
            day,
        )
    )
    discharge = F.min(F.when((F.col("movimento_codigo") == model.discharge_code) & (day >= filing), day))
    aggs = [first_date_of(model.categories[key]).alias(name) for name, key in PIVOT.items()]
    return classified.groupBy("numero_processo").agg(
        *aggs, proxy.alias("proxy_grant"), discharge.alias("discharge")
    )


def _nonneg(days: Column) -> Column:
    return F.when(days >= 0, days)


def case_base(cases: DataFrame) -> DataFrame:
    """The columns of the silver cases that a lifecycle starts from."""
    return cases.select("numero_processo", F.col("tribunal_origem").alias("tribunal_sigla"), "classe_codigo", "data_ajuizamento")


def lifecycle(cases: DataFrame, dates: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Resolve the lifecycle of every case from its milestone dates.

    ``cases`` holds numero_processo, tribunal_sigla, classe_codigo and
    data_ajuizamento; cases without any event still get a row.
    """
    r9, r10, proxy_src = model.grant_sources
    f = F.col("data_ajuizamento")
    grant = F.coalesce("m_proc_r9", "m_proc_estrito", "proxy_grant")
    source = (
        F.when(F.col("m_proc_r9").isNotNull(), F.lit(r9))
        .when(F.col("m_proc_estrito").isNotNull(), F.lit(r10))
        .when(F.col("proxy_grant").isNotNull(), F.lit(proxy_src))
    )
    closure = F.when(F.col("m_encerramento") >= f, F.col("m_encerramento")).otherwise(F.col("discharge"))
    cat = model.categories
    joined = cases.join(dates, "numero_processo", "left")
    step = joined.select(
        "numero_processo",
        "tribunal_sigla",
        F.col("classe_codigo").cast("bigint").alias("classe_codigo"),
        f.alias("data_inicio_processo"),
        grant.alias("data_deferimento_rj"),
        source.alias("fonte_deferimento"),
        F.col("m_homologacao").alias("data_homologacao_prj"),
        F.col("m_falencia").alias("data_decretacao_falencia"),
        F.col("m_extincao").alias("_extincao"),
        closure.alias("data_encerramento_processo"),
        F.col("m_tutela").alias("data_primeira_tutela"),
    )
    end = F.coalesce("data_homologacao_prj", "data_decretacao_falencia", "_extincao", "data_encerramento_processo")
    outcome = (
        F.when(F.col("data_homologacao_prj").isNotNull(), F.lit(cat["confirmation"]))
        .when(F.col("data_decretacao_falencia").isNotNull(), F.lit(cat["decree"]))
        .when(F.col("_extincao").isNotNull(), F.lit(cat["extinction"]))
        .when(F.col("data_encerramento_processo").isNotNull(), F.lit(cat["closure"]))
        .otherwise(F.lit(model.open_outcome))
    )
    step = step.withColumn("evento_fim", end).withColumn("cenario_desfecho", outcome).withColumn(
        "data_fim_stay", F.least("data_homologacao_prj", "data_decretacao_falencia")
    )
    grant_c = F.col("data_deferimento_rj")
    stay = _nonneg(F.datediff("data_fim_stay", grant_c))
    bound = _nonneg(F.datediff("evento_fim", grant_c))
    start = F.col("data_inicio_processo")
    return step.select(
        "numero_processo",
        "tribunal_sigla",
        "classe_codigo",
        "data_inicio_processo",
        "data_deferimento_rj",
        "fonte_deferimento",
        "data_fim_stay",
        "data_homologacao_prj",
        "data_decretacao_falencia",
        "data_encerramento_processo",
        "data_primeira_tutela",
        "evento_fim",
        "cenario_desfecho",
        grant_c.isNotNull().cast("int").alias("ind_deferido"),
        F.col("data_decretacao_falencia").isNotNull().cast("int").alias("ind_falencia"),
        F.col("evento_fim").isNotNull().cast("int").alias("ind_processo_encerrado"),
        F.datediff(grant_c, start).alias("dias_ate_deferimento_rj"),
        stay.alias("dias_stay_period"),
        bound.alias("dias_stay_limite_superior"),
        F.datediff("data_decretacao_falencia", start).alias("dias_ate_falencia"),
        F.datediff(F.coalesce("data_encerramento_processo", "_extincao"), "data_decretacao_falencia").alias(
            "dias_duracao_falencia"
        ),
        F.datediff("evento_fim", start).alias("dias_tramitacao_total"),
        F.coalesce((stay > model.stay_limit_days).cast("int"), F.lit(0)).alias("ind_stay_period_excedido_180d"),
        F.lit(None).cast("date").alias("data_sentenca_acordao"),
    )


def temporal_gate(fact: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """One-row report of the fact's blocking checks; NULL comparisons are false."""
    def n(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")

    report = fact.agg(
        n(F.col("data_encerramento_processo") < F.col("data_inicio_processo")).alias("closure_before_filing"),
        n(F.col("dias_stay_period") < 0).alias("negative_stay"),
        n(F.col("dias_stay_limite_superior") < F.col("dias_stay_period")).alias("bound_below_stay"),
        n((F.col("classe_codigo") == model.out_of_court_class) & (F.col("ind_processo_encerrado") == 1)).alias(
            "ended_out_of_court"
        ),
    )
    return report.withColumn(
        "passed",
        (F.col("closure_before_filing") == 0) & (F.col("negative_stay") == 0) & (F.col("bound_below_stay") == 0),
    )
