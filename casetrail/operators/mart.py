"""Child-case fact and the analytic mart every question reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.config import DEFAULT, CaseModel
from casetrail.functions.keys import link_key, link_origin, link_root

INCIDENT_COLUMNS = [
    "numero_processo",
    "raiz",
    "origem",
    "classe_codigo",
    "classe_nome",
    "tribunal_origem",
    "data_ajuizamento",
]

MART_COLUMNS = [
    "numero_processo",
    "classe_codigo",
    "classe_nome",
    "escopo_lei_atual",
    "eh_especializada",
    "data_ajuizamento",
    "data_processamento_efetivo",
    "fonte_deferimento",
    "dias_distribuicao_processamento",
    "data_fim_stay",
    "cenario_desfecho",
    "dias_stay_period",
    "dias_stay_limite_superior",
    "ind_stay_period_excedido_180d",
    "data_homologacao_plano",
    "data_decretao_falencia",
    "dias_ate_convolucao",
    "data_encerramento",
    "dias_duracao_falencia",
    "data_primeira_tutela",
    "tutela_antes_processamento",
    "qtd_habilitacoes",
    "qtd_impugnacoes",
    "dias_duracao_processo_total",
]


# Declared schema of the published mart.
MART_DDL = (
    "numero_processo string, classe_codigo bigint, classe_nome string, escopo_lei_atual boolean, "
    "eh_especializada boolean, data_ajuizamento date, data_processamento_efetivo date, fonte_deferimento string, "
    "dias_distribuicao_processamento int, data_fim_stay date, cenario_desfecho string, dias_stay_period int, "
    "dias_stay_limite_superior int, ind_stay_period_excedido_180d int, data_homologacao_plano date, "
    "data_decretao_falencia date, dias_ate_convolucao int, data_encerramento date, dias_duracao_falencia int, "
    "data_primeira_tutela date, tutela_antes_processamento boolean, qtd_habilitacoes bigint, qtd_impugnacoes bigint, "
    "dias_duracao_processo_total int"
)


def incident_fact(cases: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Proofs of claim and claim objections with a filing date and their link key."""
    number = F.col("numero_processo")
    return cases.where(
        F.col("classe_codigo").isin(model.claim_class, model.objection_class) & F.col("data_ajuizamento").isNotNull()
    ).select(
        "numero_processo",
        link_root(number).alias("raiz"),
        link_origin(number).alias("origem"),
        F.col("classe_codigo").cast("bigint").alias("classe_codigo"),
        "classe_nome",
        "tribunal_origem",
        "data_ajuizamento",
    )


def incident_counts(incidents: DataFrame, model: CaseModel = DEFAULT) -> DataFrame:
    """Claims and objections per link key of ``model``, aggregated before any join."""
    cls = F.col("classe_codigo")
    return incidents.groupBy(link_key(F.col("numero_processo"), model.link_positions).alias("chave")).agg(
        F.count_if(cls == model.claim_class).cast("bigint").alias("qtd_habilitacoes"),
        F.count_if(cls == model.objection_class).cast("bigint").alias("qtd_impugnacoes"),
    )


def analytic_mart(
    fact: DataFrame,
    cases: DataFrame,
    courts: DataFrame,
    incidents: DataFrame,
    model: CaseModel = DEFAULT,
) -> DataFrame:
    """One analytic row per lifecycle row.

    ``fact`` is the lifecycle, ``cases`` the silver cases (for scope, filing date,
    class name and court), ``courts`` the canonical courts and ``incidents`` the
    child-case fact. Every join is a left join on a key that is unique on the
    right side, so the mart keeps exactly one row per case.
    """
    case_attrs = cases.select(
        "numero_processo",
        "classe_nome",
        "escopo_lei_atual",
        "data_ajuizamento",
        F.col("orgao_julgador_codigo").cast("bigint").alias("_court"),
        F.col("tribunal_origem").alias("_trib"),
    )
    court_flag = courts.select(
        F.col("orgao_julgador_codigo").alias("_c_code"), F.col("tribunal_sigla").alias("_c_trib"), "eh_especializada"
    )
    counts = incident_counts(incidents, model)
    base = (
        fact.drop("classe_nome", "escopo_lei_atual", "data_ajuizamento")
        .join(case_attrs, "numero_processo", "left")
        .join(court_flag, (F.col("_court") == F.col("_c_code")) & (F.col("_trib") == F.col("_c_trib")), "left")
        .withColumn("chave", link_key(F.col("numero_processo"), model.link_positions))
        .join(counts, "chave", "left")
    )
    grant = F.col("data_deferimento_rj")
    relief = F.col("data_primeira_tutela")
    return base.select(
        "numero_processo",
        "classe_codigo",
        "classe_nome",
        "escopo_lei_atual",
        "eh_especializada",
        "data_ajuizamento",
        grant.alias("data_processamento_efetivo"),
        "fonte_deferimento",
        F.col("dias_ate_deferimento_rj").alias("dias_distribuicao_processamento"),
        "data_fim_stay",
        "cenario_desfecho",
        "dias_stay_period",
        "dias_stay_limite_superior",
        "ind_stay_period_excedido_180d",
        F.col("data_homologacao_prj").alias("data_homologacao_plano"),
        F.col("data_decretacao_falencia").alias("data_decretao_falencia"),
        F.datediff("data_decretacao_falencia", "data_ajuizamento").alias("dias_ate_convolucao"),
        F.col("data_encerramento_processo").alias("data_encerramento"),
        "dias_duracao_falencia",
        "data_primeira_tutela",
        F.when(relief.isNotNull() & grant.isNotNull(), relief <= grant).alias("tutela_antes_processamento"),
        F.coalesce("qtd_habilitacoes", F.lit(0)).cast("bigint").alias("qtd_habilitacoes"),
        F.coalesce("qtd_impugnacoes", F.lit(0)).cast("bigint").alias("qtd_impugnacoes"),
        F.col("dias_tramitacao_total").alias("dias_duracao_processo_total"),
    )


def row_grain(df: DataFrame, key: str = "numero_processo") -> DataFrame:
    """Rows against distinct values of ``key`` (equal when the key is a grain)."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_cases"))


def grain_report(mart: DataFrame) -> DataFrame:
    """Rows against distinct case numbers, plus the two stay invariants."""
    return mart.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("numero_processo").alias("distinct_cases"),
        F.count_if(F.col("dias_stay_period") < 0).alias("negative_stays"),
        F.count_if(F.col("dias_stay_period") > F.col("dias_stay_limite_superior")).alias("stay_above_bound"),
    )
