"""Declared columns of the published tables, and what each column means.

Tables are written in these types, with the meanings as column comments in their files, so that
every reader sees the same schema whatever catalog it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.operators.mart import MART_DDL

TABLES = {
    "silver_processos": "numero_processo string, tribunal_origem string, grau_jurisdicao string, classe_codigo int, classe_nome string,"
    " sistema_processual string, formato_processo string, data_ajuizamento date, orgao_julgador_codigo int, orgao_julgador_nome string,"
    " municipio_ibge_codigo bigint, escopo_lei_atual boolean, regime_legal string",
    "silver_fato_movimento": "numero_processo string, tribunal_origem string, classe_codigo_mov int, movimento_codigo int,"
    " movimento_nome string, precisao_data string, data_movimento date, precisao_suficiente boolean, sem_codigo boolean,"
    " complementos_txt string, qtd_ocorrencias bigint",
    "silver_marcos_processo": "numero_processo string, classe_codigo_mov bigint, categoria_evento string, regra_aplicada string,"
    " data_movimento date, movimento_codigo bigint, movimento_nome string, complementos_txt string",
    "dim_classe_processual": "sk_classe int, classe_codigo bigint, classe_nome string",
    "dim_orgao_julgador": "sk_orgao_julgador int, orgao_julgador_codigo bigint, orgao_julgador_nome string, tribunal_sigla string,"
    " municipio_ibge_codigo bigint, qtd_variantes_nome int, eh_especializada boolean",
    "dim_processo": "sk_processo bigint, numero_processo string, tribunal_sigla string, grau_jurisdicao string, classe_codigo bigint,"
    " classe_nome string, data_ajuizamento date, regime_legal string, escopo_lei_atual boolean, sk_classe int, sk_orgao_julgador int,"
    " sk_tempo_ajuizamento int",
    "fato_tramitacao": "numero_processo string, sk_processo bigint, tribunal_sigla string, classe_codigo bigint, data_inicio_processo date,"
    " data_deferimento_rj date, fonte_deferimento string, data_fim_stay date, data_homologacao_prj date, data_decretacao_falencia date,"
    " data_encerramento_processo date, data_primeira_tutela date, evento_fim date, cenario_desfecho string, ind_deferido int,"
    " ind_falencia int, ind_processo_encerrado int, dias_ate_deferimento_rj int, dias_stay_period int, dias_stay_limite_superior int,"
    " dias_ate_falencia int, dias_duracao_falencia int, dias_tramitacao_total int, ind_stay_period_excedido_180d int,"
    " data_sentenca_acordao date",
    "fato_incidentes": "numero_processo string, raiz string, origem string, classe_codigo bigint, classe_nome string,"
    " tribunal_origem string, data_ajuizamento date",
    "gold_base_analitica": MART_DDL,
}

MEANINGS = {
    "assuntos": "Subjects of the case, as captured",
    "categoria_evento": "Category of the first marking rule that matches the event",
    "cenario_desfecho": "Outcome of the case",
    "classe_codigo": "Code of the case's class",
    "classe_codigo_mov": "Code of the class of the event's case",
    "classe_nome": "Name of the case's class",
    "complementos_txt": "The event's complements as one text",
    "data_ajuizamento": "Day of filing",
    "data_carga_gold": "Time at which the row was built",
    "data_decretacao_falencia": "Day of the bankruptcy decree",
    "data_decretao_falencia": "Day of the bankruptcy decree",
    "data_deferimento_rj": "Day on which the reorganisation was granted",
    "data_encerramento": "Day on which the case was closed",
    "data_encerramento_processo": "Day on which the case was closed",
    "data_fim_stay": "Day on which the stay ended",
    "data_homologacao_plano": "Day on which the plan was confirmed",
    "data_homologacao_prj": "Day on which the plan was confirmed",
    "data_inicio_processo": "Day of filing",
    "data_movimento": "Day of the event; NULL unless known to the day",
    "data_primeira_tutela": "Day of the first urgent relief",
    "data_processamento_efetivo": "Day on which the reorganisation was granted",
    "data_sentenca_acordao": "Day of the first judgment",
    "dias_ate_convolucao": "Days from the grant to the bankruptcy decree",
    "dias_ate_deferimento_rj": "Days from filing to the grant",
    "dias_ate_falencia": "Days from filing or grant to the bankruptcy decree",
    "dias_distribuicao_processamento": "Days from filing to the grant",
    "dias_duracao_falencia": "Days from the bankruptcy decree to the end of the case",
    "dias_duracao_processo_total": "Days from filing to the end of the case",
    "dias_stay_limite_superior": "Days from the grant to the end of the case, the longest that the stay can be",
    "dias_stay_period": "Days from the grant to the end of the stay",
    "dias_tramitacao_total": "Days from filing to the end of the case",
    "eh_especializada": "The court is specialised in insolvency",
    "escopo_lei_atual": "The current insolvency law governs the case",
    "evento_fim": "Day on which the case ended",
    "fonte_deferimento": "The rule that dated the grant",
    "formato_processo": "Whether the case is kept on paper or electronically",
    "grau_jurisdicao": "Instance that hears the case",
    "ind_deferido": "1 if the reorganisation was granted",
    "ind_falencia": "1 if a bankruptcy was decreed",
    "ind_processo_encerrado": "1 if the case has ended",
    "ind_stay_period_excedido_180d": "1 if the stay took more than 180 days",
    "movimento_codigo": "Code of the event",
    "movimento_nome": "Name of the event",
    "movimentos": "Docket events of the case, as captured",
    "municipio_ibge_codigo": "Code of the court's municipality",
    "numero_processo": "Case number of 20 digits",
    "orgao_julgador_codigo": "Code of the court",
    "orgao_julgador_nome": "Name of the court",
    "origem": "Originating unit, digits 17 to 20 of the case number",
    "precisao_data": "How precisely the event is dated",
    "precisao_suficiente": "The event is dated to the day",
    "qtd_habilitacoes": "Proofs of claim linked to the case",
    "qtd_impugnacoes": "Claim objections linked to the case",
    "qtd_ocorrencias": "How often the event was recorded",
    "qtd_variantes_nome": "Spellings of the court's name",
    "raiz": "Sequential root, digits 1 to 7 of the case number",
    "regime_legal": "Insolvency law that governs the case",
    "regra_aplicada": "The first marking rule that matches the event",
    "sem_codigo": "The event has no code",
    "sistema_processual": "Case system of the court",
    "sk_classe": "Key of the class dimension",
    "sk_orgao_julgador": "Key of the court dimension",
    "sk_processo": "Key of the case dimension",
    "sk_tempo": "Key of the filing day in the calendar",
    "sk_tempo_ajuizamento": "Key of the filing day in the calendar",
    "tribunal_origem": "Tribunal that served the capture",
    "tribunal_sigla": "Tribunal of the case",
    "tutela_antes_processamento": "Urgent relief came before or with the grant",
}


def in_declared_form(df: DataFrame, table: str, notes: dict[str, str] | None = None) -> DataFrame:
    """``df`` with the table's declared columns first, in their types, and a comment on every known column.

    ``notes`` are comments that replace the usual meanings. Further columns follow as they are.
    Fails on a missing column and on a cast that could lose values.
    """
    declared = T.StructType.fromDDL(TABLES[table]).fields if table in TABLES else []
    names = {field.name for field in declared}
    if missing := names.difference(df.columns):
        raise ValueError(f"{table} lacks {sorted(missing)}")
    typed = df.to(T.StructType([*declared, *(field for field in df.schema if field.name not in names)]))
    comments = {**MEANINGS, **(notes or {})}
    return typed.select(
        *(F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c) for c in typed.columns)
    )


def contract_report(spark: SparkSession, stored: dict[str, T.StructType | None], jobs: dict[str, str]) -> DataFrame:
    """Each declared column of the tables that ``jobs`` write, beside the type and comment it is stored with.

    ``stored`` holds the schema read from each table's files, None for a missing table. ``ok`` is
    true when the types agree and the comment says something.
    """
    rows = []
    for job, table in jobs.items():
        held = {field.name: field for field in stored.get(table) or []}
        for field in T.StructType.fromDDL(TABLES[table]):
            found = held.get(field.name)
            declared, kept = field.dataType.simpleString(), found.dataType.simpleString() if found else None
            comment = found.metadata.get("comment") if found else None
            rows.append((job, field.name, declared, kept, comment, declared == kept and bool((comment or "").strip())))
    return spark.createDataFrame(
        rows, "job string, column_name string, declared_type string, stored_type string, comment string, ok boolean"
    )
