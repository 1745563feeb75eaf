"""Reference SQL (DuckDB dialect) of the gold layer: courts, lifecycle,
incidents and the analytic mart, on top of the silver chains."""

from __future__ import annotations

from casetrail.operators.silver_sql import CASES, CLASSIFIED, EVENTS, compose

MART = r"""
court_spellings AS (
    SELECT orgao_julgador_codigo, tribunal_origem, orgao_julgador_nome, count(*) AS n
    FROM silver_cases WHERE orgao_julgador_codigo IS NOT NULL AND orgao_julgador_nome IS NOT NULL
    GROUP BY ALL
),
court_groups AS (
    SELECT orgao_julgador_codigo, tribunal_origem, min(municipio_ibge_codigo) AS municipio_ibge_codigo,
           count(DISTINCT orgao_julgador_nome) AS qtd_variantes_nome
    FROM silver_cases WHERE orgao_julgador_codigo IS NOT NULL
    GROUP BY ALL
),
court_best AS (
    SELECT orgao_julgador_codigo, tribunal_origem, orgao_julgador_nome FROM (
        SELECT *, row_number() OVER (PARTITION BY orgao_julgador_codigo, tribunal_origem
                                     ORDER BY n DESC, orgao_julgador_nome ASC) AS rn
        FROM court_spellings)
    WHERE rn = 1
),
court_canon AS (
    SELECT g.orgao_julgador_codigo::BIGINT AS orgao_julgador_codigo, b.orgao_julgador_nome,
           g.tribunal_origem AS tribunal_sigla, g.municipio_ibge_codigo, g.qtd_variantes_nome::INTEGER AS qtd_variantes_nome,
           CASE WHEN b.orgao_julgador_nome IS NOT NULL THEN
                contains(lower(b.orgao_julgador_nome), 'falencia') OR contains(lower(b.orgao_julgador_nome), 'empresarial')
                OR contains(lower(b.orgao_julgador_nome), 'recupera') END AS eh_especializada
    FROM court_groups g LEFT JOIN court_best b USING (orgao_julgador_codigo, tribunal_origem)
),
case_dates AS (
    SELECT numero_processo,
        min(CASE WHEN precisao_suficiente AND categoria_evento = 'processamento_rj' THEN data_movimento END) AS m_r9,
        min(CASE WHEN precisao_suficiente AND categoria_evento = 'deferimento_estrito' THEN data_movimento END) AS m_r10,
        min(CASE WHEN precisao_suficiente AND categoria_evento = 'homologacao_plano' THEN data_movimento END) AS m_hom,
        min(CASE WHEN precisao_suficiente AND categoria_evento = 'decretao_falencia' THEN data_movimento END) AS m_fal,
        min(CASE WHEN precisao_suficiente AND categoria_evento = 'extincao' THEN data_movimento END) AS m_ext,
        min(CASE WHEN precisao_suficiente AND categoria_evento = 'encerramento' THEN data_movimento END) AS m_enc,
        min(CASE WHEN precisao_suficiente AND categoria_evento = 'tutela_urgencia' THEN data_movimento END) AS m_tut,
        min(CASE WHEN movimento_codigo = 11010 AND data_movimento BETWEEN data_ajuizamento + 15 AND data_ajuizamento + 180
                 THEN data_movimento END) AS proxy,
        min(CASE WHEN movimento_codigo = 22 AND data_movimento >= data_ajuizamento THEN data_movimento END) AS discharge
    FROM classified_events
    GROUP BY numero_processo
),
lifecycle_base AS (
    SELECT c.numero_processo, c.tribunal_origem AS tribunal_sigla, c.classe_codigo::BIGINT AS classe_codigo,
           c.data_ajuizamento AS f,
           COALESCE(d.m_r9, d.m_r10, d.proxy) AS grant_d,
           CASE WHEN d.m_r9 IS NOT NULL THEN 'r9_despacho_textual' WHEN d.m_r10 IS NOT NULL THEN 'tpu12444_deferimento'
                WHEN d.proxy IS NOT NULL THEN 'proxy11010_expediente' END AS fonte,
           d.m_hom AS hom, d.m_fal AS fal, d.m_ext AS ext,
           CASE WHEN d.m_enc >= c.data_ajuizamento THEN d.m_enc ELSE d.discharge END AS closure,
           d.m_tut AS tut
    FROM silver_cases c LEFT JOIN case_dates d USING (numero_processo)
),
lifecycle_ends AS (
    SELECT *, COALESCE(hom, fal, ext, closure) AS evento_fim,
           CASE WHEN hom IS NOT NULL THEN 'homologacao_plano' WHEN fal IS NOT NULL THEN 'decretao_falencia'
                WHEN ext IS NOT NULL THEN 'extincao' WHEN closure IS NOT NULL THEN 'encerramento' ELSE 'ativo' END AS cenario,
           least(hom, fal) AS stay_end
    FROM lifecycle_base
),
lifecycle AS (
    SELECT numero_processo, tribunal_sigla, classe_codigo, f AS data_inicio_processo, grant_d AS data_deferimento_rj,
           fonte AS fonte_deferimento, stay_end AS data_fim_stay, hom AS data_homologacao_prj, fal AS data_decretacao_falencia,
           closure AS data_encerramento_processo, tut AS data_primeira_tutela, evento_fim, cenario AS cenario_desfecho,
           (grant_d IS NOT NULL)::INTEGER AS ind_deferido, (fal IS NOT NULL)::INTEGER AS ind_falencia,
           (evento_fim IS NOT NULL)::INTEGER AS ind_processo_encerrado,
           grant_d - f AS dias_ate_deferimento_rj,
           CASE WHEN stay_end - grant_d >= 0 THEN stay_end - grant_d END AS dias_stay_period,
           CASE WHEN evento_fim - grant_d >= 0 THEN evento_fim - grant_d END AS dias_stay_limite_superior,
           fal - f AS dias_ate_falencia,
           COALESCE(closure, ext) - fal AS dias_duracao_falencia,
           evento_fim - f AS dias_tramitacao_total,
           CASE WHEN stay_end - grant_d > 180 THEN 1 ELSE 0 END AS ind_stay_period_excedido_180d,
           NULL::DATE AS data_sentenca_acordao
    FROM lifecycle_ends
),
incident_fact AS (
    SELECT numero_processo, substr(numero_processo, 1, 7) AS raiz, substr(numero_processo, 17, 4) AS origem,
           classe_codigo::BIGINT AS classe_codigo, classe_nome, tribunal_origem, data_ajuizamento
    FROM silver_cases WHERE classe_codigo IN (111, 114) AND data_ajuizamento IS NOT NULL
),
incident_counts AS (
    SELECT raiz, origem, count(*) FILTER (WHERE classe_codigo = 111) AS qtd_habilitacoes,
           count(*) FILTER (WHERE classe_codigo = 114) AS qtd_impugnacoes
    FROM incident_fact GROUP BY ALL
),
mart AS (
    SELECT l.numero_processo, l.classe_codigo, c.classe_nome, c.escopo_lei_atual, k.eh_especializada, c.data_ajuizamento,
           l.data_deferimento_rj AS data_processamento_efetivo, l.fonte_deferimento,
           l.dias_ate_deferimento_rj AS dias_distribuicao_processamento, l.data_fim_stay, l.cenario_desfecho,
           l.dias_stay_period, l.dias_stay_limite_superior, l.ind_stay_period_excedido_180d,
           l.data_homologacao_prj AS data_homologacao_plano, l.data_decretacao_falencia AS data_decretao_falencia,
           l.data_decretacao_falencia - c.data_ajuizamento AS dias_ate_convolucao,
           l.data_encerramento_processo AS data_encerramento, l.dias_duracao_falencia, l.data_primeira_tutela,
           CASE WHEN l.data_primeira_tutela IS NOT NULL AND l.data_deferimento_rj IS NOT NULL
                THEN l.data_primeira_tutela <= l.data_deferimento_rj END AS tutela_antes_processamento,
           COALESCE(i.qtd_habilitacoes, 0) AS qtd_habilitacoes, COALESCE(i.qtd_impugnacoes, 0) AS qtd_impugnacoes,
           l.dias_tramitacao_total AS dias_duracao_processo_total,
           substr(l.numero_processo, 1, 7) AS raiz, substr(l.numero_processo, 17, 4) AS origem,
           c.tribunal_origem AS tribunal_sigla, c.orgao_julgador_codigo::BIGINT AS court_code
    FROM lifecycle l
    JOIN silver_cases c USING (numero_processo)
    LEFT JOIN court_canon k ON k.orgao_julgador_codigo = c.orgao_julgador_codigo AND k.tribunal_sigla = c.tribunal_origem
    LEFT JOIN incident_counts i ON i.raiz = substr(l.numero_processo, 1, 7) AND i.origem = substr(l.numero_processo, 17, 4)
),
rj AS (
    SELECT * FROM mart WHERE classe_codigo = 129 AND escopo_lei_atual
)
"""

MART_COLUMNS = (
    "numero_processo, classe_codigo, classe_nome, escopo_lei_atual, eh_especializada, data_ajuizamento, "
    "data_processamento_efetivo, fonte_deferimento, dias_distribuicao_processamento, data_fim_stay, cenario_desfecho, "
    "dias_stay_period, dias_stay_limite_superior, ind_stay_period_excedido_180d, data_homologacao_plano, "
    "data_decretao_falencia, dias_ate_convolucao, data_encerramento, dias_duracao_falencia, data_primeira_tutela, "
    "tutela_antes_processamento, qtd_habilitacoes, qtd_impugnacoes, dias_duracao_processo_total"
)


def on_mart(final: str) -> str:
    """A query over the mart chain (``mart`` and the cohort ``rj``)."""
    return compose(final, CASES, EVENTS, CLASSIFIED, MART)


BUILD_ANALYTIC_MART = on_mart(f"SELECT {MART_COLUMNS} FROM mart")

BUILD_INCIDENT_FACT = on_mart(
    "SELECT numero_processo, raiz, origem, classe_codigo, classe_nome, tribunal_origem, data_ajuizamento FROM incident_fact"
)

BUILD_LIFECYCLE_FACT_NO_KEYS = on_mart("SELECT * FROM lifecycle")

BUILD_CLASS_DIMENSION = compose(
    """SELECT row_number() OVER (ORDER BY classe_codigo, classe_nome NULLS FIRST)::INTEGER AS sk_classe,
              classe_codigo::BIGINT AS classe_codigo, classe_nome
       FROM (SELECT DISTINCT classe_codigo, classe_nome FROM silver_cases WHERE classe_codigo IS NOT NULL)""",
    CASES,
)

BUILD_COURT_DIMENSION = on_mart(
    """SELECT row_number() OVER (ORDER BY orgao_julgador_codigo, tribunal_sigla)::INTEGER AS sk_orgao_julgador,
              orgao_julgador_codigo, orgao_julgador_nome, tribunal_sigla, municipio_ibge_codigo, qtd_variantes_nome, eh_especializada
       FROM court_canon"""
)

BUILD_CASE_DIMENSION = on_mart(
    """SELECT row_number() OVER (ORDER BY c.numero_processo)::BIGINT AS sk_processo, c.numero_processo,
              c.tribunal_origem AS tribunal_sigla, c.grau_jurisdicao, c.classe_codigo::BIGINT AS classe_codigo, c.classe_nome,
              c.data_ajuizamento, c.regime_legal, c.escopo_lei_atual, k.sk_classe, d.sk_orgao_julgador,
              CASE WHEN c.data_ajuizamento BETWEEN DATE '1995-01-01' AND DATE '2027-12-31'
                   THEN (year(c.data_ajuizamento) * 10000 + month(c.data_ajuizamento) * 100 + day(c.data_ajuizamento))::INTEGER
              END AS sk_tempo_ajuizamento
       FROM silver_cases c
       LEFT JOIN (SELECT classe_codigo, min(sk) AS sk_classe FROM (
                      SELECT classe_codigo, row_number() OVER (ORDER BY classe_codigo, classe_nome NULLS FIRST)::INTEGER AS sk
                      FROM (SELECT DISTINCT classe_codigo, classe_nome FROM silver_cases WHERE classe_codigo IS NOT NULL))
                  GROUP BY 1) k ON k.classe_codigo = c.classe_codigo
       LEFT JOIN (SELECT orgao_julgador_codigo, tribunal_sigla,
                         row_number() OVER (ORDER BY orgao_julgador_codigo, tribunal_sigla)::INTEGER AS sk_orgao_julgador
                  FROM court_canon) d
              ON d.orgao_julgador_codigo = c.orgao_julgador_codigo AND d.tribunal_sigla = c.tribunal_origem"""
)

TEMPORAL_GATE_REPORT = on_mart(
    """SELECT count(*) FILTER (WHERE data_encerramento_processo < data_inicio_processo) AS closure_before_filing,
              count(*) FILTER (WHERE dias_stay_period < 0) AS negative_stay,
              count(*) FILTER (WHERE dias_stay_limite_superior < dias_stay_period) AS bound_below_stay,
              count(*) FILTER (WHERE classe_codigo = 128 AND ind_processo_encerrado = 1) AS ended_out_of_court,
              count(*) FILTER (WHERE data_encerramento_processo < data_inicio_processo) = 0
                AND count(*) FILTER (WHERE dias_stay_period < 0) = 0
                AND count(*) FILTER (WHERE dias_stay_limite_superior < dias_stay_period) = 0 AS passed
       FROM lifecycle"""
)

SILVER_QUALITY_REPORT = on_mart(
    """SELECT metrica, valor, NULL::BIGINT AS esperado FROM (VALUES
         ('bronze_rows', (SELECT count(*) FROM bronze_captures)),
         ('null_number_captures', (SELECT count(*) FROM bronze_docs WHERE doc IS NULL OR json_extract_string(doc, '$.numeroProcesso') IS NULL)),
         ('cases', (SELECT count(*) FROM silver_cases)),
         ('unparsed_filing_dates', (SELECT count(*) FROM silver_cases WHERE data_ajuizamento IS NULL)),
         ('events', (SELECT count(*) FROM silver_events)),
         ('dated_events', (SELECT count(*) FROM silver_events WHERE precisao_suficiente)),
         ('classified_events', (SELECT count(*) FROM classified_events WHERE categoria_evento IS NOT NULL)),
         ('milestones', (SELECT count(*) FROM milestones))
       ) v(metrica, valor)"""
)

BUILD_LIFECYCLE_FACT = on_mart(
    """SELECT numero_processo, row_number() OVER (ORDER BY numero_processo)::BIGINT AS sk_processo, tribunal_sigla, classe_codigo,
              data_inicio_processo, data_deferimento_rj, fonte_deferimento, data_fim_stay, data_homologacao_prj,
              data_decretacao_falencia, data_encerramento_processo, data_primeira_tutela, evento_fim, cenario_desfecho,
              ind_deferido, ind_falencia, ind_processo_encerrado, dias_ate_deferimento_rj, dias_stay_period,
              dias_stay_limite_superior, dias_ate_falencia, dias_duracao_falencia, dias_tramitacao_total,
              ind_stay_period_excedido_180d, data_sentenca_acordao
       FROM lifecycle"""
)

PUBLISH_MARKING_RULES = "SELECT regra_id, prioridade, categoria_evento, descricao, condicao_sql FROM marking_rules"
