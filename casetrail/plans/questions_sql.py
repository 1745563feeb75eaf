"""Reference SQL (DuckDB dialect) of the analytical questions and reports.

Each constant is one complete query over the source tables, built on the
mart chain of ``casetrail.operators.gold_sql``. ``quantile_disc`` returns the
smallest value with at least the given share of values at or below it, the
percentile the questions use.
"""

from __future__ import annotations

from casetrail.operators.gold_sql import on_mart
from casetrail.operators.silver_sql import CASES, compose


def _share(part: str, whole: str, digits: int = 1) -> str:
    return f"round(CASE WHEN ({whole}) = 0 THEN NULL ELSE 100.0 * ({part}) / ({whole}) END, {digits})"


TIME_TO_GRANT = on_mart(
    """SELECT count(*) AS cohort_cases,
              count(dias_distribuicao_processamento) AS with_grant,
              count(*) FILTER (WHERE dias_distribuicao_processamento < 0) AS negative_excluded,
              count(*) FILTER (WHERE dias_distribuicao_processamento >= 0) AS n,
              min(dias_distribuicao_processamento) FILTER (WHERE dias_distribuicao_processamento >= 0)::DOUBLE AS min_days,
              round(avg(dias_distribuicao_processamento) FILTER (WHERE dias_distribuicao_processamento >= 0), 1) AS mean_days,
              round(quantile_disc(dias_distribuicao_processamento, 0.5) FILTER (WHERE dias_distribuicao_processamento >= 0), 1) AS median_days,
              round(quantile_disc(dias_distribuicao_processamento, 0.9) FILTER (WHERE dias_distribuicao_processamento >= 0), 1) AS p90_days
       FROM rj"""
)

GRANT_WINDOW_SENSITIVITY = on_mart(
    f"""SELECT count(*) AS total_with_grant,
               count(*) FILTER (WHERE d = 15) AS at_15,
               count(*) FILTER (WHERE d = 180) AS at_180,
               {_share("count(*) FILTER (WHERE d = 15)", "count(*)")} AS pct_at_15,
               {_share("count(*) FILTER (WHERE d = 180)", "count(*)")} AS pct_at_180,
               round(avg(d) FILTER (WHERE d NOT IN (15, 180)), 1) AS mean_without_edges,
               round(quantile_disc(d, 0.5) FILTER (WHERE d NOT IN (15, 180)), 1) AS median_without_edges
        FROM (SELECT dias_distribuicao_processamento AS d FROM rj WHERE dias_distribuicao_processamento IS NOT NULL)"""
)

STAY_DURATION = on_mart(
    f"""SELECT count(*) AS with_grant,
               count(*) FILTER (WHERE s >= 0) AS with_stay_end,
               {_share("count(*) FILTER (WHERE s >= 0 AND ind_stay_period_excedido_180d = 1)", "count(*) FILTER (WHERE s >= 0)")} AS pct_over_180,
               round(avg(s) FILTER (WHERE s >= 0), 1) AS mean_days,
               round(quantile_disc(s, 0.5) FILTER (WHERE s >= 0), 1) AS median_days,
               round(quantile_disc(s, 0.9) FILTER (WHERE s >= 0), 1) AS p90_days
        FROM (SELECT dias_stay_period AS s, ind_stay_period_excedido_180d FROM rj WHERE data_processamento_efetivo IS NOT NULL)"""
)

STAY_UPPER_BOUND = on_mart(
    f"""SELECT count(*) AS n, round(avg(b), 1) AS mean_days, round(quantile_disc(b, 0.5), 1) AS median_days,
               round(quantile_disc(b, 0.9), 1) AS p90_days,
               {_share("count(*) FILTER (WHERE b > 180)", "count(*)")} AS pct_over_180
        FROM (SELECT dias_stay_limite_superior AS b FROM rj WHERE dias_stay_limite_superior IS NOT NULL)"""
)

BANKRUPTCY_COVERAGE = on_mart(
    """SELECT count(*) AS total,
              count(*) FILTER (WHERE data_decretao_falencia IS NOT NULL) AS with_decree,
              count(*) FILTER (WHERE data_decretao_falencia IS NOT NULL AND dias_duracao_falencia >= 0) AS measurable
       FROM mart WHERE classe_codigo = 108"""
)

BANKRUPTCY_BY_REGIME = on_mart(
    """SELECT CASE WHEN escopo_lei_atual THEN 'Lei 11.101/2005' ELSE 'Lei 7.661/1945 (legado)' END AS regime,
              count(*) AS n, round(avg(dias_duracao_falencia), 1) AS mean_days,
              round(quantile_disc(dias_duracao_falencia, 0.5), 1) AS median_days,
              round(quantile_disc(dias_duracao_falencia, 0.25), 1) AS p25_days,
              round(quantile_disc(dias_duracao_falencia, 0.9), 1) AS p90_days
       FROM mart WHERE classe_codigo = 108 AND data_decretao_falencia IS NOT NULL AND dias_duracao_falencia >= 0
       GROUP BY 1 ORDER BY n DESC, regime"""
)

COMPARE_COURTS = on_mart(
    f"""SELECT eh_especializada, count(*) AS total, count(g) AS with_grant,
               {_share("count(g)", "count(*)")} AS pct_with_grant,
               round(quantile_disc(g, 0.25) FILTER (WHERE g >= 0), 1) AS p25_grant,
               round(quantile_disc(g, 0.5) FILTER (WHERE g >= 0), 1) AS median_grant,
               round(quantile_disc(g, 0.9) FILTER (WHERE g >= 0), 1) AS p90_grant,
               round(avg(g) FILTER (WHERE g >= 0), 1) AS mean_grant,
               count(t) AS n_total, round(quantile_disc(t, 0.5), 1) AS median_total,
               round(quantile_disc(t, 0.9), 1) AS p90_total, round(avg(t), 1) AS mean_total
        FROM (SELECT eh_especializada, dias_distribuicao_processamento AS g, dias_duracao_processo_total AS t FROM rj)
        GROUP BY eh_especializada ORDER BY eh_especializada DESC NULLS LAST"""
)

# Pairwise by definition: every (specialised, generic) pair is compared.
COURT_RANK_EFFECT = on_mart(
    """SELECT m.metric, COALESCE(p.pairs, 0) AS pairs, p.p AS p_specialised_lower, round(abs(p.p - 0.5), 3) AS effect
       FROM (VALUES ('dias_distribuicao_processamento', 1), ('dias_duracao_processo_total', 2)) m(metric, pos)
       LEFT JOIN (
           SELECT a.metric, count(*) AS pairs,
                  round(sum(CASE WHEN a.v < b.v THEN 1.0 WHEN a.v = b.v THEN 0.5 ELSE 0.0 END) / count(*), 3) AS p
           FROM (SELECT 'dias_distribuicao_processamento' AS metric, dias_distribuicao_processamento AS v, eh_especializada FROM rj
                 UNION ALL SELECT 'dias_duracao_processo_total', dias_duracao_processo_total, eh_especializada FROM rj) a
           JOIN (SELECT 'dias_distribuicao_processamento' AS metric, dias_distribuicao_processamento AS v, eh_especializada FROM rj
                 UNION ALL SELECT 'dias_duracao_processo_total', dias_duracao_processo_total, eh_especializada FROM rj) b
             ON a.metric = b.metric
           WHERE a.eh_especializada AND NOT b.eh_especializada AND a.v >= 0 AND b.v >= 0
           GROUP BY a.metric) p ON p.metric = m.metric
       ORDER BY m.pos"""
)

DURATION_BY_OUTCOME = on_mart(
    """SELECT cenario_desfecho, count(*) AS n, round(quantile_disc(dias_duracao_processo_total, 0.5), 1) AS median_total,
              round(quantile_disc(dias_stay_period, 0.5), 1) AS median_stay
       FROM rj WHERE dias_duracao_processo_total >= 0
       GROUP BY cenario_desfecho ORDER BY n DESC, cenario_desfecho"""
)

CONVERSION_RATE = on_mart(
    f"""SELECT count(*) AS total,
               count(*) FILTER (WHERE data_processamento_efetivo IS NOT NULL) AS granted,
               count(*) FILTER (WHERE data_decretao_falencia IS NOT NULL) AS converted,
               {_share("count(*) FILTER (WHERE data_decretao_falencia IS NOT NULL)", "count(*)", 2)} AS gross_rate_pct,
               {_share("count(*) FILTER (WHERE data_decretao_falencia IS NOT NULL AND data_processamento_efetivo IS NOT NULL)",
                       "count(*) FILTER (WHERE data_processamento_efetivo IS NOT NULL)", 2)} AS conditional_rate_pct,
               round(quantile_disc(dias_ate_convolucao, 0.5) FILTER (WHERE data_decretao_falencia IS NOT NULL), 1) AS median_days_to_decree,
               round(avg(dias_ate_convolucao) FILTER (WHERE data_decretao_falencia IS NOT NULL), 1) AS mean_days_to_decree,
               {_share("count(*) FILTER (WHERE data_decretao_falencia IS NOT NULL AND data_processamento_efetivo IS NULL)",
                       "count(*) FILTER (WHERE data_decretao_falencia IS NOT NULL)")} AS pct_converted_without_grant
        FROM rj"""
)

_RE = "(SELECT * FROM mart WHERE classe_codigo = 128 AND escopo_lei_atual)"

OUTCOME_BOARD = on_mart(
    f"""SELECT count(*) AS total,
               count(*) FILTER (WHERE data_homologacao_plano IS NOT NULL) AS confirmed,
               count(*) FILTER (WHERE data_decretao_falencia IS NOT NULL) AS converted,
               count(*) FILTER (WHERE data_decretao_falencia IS NULL AND data_encerramento IS NOT NULL) AS closed_without_decree,
               count(*) FILTER (WHERE data_decretao_falencia IS NULL AND data_encerramento IS NULL) AS open,
               {_share("count(*) FILTER (WHERE data_decretao_falencia IS NOT NULL)", "count(*)")} AS pct_converted,
               {_share("count(*) FILTER (WHERE data_decretao_falencia IS NULL AND data_encerramento IS NOT NULL)", "count(*)")} AS pct_closed,
               {_share("count(*) FILTER (WHERE data_decretao_falencia IS NULL AND data_encerramento IS NULL)", "count(*)")} AS pct_open,
               round(quantile_disc(DATE '2026-09-01' - data_ajuizamento, 0.5)
                     FILTER (WHERE data_decretao_falencia IS NULL AND data_encerramento IS NULL), 1) AS median_open_age_days
        FROM {_RE}"""
)

OUTCOME_OBJECTIONS = on_mart(
    f"""SELECT cenario_desfecho, count(*) AS n, round(quantile_disc(dias_duracao_processo_total, 0.5), 1) AS median_total,
               round(avg(qtd_impugnacoes), 1) AS mean_objections, count(*) FILTER (WHERE qtd_impugnacoes > 0) AS with_objections
        FROM {_RE} GROUP BY cenario_desfecho ORDER BY n DESC, cenario_desfecho"""
)

STAY_COHERENCE = on_mart(
    f"SELECT count(*) AS total, count(*) FILTER (WHERE data_fim_stay IS NOT NULL) AS with_stay_end FROM {_RE}"
)

_DIRECT = """(SELECT r.*, COALESCE(k.direct, 0) AS direct FROM rj r LEFT JOIN
              (SELECT raiz, origem, count(*) AS direct FROM mart WHERE classe_codigo IN (111, 114, 38) GROUP BY 1, 2) k
              USING (raiz, origem))"""

INCIDENT_INCIDENCE = on_mart(
    f"""SELECT count(*) AS total, sum(qtd_habilitacoes) AS claims_by_counter, sum(qtd_impugnacoes) AS objections_by_counter,
               sum(direct) AS incidents_direct,
               round(CASE WHEN count(*) = 0 THEN NULL ELSE sum(direct) / count(*) END, 2) AS mean_direct,
               round(quantile_disc(direct, 0.5), 1) AS median_direct, round(quantile_disc(direct, 0.9), 1) AS p90_direct,
               {_share("count(*) FILTER (WHERE direct > 0)", "count(*)")} AS pct_with_incident,
               max(direct) AS max_direct
        FROM {_DIRECT}"""
)

INCIDENT_CONTRAST = on_mart(
    f"""SELECT CASE WHEN direct > 0 THEN 'com incidente' ELSE 'sem incidente' END AS grupo, count(*) AS cases,
               count(dias_distribuicao_processamento) AS with_grant,
               round(quantile_disc(dias_distribuicao_processamento, 0.5), 1) AS median_grant,
               count(dias_duracao_processo_total) AS with_end,
               round(quantile_disc(dias_duracao_processo_total, 0.5), 1) AS median_total
        FROM {_DIRECT} GROUP BY 1 ORDER BY 1"""
)

RELIEF_IN_CASE = on_mart(
    f"""SELECT count(*) AS total, count(data_primeira_tutela) AS with_relief,
               {_share("count(data_primeira_tutela)", "count(*)")} AS pct_with_relief,
               count(*) FILTER (WHERE data_primeira_tutela = data_ajuizamento) AS relief_on_filing_day,
               round(quantile_disc(data_primeira_tutela - data_ajuizamento, 0.5), 1) AS median_lag_days,
               count(*) FILTER (WHERE data_primeira_tutela IS NOT NULL AND data_processamento_efetivo IS NULL) AS relief_without_grant
        FROM rj"""
)

RELIEF_STANDALONE = on_mart(
    """SELECT (SELECT count(*) FROM mart WHERE classe_codigo IN (12134, 12084)) AS total_relief,
              count(p.numero_processo) AS linked_pairs,
              count(*) FILTER (WHERE c.data_ajuizamento <= p.data_ajuizamento) AS filed_first
       FROM (SELECT * FROM mart WHERE classe_codigo IN (12134, 12084)) c
       JOIN rj p USING (raiz, origem)"""
)

APPEAL_WINDOWS = on_mart(
    """SELECT (SELECT count(*) FROM rj) AS total_rj,
              (SELECT count(*) FROM rj WHERE data_processamento_efetivo IS NOT NULL) AS rj_with_grant,
              (SELECT count(*) FROM rj WHERE data_processamento_efetivo IS NULL) AS rj_without_grant,
              (SELECT count(*) FROM mart WHERE classe_codigo = 202) AS total_appeals,
              count(p.numero_processo) AS linked_pairs,
              count(*) FILTER (WHERE p.data_processamento_efetivo IS NOT NULL AND a.data_ajuizamento >= p.data_ajuizamento
                               AND a.data_ajuizamento <= p.data_processamento_efetivo + 90) AS window_a,
              count(*) FILTER (WHERE p.data_processamento_efetivo IS NULL AND a.data_ajuizamento > p.data_ajuizamento) AS window_b
       FROM (SELECT * FROM mart WHERE classe_codigo = 202) a JOIN rj p USING (raiz, origem)"""
)

LINK_DIAGNOSTICS = on_mart(
    """SELECT count(*) AS total_appeals,
              count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rj WHERE rj.raiz = a.raiz)) AS same_root,
              count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rj WHERE rj.origem = a.origem)) AS same_origin,
              count(DISTINCT a.origem) AS distinct_origins_appeals,
              (SELECT count(DISTINCT origem) FROM rj) AS distinct_origins_rj
       FROM (SELECT * FROM mart WHERE classe_codigo = 202) a"""
)

GOLD_REGRESSION_GATE = on_mart(
    f"""SELECT b.metrica, v.valor, b.esperado, b.fonte_esperado, round(v.valor - b.esperado, 2) AS desvio
        FROM metric_baseline b LEFT JOIN (
            SELECT * FROM (VALUES
                ('qtd_rj_lei_atual', (SELECT count(*) FROM rj)::DOUBLE),
                ('qtd_falencias', (SELECT count(*) FROM mart WHERE classe_codigo = 108)::DOUBLE),
                ('qtd_re_lei_atual', (SELECT count(*) FROM mart WHERE classe_codigo = 128 AND escopo_lei_atual)::DOUBLE),
                ('mediana_dias_deferimento', (SELECT quantile_disc(dias_distribuicao_processamento, 0.5) FROM rj)::DOUBLE),
                ('qtd_rj_com_deferimento', (SELECT count(*) FROM rj WHERE data_processamento_efetivo IS NOT NULL)::DOUBLE),
                ('qtd_convolacoes', (SELECT count(*) FROM rj WHERE data_decretao_falencia IS NOT NULL)::DOUBLE),
                ('taxa_convolacao_pct', (SELECT {_share("count(*) FILTER (WHERE data_decretao_falencia IS NOT NULL)", "count(*)")} FROM rj)::DOUBLE),
                ('qtd_rj_com_tutela', (SELECT count(*) FROM rj WHERE data_primeira_tutela IS NOT NULL)::DOUBLE),
                ('qtd_homologacoes_rj', (SELECT count(*) FROM rj WHERE data_homologacao_plano IS NOT NULL)::DOUBLE),
                ('qtd_re_encerradas', (SELECT count(*) FROM mart WHERE classe_codigo = 128 AND escopo_lei_atual AND data_encerramento IS NOT NULL)::DOUBLE)
            ) t(metrica, valor)) v USING (metrica)
        ORDER BY b.metrica"""
)

# Reports ------------------------------------------------------------------

FILING_TREND_MONTHLY = on_mart(
    """SELECT strftime(data_ajuizamento, '%Y-%m') AS ano_mes, classe_codigo, count(*) AS filed,
              count(data_processamento_efetivo) AS granted, count(data_decretao_falencia) AS decreed
       FROM mart WHERE classe_codigo IN (129, 108, 128) AND data_ajuizamento BETWEEN DATE '1995-01-01' AND DATE '2027-12-31'
       GROUP BY ALL ORDER BY 1, 2"""
)

GRANT_SOURCE_BREAKDOWN = on_mart(
    f"""SELECT fonte_deferimento, count(*) AS n, count(*) FILTER (WHERE dias_distribuicao_processamento < 0) AS negatives,
               round(quantile_disc(dias_distribuicao_processamento, 0.5), 1) AS median_days,
               round(quantile_disc(dias_distribuicao_processamento, 0.9), 1) AS p90_days,
               {_share("count(*)", "(SELECT count(*) FROM rj WHERE fonte_deferimento IS NOT NULL)")} AS pct_of_granted
        FROM rj WHERE fonte_deferimento IS NOT NULL GROUP BY 1 ORDER BY n DESC, 1"""
)

MILESTONE_ORDER_ANOMALIES = on_mart(
    """SELECT * FROM (
           SELECT numero_processo, classe_codigo,
                  COALESCE(data_deferimento_rj < data_inicio_processo, FALSE) AS grant_before_filing,
                  COALESCE(data_decretacao_falencia < data_deferimento_rj, FALSE) AS decree_before_grant,
                  COALESCE(data_homologacao_prj < data_deferimento_rj, FALSE) AS confirmation_before_grant,
                  COALESCE(data_primeira_tutela < data_inicio_processo, FALSE) AS relief_before_filing,
                  COALESCE(evento_fim < data_inicio_processo, FALSE) AS end_before_filing
           FROM lifecycle)
       WHERE grant_before_filing OR decree_before_grant OR confirmation_before_grant OR relief_before_filing OR end_before_filing"""
)

EVENT_CODE_PROFILE = on_mart(
    f"""SELECT movimento_codigo, sum(qtd_ocorrencias) AS occurrences, count(DISTINCT numero_processo) AS cases,
               {_share("sum(qtd_ocorrencias) FILTER (WHERE precisao_suficiente)", "sum(qtd_ocorrencias)")} AS pct_dated,
               count(DISTINCT movimento_nome) AS n_names, min(data_movimento) AS first_date, max(data_movimento) AS last_date
        FROM silver_events WHERE movimento_codigo IS NOT NULL GROUP BY 1 ORDER BY occurrences DESC, 1"""
)

SUBJECT_COOCCURRENCE = on_mart(
    """SELECT a.assunto_codigo AS code_a, b.assunto_codigo AS code_b, count(DISTINCT a.numero_processo) AS cases
       FROM (SELECT DISTINCT numero_processo, assunto_codigo FROM case_subjects WHERE assunto_codigo IS NOT NULL) a
       JOIN (SELECT DISTINCT numero_processo, assunto_codigo FROM case_subjects WHERE assunto_codigo IS NOT NULL) b
         ON a.numero_processo = b.numero_processo AND a.assunto_codigo < b.assunto_codigo
       GROUP BY 1, 2 ORDER BY cases DESC, 1, 2"""
)

COURT_NAME_VARIANTS = on_mart(
    """SELECT s.orgao_julgador_codigo, s.tribunal_origem AS tribunal_sigla, s.orgao_julgador_nome, s.n AS cases,
              COALESCE(s.orgao_julgador_nome = k.orgao_julgador_nome, FALSE) AS is_canonical
       FROM court_spellings s LEFT JOIN court_canon k
         ON k.orgao_julgador_codigo = s.orgao_julgador_codigo AND k.tribunal_sigla = s.tribunal_origem"""
)

REGIME_COMPARISON = on_mart(
    """SELECT classe_codigo, CASE WHEN escopo_lei_atual THEN 'Lei 11.101/2005' ELSE 'Lei 7.661/1945 (legado)' END AS regime,
              count(*) AS cases, count(dias_duracao_processo_total) AS ended, count(data_decretao_falencia) AS decreed,
              round(quantile_disc(dias_duracao_processo_total, 0.5), 1) AS median_total
       FROM mart WHERE classe_codigo IN (129, 108, 128) GROUP BY 1, 2 ORDER BY 1, 2"""
)

CASE_FAMILY_ROLLUP = on_mart(
    """SELECT p.numero_processo, p.classe_codigo,
              count(c.numero_processo) FILTER (WHERE c.classe_codigo = 111) AS claims,
              count(c.numero_processo) FILTER (WHERE c.classe_codigo = 114) AS objections,
              count(c.numero_processo) FILTER (WHERE c.classe_codigo = 38) AS legacy_claims,
              count(c.numero_processo) FILTER (WHERE c.classe_codigo IN (12134, 12084)) AS relief,
              count(c.numero_processo) FILTER (WHERE c.classe_codigo = 202) AS appeals
       FROM (SELECT * FROM mart WHERE classe_codigo IN (129, 108, 128)) p
       LEFT JOIN (SELECT * FROM mart WHERE classe_codigo IN (111, 114, 38, 12134, 12084, 202)) c USING (raiz, origem)
       GROUP BY 1, 2"""
)

APPEAL_RATE_BY_TRIBUNAL = on_mart(
    f"""SELECT tribunal_sigla, count(*) AS cases, count(*) FILTER (WHERE appeals > 0) AS with_appeal,
               {_share("count(*) FILTER (WHERE appeals > 0)", "count(*)")} AS pct_with_appeal,
               COALESCE(sum(appeals), 0) AS appeal_pairs
        FROM (SELECT r.tribunal_sigla, COALESCE(a.appeals, 0) AS appeals FROM rj r LEFT JOIN
              (SELECT raiz, origem, count(*) AS appeals FROM mart WHERE classe_codigo = 202 GROUP BY 1, 2) a USING (raiz, origem))
        GROUP BY 1 ORDER BY 1"""
)

OPEN_CASE_AGING = on_mart(
    """SELECT classe_codigo,
              CASE WHEN age < 365 THEN '<1y' WHEN age <= 729 THEN '1-2y' WHEN age <= 1825 THEN '2-5y' ELSE '5y+' END AS bucket,
              count(*) AS cases, min(data_ajuizamento) AS oldest_filing
       FROM (SELECT *, DATE '2026-09-01' - data_ajuizamento AS age FROM mart
             WHERE classe_codigo IN (129, 108, 128) AND cenario_desfecho = 'ativo' AND data_ajuizamento IS NOT NULL)
       GROUP BY 1, 2 ORDER BY 1, 2"""
)

EVENT_GAP_STATS = on_mart(
    """SELECT numero_processo, count(*) AS n_dates, min(d) AS first_date, max(d) AS last_date,
              max(d) - min(d) AS span_days, max(gap) AS max_gap_days
       FROM (SELECT numero_processo, d, d - lag(d) OVER (PARTITION BY numero_processo ORDER BY d) AS gap
             FROM (SELECT DISTINCT numero_processo, data_movimento AS d FROM silver_events WHERE precisao_suficiente))
       GROUP BY 1"""
)

DORMANT_CASES = on_mart(
    """SELECT * FROM (
           SELECT m.numero_processo, m.classe_codigo, e.last_event_date, DATE '2026-09-01' - e.last_event_date AS days_idle
           FROM mart m LEFT JOIN (SELECT numero_processo, max(data_movimento) AS last_event_date FROM silver_events
                                  WHERE precisao_suficiente GROUP BY 1) e USING (numero_processo)
           WHERE m.classe_codigo IN (129, 108, 128) AND m.cenario_desfecho = 'ativo')
       WHERE last_event_date IS NULL OR days_idle > 730"""
)

DATE_PRECISION_PROFILE = on_mart(
    f"""SELECT tribunal_origem, precisao_data, sum(qtd_ocorrencias) AS occurrences,
               {_share("sum(qtd_ocorrencias)", "sum(sum(qtd_ocorrencias)) OVER (PARTITION BY tribunal_origem)")} AS pct
        FROM silver_events e
        WHERE EXISTS (SELECT 1 FROM silver_cases c WHERE c.numero_processo = e.numero_processo
                      AND len(json_extract(c.doc, '$.movimentos[*]')) > 0)
        GROUP BY 1, 2 ORDER BY 1, 2"""
)

TRIBUNAL_FRESHNESS = on_mart(
    """SELECT c.tribunal_origem, count(*) AS cases,
              (SELECT max(ingestion_timestamp) FROM bronze_captures b WHERE b.tribunal_origem = c.tribunal_origem) AS last_load,
              max(c.data_ajuizamento) AS latest_filing,
              (SELECT max(data_movimento) FROM silver_events e WHERE e.tribunal_origem = c.tribunal_origem AND e.precisao_suficiente) AS latest_event
       FROM silver_cases c GROUP BY 1 ORDER BY 1"""
)

STAY_EXCEEDANCE_BY_TRIBUNAL = on_mart(
    f"""SELECT tribunal_sigla, count(*) AS with_stay, count(*) FILTER (WHERE dias_stay_period > 180) AS over_180,
               {_share("count(*) FILTER (WHERE dias_stay_period > 180)", "count(*)")} AS pct_over_180,
               round(quantile_disc(dias_stay_period, 0.5), 1) AS median_stay
        FROM rj WHERE dias_stay_period >= 0 GROUP BY 1 ORDER BY 1"""
)

TRIBUNAL_SCORECARD = on_mart(
    f"""SELECT tribunal_sigla, count(*) AS cases, count(data_processamento_efetivo) AS with_grant,
               round(quantile_disc(dias_distribuicao_processamento, 0.5) FILTER (WHERE dias_distribuicao_processamento >= 0), 1) AS median_grant,
               count(data_decretao_falencia) AS converted,
               {_share("count(data_decretao_falencia)", "count(*)")} AS pct_converted,
               round(quantile_disc(dias_duracao_processo_total, 0.5), 1) AS median_total
        FROM rj GROUP BY 1 ORDER BY cases DESC, 1"""
)

COURT_SCORECARD = on_mart(
    """SELECT d.sk_orgao_julgador, d.orgao_julgador_nome, d.tribunal_sigla, d.eh_especializada,
              count(*) FILTER (WHERE m.classe_codigo = 129 AND m.escopo_lei_atual) AS rj_cases,
              count(*) FILTER (WHERE m.classe_codigo = 108) AS bankruptcy_cases,
              count(*) FILTER (WHERE m.classe_codigo = 129 AND m.escopo_lei_atual AND m.data_processamento_efetivo IS NOT NULL) AS rj_granted,
              round(quantile_disc(m.dias_distribuicao_processamento, 0.5)
                    FILTER (WHERE m.classe_codigo = 129 AND m.escopo_lei_atual AND m.dias_distribuicao_processamento >= 0), 1) AS median_grant,
              count(m.data_decretao_falencia) AS decrees,
              COALESCE(sum(m.qtd_habilitacoes), 0) AS claims
       FROM (SELECT *, row_number() OVER (ORDER BY orgao_julgador_codigo, tribunal_sigla)::INTEGER AS sk_orgao_julgador FROM court_canon) d
       JOIN mart m ON m.court_code = d.orgao_julgador_codigo AND m.tribunal_sigla = d.tribunal_sigla
       WHERE m.classe_codigo IN (129, 108)
       GROUP BY 1, 2, 3, 4 ORDER BY 1"""
)

GRANT_SURVIVAL_CURVE = on_mart(
    """SELECT t AS day, at_risk, events,
              exp(sum(ln(1.0 - events / at_risk)) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS survival
       FROM (SELECT t, events, sum(n) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk
             FROM (SELECT t, count(*) FILTER (WHERE ev) AS events, count(*) AS n
                   FROM (SELECT CASE WHEN dias_distribuicao_processamento IS NOT NULL THEN dias_distribuicao_processamento
                                     ELSE DATE '2026-09-01' - data_ajuizamento END AS t,
                                dias_distribuicao_processamento IS NOT NULL AS ev
                         FROM rj WHERE data_ajuizamento IS NOT NULL AND NOT COALESCE(dias_distribuicao_processamento < 0, FALSE))
                   WHERE t >= 0 GROUP BY t))
       WHERE events > 0 ORDER BY t"""
)

CASE_TIMELINE = on_mart(
    """SELECT numero_processo,
              list(struct_pack(data_movimento := data_movimento, categoria_evento := categoria_evento)
                   ORDER BY data_movimento, categoria_evento) AS timeline,
              count(*)::INTEGER AS n_milestones, min(data_movimento) AS first_date, max(data_movimento) AS last_date
       FROM (SELECT DISTINCT numero_processo, data_movimento, categoria_evento FROM milestones)
       GROUP BY numero_processo"""
)

_RECAPTURE_CHAIN = """
ranked AS (
           SELECT *, row_number() OVER (PARTITION BY numero_processo
                                        ORDER BY ingestion_timestamp DESC, doc_id DESC NULLS LAST, raw_payload DESC) AS rn
           FROM valid_captures),
       pair AS (
           SELECT l.numero_processo, l.doc AS ldoc, p.doc AS pdoc, l.ingestion_timestamp = p.ingestion_timestamp AS same_load,
                  l.raw_payload = p.raw_payload AS identical
           FROM ranked l JOIN ranked p ON l.numero_processo = p.numero_processo AND l.rn = 1 AND p.rn = 2),
       ev AS (
           SELECT numero_processo, side, json_extract_string(e, '$.codigo') AS c, json_extract_string(e, '$.nome') AS n,
                  json_extract_string(e, '$.dataHora') AS d
           FROM (SELECT numero_processo, 'L' AS side, UNNEST(json_extract(ldoc, '$.movimentos[*]')) AS e FROM pair
                 UNION ALL
                 SELECT numero_processo, 'P', UNNEST(json_extract(pdoc, '$.movimentos[*]')) FROM pair)),
       diff AS (
           SELECT numero_processo, sum(greatest(l - p, 0)) AS added, sum(greatest(p - l, 0)) AS removed
           FROM (SELECT numero_processo, c, n, d, count(*) FILTER (WHERE side = 'L') AS l, count(*) FILTER (WHERE side = 'P') AS p
                 FROM ev GROUP BY ALL)
           GROUP BY 1)
"""

RECAPTURE_CHANGES = compose(
    """SELECT pair.numero_processo, COALESCE(diff.added, 0) AS events_added, COALESCE(diff.removed, 0) AS events_removed,
              same_load,
              (CASE WHEN json_type(ldoc, '$.classe.codigo') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(ldoc, '$.classe.codigo') AS INTEGER) END)
                IS DISTINCT FROM
              (CASE WHEN json_type(pdoc, '$.classe.codigo') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(pdoc, '$.classe.codigo') AS INTEGER) END)
                AS class_changed,
              (CASE WHEN json_type(ldoc, '$.orgaoJulgador.codigo') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(ldoc, '$.orgaoJulgador.codigo') AS INTEGER) END)
                IS DISTINCT FROM
              (CASE WHEN json_type(pdoc, '$.orgaoJulgador.codigo') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(pdoc, '$.orgaoJulgador.codigo') AS INTEGER) END)
                AS court_changed,
              identical
       FROM pair LEFT JOIN diff USING (numero_processo)""",
    CASES,
    _RECAPTURE_CHAIN,
)

TRIBUNAL_COVERAGE = compose(
    """SELECT COALESCE(t.sigla, b.tribunal_origem) AS tribunal_origem, t.nome, t.regiao, t.ativo_na_coleta,
              t.sigla IS NOT NULL AS in_catalog, COALESCE(b.bronze_rows, 0) AS bronze_rows, COALESCE(c.cases, 0) AS cases,
              b.first_load, b.last_load, COALESCE(t.ativo_na_coleta, FALSE) AND b.bronze_rows IS NULL AS missing_collection
       FROM tribunal_catalog t
       FULL JOIN (SELECT tribunal_origem, count(*) AS bronze_rows, min(ingestion_timestamp) AS first_load,
                         max(ingestion_timestamp) AS last_load FROM bronze_captures GROUP BY 1) b ON b.tribunal_origem = t.sigla
       LEFT JOIN (SELECT tribunal_origem, count(*) AS cases FROM silver_cases GROUP BY 1) c
              ON c.tribunal_origem = COALESCE(t.sigla, b.tribunal_origem)
       ORDER BY 1""",
    CASES,
)

CASE_NUMBER_TRIBUNAL_CHECK = compose(
    """SELECT c.numero_processo, c.tribunal_origem, c.classe_codigo, substr(c.numero_processo, 15, 2) AS number_code,
              t.codigo_tr AS expected_code
       FROM silver_cases c LEFT JOIN tribunal_catalog t ON t.sigla = c.tribunal_origem
       WHERE t.codigo_tr IS NULL OR TRY_CAST(substr(c.numero_processo, 15, 2) AS INTEGER) IS DISTINCT FROM t.codigo_tr""",
    CASES,
)

PLAN_CONFIRMATION_TIME = on_mart(
    """SELECT tribunal_sigla, count(*) AS confirmed, count(*) FILTER (WHERE lag < 0) AS negatives,
              round(quantile_disc(lag, 0.5) FILTER (WHERE lag >= 0), 1) AS median_days,
              round(quantile_disc(lag, 0.9) FILTER (WHERE lag >= 0), 1) AS p90_days,
              round(avg(lag) FILTER (WHERE lag >= 0), 1) AS mean_days
       FROM (SELECT tribunal_sigla, data_homologacao_plano - data_processamento_efetivo AS lag FROM rj
             WHERE data_homologacao_plano IS NOT NULL AND data_processamento_efetivo IS NOT NULL)
       GROUP BY 1 ORDER BY 1"""
)

COURT_MONTHLY_WORKLOAD = on_mart(
    """SELECT sk_orgao_julgador, strftime(d, '%Y-%m') AS ano_mes,
              count(*) FILTER (WHERE kind = 'filed') AS filed, count(*) FILTER (WHERE kind = 'granted') AS granted,
              count(*) FILTER (WHERE kind = 'decreed') AS decreed, count(*) FILTER (WHERE kind = 'closed') AS closed
       FROM (
           SELECT k.sk_orgao_julgador, u.kind, u.d
           FROM mart m
           JOIN (SELECT *, row_number() OVER (ORDER BY orgao_julgador_codigo, tribunal_sigla)::INTEGER AS sk_orgao_julgador
                 FROM court_canon) k ON k.orgao_julgador_codigo = m.court_code AND k.tribunal_sigla = m.tribunal_sigla
           CROSS JOIN LATERAL (VALUES ('filed', m.data_ajuizamento), ('granted', m.data_processamento_efetivo),
                                      ('decreed', m.data_decretao_falencia), ('closed', m.data_encerramento)) u(kind, d)
           WHERE m.classe_codigo IN (129, 108, 128) AND u.d IS NOT NULL)
       GROUP BY 1, 2 ORDER BY 1, 2"""
)
