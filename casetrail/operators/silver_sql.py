"""Reference SQL (DuckDB dialect) of the silver layer, used to test the Spark
jobs against an independent statement of the same semantics.

``CASES``, ``EVENTS`` and ``CLASSIFIED`` are chains of common table
expressions over ``bronze_captures``; a final query is composed with
``compose``. JSON fields are read with DuckDB's JSON functions: an integer
field counts only when the JSON value is an integer, as in the typed parse.
"""

from __future__ import annotations


def compose(final: str, *chains: str) -> str:
    """``WITH`` the given CTE chains, then the final query."""
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in chains) + "\n" + final.strip()


CASES = r"""
bronze_docs AS (
    SELECT raw_payload, tribunal_origem, ingestion_timestamp,
           CASE WHEN json_valid(raw_payload) AND json_type(raw_payload) = 'OBJECT' THEN raw_payload::JSON END AS doc
    FROM bronze_captures
),
valid_captures AS (
    SELECT *, json_extract_string(doc, '$.numeroProcesso') AS numero_processo,
           json_extract_string(doc, '$.id') AS doc_id
    FROM bronze_docs
    WHERE doc IS NOT NULL AND json_extract_string(doc, '$.numeroProcesso') IS NOT NULL
),
winning_captures AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY numero_processo
            ORDER BY ingestion_timestamp DESC, doc_id DESC NULLS LAST, raw_payload DESC) AS rn
        FROM valid_captures)
    WHERE rn = 1
),
typed_cases AS (
    SELECT numero_processo, tribunal_origem, doc,
        json_extract_string(doc, '$.grau') AS grau_jurisdicao,
        CASE WHEN json_type(doc, '$.classe.codigo') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(doc, '$.classe.codigo') AS INTEGER) END AS classe_codigo,
        json_extract_string(doc, '$.classe.nome') AS classe_nome,
        json_extract_string(doc, '$.sistema.nome') AS sistema_processual,
        json_extract_string(doc, '$.formato.nome') AS formato_processo,
        COALESCE(
            TRY_STRPTIME(NULLIF(regexp_extract(json_extract_string(doc, '$.dataAjuizamento'), '^(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d')::DATE,
            TRY_STRPTIME(NULLIF(regexp_extract(json_extract_string(doc, '$.dataAjuizamento'), '^(\d{14})', 1), ''), '%Y%m%d%H%M%S')::DATE,
            TRY_STRPTIME(NULLIF(regexp_extract(json_extract_string(doc, '$.dataAjuizamento'), '^(\d{8})', 1), ''), '%Y%m%d')::DATE
        ) AS data_ajuizamento,
        CASE WHEN json_type(doc, '$.orgaoJulgador.codigo') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(doc, '$.orgaoJulgador.codigo') AS INTEGER) END AS orgao_julgador_codigo,
        json_extract_string(doc, '$.orgaoJulgador.nome') AS orgao_julgador_nome,
        CASE WHEN json_type(doc, '$.orgaoJulgador.codigoMunicipioIBGE') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(doc, '$.orgaoJulgador.codigoMunicipioIBGE') AS BIGINT) END AS municipio_ibge_codigo
    FROM winning_captures
),
silver_cases AS (
    SELECT *, data_ajuizamento >= DATE '2005-06-09' AS escopo_lei_atual,
           CASE WHEN data_ajuizamento >= DATE '2005-06-09' THEN 'Lei 11.101/2005' ELSE 'Lei 7.661/1945 (legado)' END AS regime_legal
    FROM typed_cases
),
case_subjects AS (
    SELECT numero_processo,
           CASE WHEN json_type(a, '$.codigo') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(a, '$.codigo') AS INTEGER) END AS assunto_codigo,
           json_extract_string(a, '$.nome') AS assunto_nome
    FROM (SELECT numero_processo, UNNEST(CASE WHEN len(s) = 0 THEN [NULL::JSON] ELSE s END) AS a
          FROM (SELECT numero_processo, json_extract(doc, '$.assuntos[*]') AS s FROM silver_cases))
)
"""

EVENTS = r"""
event_rows AS (
    SELECT numero_processo, tribunal_origem, classe_codigo AS classe_codigo_mov, data_ajuizamento,
           UNNEST(CASE WHEN len(evs) = 0 THEN [NULL::JSON] ELSE evs END) AS m
    FROM (SELECT *, json_extract(doc, '$.movimentos[*]') AS evs FROM silver_cases)
),
event_fields AS (
    SELECT numero_processo, tribunal_origem, classe_codigo_mov, data_ajuizamento,
        CASE WHEN json_type(m, '$.codigo') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract_string(m, '$.codigo') AS INTEGER) END AS movimento_codigo,
        json_extract_string(m, '$.nome') AS movimento_nome,
        json_extract_string(m, '$.dataHora') AS dh,
        COALESCE(array_to_string(list_transform(json_extract(m, '$.complementosTabelados[*]'),
            lambda x: COALESCE(json_extract_string(x, '$.nome'), '') || ': ' || COALESCE(json_extract_string(x, '$.descricao'), '')), ' | '), '')
            AS complementos_txt
    FROM event_rows
),
event_graded AS (
    SELECT *, CASE WHEN length(dh) > 10 THEN 'dia_hora' WHEN length(dh) = 10 THEN 'dia'
                   WHEN length(dh) = 7 THEN 'mes' WHEN length(dh) = 4 THEN 'ano' ELSE 'invalida' END AS precisao_data
    FROM event_fields
),
event_dated AS (
    SELECT *, CASE WHEN precisao_data IN ('dia', 'dia_hora') THEN TRY_STRPTIME(substr(dh, 1, 10), '%Y-%m-%d')::DATE END AS data_movimento
    FROM event_graded
),
silver_events AS (
    SELECT numero_processo, tribunal_origem, classe_codigo_mov, movimento_codigo, movimento_nome, precisao_data, data_movimento,
           (precisao_data IN ('dia', 'dia_hora') AND data_movimento IS NOT NULL) AS precisao_suficiente,
           movimento_codigo IS NULL AS sem_codigo, complementos_txt, data_ajuizamento,
           count(*) AS qtd_ocorrencias
    FROM event_dated
    GROUP BY ALL
)
"""

# The default marking rules in priority order (R12 first, R17 last).
CLASSIFIED = r"""
classified AS (
    SELECT *,
        CASE
            WHEN classe_codigo_mov IN (128, 129) AND (lower(movimento_nome) LIKE '%homolog%plano%' OR lower(movimento_nome) LIKE '%plano%homologado%'
                 OR lower(complementos_txt) LIKE '%homolog%plano%' OR lower(complementos_txt) LIKE '%plano%homologado%') THEN 'homologacao_plano|R12'
            WHEN movimento_codigo = 202 THEN 'decretao_falencia|R11'
            WHEN movimento_codigo IN (22, 456) THEN 'extincao|R13'
            WHEN lower(movimento_nome) LIKE '%encerra%' OR lower(movimento_nome) LIKE '%arquivamento%' THEN 'encerramento|R14'
            WHEN classe_codigo_mov = 129 AND lower(movimento_nome) LIKE '%processamento%' THEN 'processamento_rj|R9'
            WHEN movimento_codigo = 12444 THEN 'deferimento_estrito|R10'
            WHEN lower(movimento_nome) LIKE '%tutela%' OR lower(movimento_nome) LIKE '%liminar%' THEN 'tutela_urgencia|R15'
            WHEN lower(movimento_nome) LIKE '%conced%' OR lower(complementos_txt) LIKE '%concedida%' THEN 'tutela_deferida|R16'
            WHEN lower(movimento_nome) LIKE '%indefere%' OR lower(movimento_nome) LIKE '%não conced%' THEN 'tutela_indeferida|R17'
        END AS hit
    FROM silver_events
),
classified_events AS (
    SELECT * EXCLUDE (hit), split_part(hit, '|', 1) AS categoria_evento, split_part(hit, '|', 2) AS regra_aplicada
    FROM classified
),
milestones AS (
    SELECT numero_processo, classe_codigo_mov::BIGINT AS classe_codigo_mov, categoria_evento, regra_aplicada, data_movimento,
           movimento_codigo::BIGINT AS movimento_codigo, movimento_nome, complementos_txt
    FROM classified_events
    WHERE categoria_evento IS NOT NULL AND precisao_suficiente
)
"""

EVENT_COLUMNS = (
    "numero_processo, tribunal_origem, classe_codigo_mov, movimento_codigo, movimento_nome, precisao_data, "
    "data_movimento, precisao_suficiente, sem_codigo, complementos_txt"
)

BUILD_SILVER_CASES = compose(
    """SELECT numero_processo, tribunal_origem, grau_jurisdicao, classe_codigo, classe_nome, sistema_processual,
              formato_processo, data_ajuizamento, orgao_julgador_codigo, orgao_julgador_nome, municipio_ibge_codigo,
              escopo_lei_atual, regime_legal
       FROM silver_cases""",
    CASES,
)

BUILD_SILVER_EVENTS = compose(f"SELECT {EVENT_COLUMNS}, qtd_ocorrencias FROM silver_events", CASES, EVENTS)

CLASSIFY_EVENTS = compose(
    f"SELECT {EVENT_COLUMNS}, qtd_ocorrencias, categoria_evento, regra_aplicada FROM classified_events", CASES, EVENTS, CLASSIFIED
)

EXTRACT_MILESTONES = compose("SELECT * FROM milestones", CASES, EVENTS, CLASSIFIED)

MILESTONE_RULE_COVERAGE = compose(
    """SELECT categoria_evento, regra_aplicada, count(*) AS qtd_marcos FROM milestones
       GROUP BY ALL ORDER BY qtd_marcos DESC, categoria_evento, regra_aplicada""",
    CASES,
    EVENTS,
    CLASSIFIED,
)

BUILD_COURT_CASELOAD = compose(
    """SELECT orgao_julgador_codigo, orgao_julgador_nome, tribunal_origem AS tribunal_sigla, municipio_ibge_codigo,
              count(*) AS qtd_processos
       FROM silver_cases GROUP BY ALL""",
    CASES,
)

BUILD_SUBJECT_BRIDGE = compose("SELECT DISTINCT numero_processo, assunto_codigo, assunto_nome FROM case_subjects", CASES)

BUILD_SUBJECT_CATALOG = compose(
    """SELECT assunto_codigo, assunto_nome, count(DISTINCT numero_processo) AS qtd_processos
       FROM case_subjects GROUP BY ALL""",
    CASES,
)

BUILD_CASE_PROFILE = compose(
    "SELECT numero_processo, tribunal_origem, grau_jurisdicao, sistema_processual, formato_processo FROM silver_cases", CASES
)

COLLECTION_SCOPE = compose(
    """SELECT numero_processo, data_ajuizamento, classe_codigo, tribunal_origem FROM silver_cases c
       WHERE data_ajuizamento >= DATE '1995-01-01'
         AND EXISTS (SELECT 1 FROM case_subjects s WHERE s.numero_processo = c.numero_processo
                     AND s.assunto_codigo BETWEEN 4992 AND 4997)""",
    CASES,
)

EVENT_CODE_LABELS = compose(
    """SELECT w.code AS movimento_codigo,
              COALESCE(string_agg(DISTINCT e.movimento_nome, ', ' ORDER BY e.movimento_nome),
                       '(não encontrado: código ' || w.code || ')') AS labels,
              count(DISTINCT e.movimento_nome) AS n_names
       FROM (VALUES (202, 1), (22, 2), (456, 3), (12444, 4), (11010, 5)) w(code, pos)
       LEFT JOIN silver_events e ON e.movimento_codigo = w.code AND e.movimento_nome IS NOT NULL
       GROUP BY w.code, w.pos ORDER BY w.pos""",
    CASES,
    EVENTS,
)

BRONZE_INGESTION_SUMMARY = """
SELECT tribunal_origem, count(*) AS total_rows, min(ingestion_timestamp) AS first_load, max(ingestion_timestamp) AS last_load
FROM bronze_captures GROUP BY tribunal_origem ORDER BY total_rows DESC, tribunal_origem
"""

VALIDATE_BRONZE = """
WITH c AS (
    SELECT count(*) FILTER (WHERE raw_payload IS NULL OR tribunal_origem IS NULL OR ingestion_timestamp IS NULL) AS null_metadata,
           count(*) FILTER (WHERE raw_payload IS NULL OR NOT json_valid(raw_payload)
                            OR json_type(CASE WHEN json_valid(raw_payload) THEN raw_payload END) <> 'OBJECT') AS invalid_json,
           count(*) AS total_rows
    FROM bronze_captures
)
SELECT 'schema_ok' AS "check", 1::BIGINT AS value, 1::BIGINT AS expected, TRUE AS passed
UNION ALL SELECT 'null_metadata', null_metadata, 0, null_metadata = 0 FROM c
UNION ALL SELECT 'invalid_json', invalid_json, 0, invalid_json = 0 FROM c
UNION ALL SELECT 'total_rows', total_rows, NULL, NULL FROM c
"""

DUPLICATE_CAPTURE_REPORT = compose(
    """SELECT b.tribunal_origem, b.rows, b.rows - d.distinct_rows AS repeated_rows, b.invalid_rows, b.null_number_rows,
              COALESCE(k.distinct_cases, 0) AS distinct_cases, COALESCE(k.recaptured_cases, 0) AS recaptured_cases,
              COALESCE(k.tied_cases, 0) AS tied_cases
       FROM (SELECT tribunal_origem, count(*) AS rows,
                    count(*) FILTER (WHERE doc IS NULL) AS invalid_rows,
                    count(*) FILTER (WHERE doc IS NOT NULL AND json_extract_string(doc, '$.numeroProcesso') IS NULL) AS null_number_rows
             FROM bronze_docs GROUP BY 1) b
       JOIN (SELECT tribunal_origem, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bronze_captures) GROUP BY 1) d USING (tribunal_origem)
       LEFT JOIN (
           SELECT tribunal_origem, count(*) AS distinct_cases, count(*) FILTER (WHERE n >= 2) AS recaptured_cases,
                  count(*) FILTER (WHERE at_last >= 2) AS tied_cases
           FROM (SELECT tribunal_origem, numero_processo, count(*) AS n,
                        count(*) FILTER (WHERE ingestion_timestamp = last_ts) AS at_last
                 FROM (SELECT *, max(ingestion_timestamp) OVER (PARTITION BY tribunal_origem, numero_processo) AS last_ts
                       FROM valid_captures)
                 GROUP BY 1, 2)
           GROUP BY 1) k USING (tribunal_origem)
       ORDER BY tribunal_origem""",
    CASES,
)

APPROX_DISTINCT_CASES_EXACT = compose(
    """SELECT tribunal_origem, count(*) AS rows, count(DISTINCT numero_processo) AS approx_cases
       FROM valid_captures GROUP BY 1 ORDER BY 1""",
    CASES,
)
