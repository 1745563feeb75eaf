"""Reference SQL (DuckDB dialect) of page landing, page ingestion and the
backfill upsert."""

from __future__ import annotations

from casetrail.operators.gold_sql import MART, MART_COLUMNS
from casetrail.operators.silver_sql import CASES, CLASSIFIED, EVENTS, compose

# Hits of every page whose body is a JSON object holding a hits array.
PAGE_HITS = r"""
page_docs AS (
    SELECT page_id, tribunal, page_no, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
    FROM search_pages
),
page_hits AS (
    SELECT page_id, tribunal, page_no, fetched_at, UNNEST(json_extract(doc, '$.hits.hits[*]')) AS hit
    FROM page_docs WHERE doc IS NOT NULL
),
landed AS (
    SELECT page_id, tribunal, page_no, fetched_at, json_extract(hit, '$._source')::VARCHAR AS raw_payload
    FROM page_hits
)
"""

LAND_SEARCH_PAGES = compose(
    """SELECT raw_payload, upper(tribunal) AS tribunal_origem, TIMESTAMPTZ '2026-09-07 00:00:00+00' AS ingestion_timestamp
       FROM landed""",
    PAGE_HITS,
)

LOADED_BRONZE = r"""
chosen_pages AS (
    SELECT upper(tribunal) AS t, page_no, min(page_id) AS page_id
    FROM (SELECT DISTINCT page_id, tribunal, page_no FROM landed) GROUP BY 1, 2
),
loaded_bronze AS (
    SELECT raw_payload, tribunal_origem, ingestion_timestamp FROM bronze_captures
    UNION ALL
    SELECT l.raw_payload, upper(l.tribunal), l.fetched_at FROM landed l JOIN chosen_pages c USING (page_id)
)
"""

INGEST_TRIBUNAL_BATCHES = compose("SELECT * FROM loaded_bronze", PAGE_HITS, LOADED_BRONZE)

_CASE_COLUMNS = (
    "numero_processo, tribunal_origem, grau_jurisdicao, classe_codigo, classe_nome, sistema_processual, formato_processo, "
    "data_ajuizamento, orgao_julgador_codigo, orgao_julgador_nome, municipio_ibge_codigo, escopo_lei_atual, regime_legal"
)

# The case chain over bronze plus every landed hit stamped with its page's fetch time.
UPSERT_CASES_FROM_BACKFILL = compose(
    f"SELECT {_CASE_COLUMNS} FROM silver_cases",
    PAGE_HITS,
    """bronze_plus AS (
        SELECT raw_payload, tribunal_origem, ingestion_timestamp FROM bronze_captures
        UNION ALL SELECT raw_payload, upper(tribunal), fetched_at FROM landed)""",
    CASES.replace("FROM bronze_captures", "FROM bronze_plus"),
)

REFRESH_BRONZE_TO_MART = compose(
    f"SELECT {MART_COLUMNS} FROM mart",
    PAGE_HITS,
    LOADED_BRONZE,
    CASES.replace("FROM bronze_captures", "FROM loaded_bronze"),
    EVENTS,
    CLASSIFIED,
    MART,
)
