"""Reference SQL (DuckDB dialect) of the streaming jobs' final state: once the
whole table has been consumed, the state equals the batch result."""

from __future__ import annotations

from casetrail.operators.silver_sql import BUILD_SILVER_CASES, BUILD_SILVER_EVENTS, CASES, CLASSIFIED, EVENTS, compose

STREAM_LATEST_CASE_STATE = BUILD_SILVER_CASES

STREAM_EVENT_COLLAPSE = BUILD_SILVER_EVENTS

STREAM_FIRST_MILESTONES = compose(
    """SELECT numero_processo,
              min(data_movimento) FILTER (WHERE categoria_evento = 'processamento_rj') AS marco_proc_r9,
              min(data_movimento) FILTER (WHERE categoria_evento = 'deferimento_estrito') AS marco_proc_estrito,
              min(data_movimento) FILTER (WHERE categoria_evento = 'homologacao_plano') AS marco_homologacao,
              min(data_movimento) FILTER (WHERE categoria_evento = 'decretao_falencia') AS marco_falencia,
              min(data_movimento) FILTER (WHERE categoria_evento = 'extincao') AS marco_extincao,
              min(data_movimento) FILTER (WHERE categoria_evento = 'encerramento') AS marco_encerramento,
              min(data_movimento) FILTER (WHERE categoria_evento = 'tutela_urgencia') AS marco_tutela
       FROM milestones GROUP BY numero_processo""",
    CASES,
    EVENTS,
    CLASSIFIED,
)

STREAM_INGEST_HOURLY_COUNTS = """
SELECT date_trunc('hour', timezone('UTC', ingestion_timestamp)) AS window_start,
       date_trunc('hour', timezone('UTC', ingestion_timestamp)) + INTERVAL 1 HOUR AS window_end,
       tribunal_origem, count(*) AS rows
FROM bronze_captures GROUP BY ALL
"""
