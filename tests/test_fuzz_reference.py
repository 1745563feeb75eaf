"""Generated dirty documents: the Spark jobs and the reference SQL agree.

Every document below is made up for the test: case numbers, names and dates
are drawn from small pools so that duplicates, ties and every odd format
meet in one bronze table.
"""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from reference import compare

from casetrail.operators import gold_sql, silver_sql
from casetrail.plans import questions as q
from casetrail.plans import questions_sql as qs
from casetrail.plans.layers import Layers

FILINGS = ["2010-03-04", "2010-03-04T10:00:00Z", "20100304", "20100304101010", "20100304256000", "20100230", "", None,
           "2010-3-4", "04/03/2010", "2012-02-29", "2011-02-29", "2004-12-31", "abcd", 20100304]
EVENT_DATES = ["2010-04-01", "2010-04-01T10:00:00Z", "2010-04-01 08:00", "2010-04", "2010", "20100401", "2010-13-01",
               "", None, "2009-12-31", "2010-09-30T23:59:59Z", "2011-01-15"]
CODES = [202, 22, 456, 12444, 11010, 1, "22", 22.0, None, 2**40]
NAMES = ["Deferido o processamento", "Decretada a falência", "Homologado o plano de recuperação", "Encerrado o processo",
         "Não concedida a liminar", "Tutela concedida", "Arquivamento definitivo", "despacho", None]
COMPLEMENTS = [None, [], [{"codigo": "1", "nome": "a", "descricao": "plano homologado"}], [{"nome": None, "descricao": None}],
               [None], [{"nome": "x", "descricao": "concedida"}, {"nome": "y", "descricao": "z"}]]
CLASSES = [129, 108, 128, 111, 114, 202, 12134, "129", 129.0, None]
NUMBERS = ["00000010020108014180", "00000010020118014180", "00000020020128024180", "00000010020128014180", "1234", None]
LOADS = [dt.datetime(2026, 9, 1, 6), dt.datetime(2026, 9, 1, 6), dt.datetime(2026, 9, 2, 6)]

event_st = st.fixed_dictionaries(
    {
        "codigo": st.sampled_from(CODES),
        "nome": st.sampled_from(NAMES),
        "dataHora": st.sampled_from(EVENT_DATES),
        "complementosTabelados": st.sampled_from(COMPLEMENTS),
    }
)

doc_st = st.fixed_dictionaries(
    {
        "id": st.sampled_from(["A", "B", "C", None]),
        "numeroProcesso": st.sampled_from(NUMBERS),
        "dataAjuizamento": st.sampled_from(FILINGS),
        "grau": st.sampled_from(["G1", "G2", None]),
        "classe": st.fixed_dictionaries({"codigo": st.sampled_from(CLASSES), "nome": st.sampled_from(["RJ", "Falência", None])}),
        "orgaoJulgador": st.one_of(
            st.none(),
            st.fixed_dictionaries(
                {
                    "codigo": st.sampled_from([1, 2, "3", None]),
                    "nome": st.sampled_from(["Vara Empresarial", "Vara de Falências", "vara civel ", None]),
                    "codigoMunicipioIBGE": st.sampled_from([1, 2, None]),
                }
            ),
        ),
        "assuntos": st.one_of(st.none(), st.lists(st.fixed_dictionaries({"codigo": st.sampled_from([4992, 4993, "4994", None]), "nome": st.sampled_from(["s", None])}), max_size=3)),
        "movimentos": st.one_of(st.none(), st.lists(event_st, max_size=6)),
    }
)

row_st = st.tuples(
    st.one_of(
        doc_st.map(lambda d: json.dumps(d, ensure_ascii=False)),
        doc_st.map(lambda d: json.dumps(d)[:-7]),  # truncated document
        st.just("[1, 2]"),
        st.none(),
    ),
    st.sampled_from(["TJ01", "TJ02"]),
    st.sampled_from(LOADS),
)

QUERIES = {
    "cases": silver_sql.BUILD_SILVER_CASES,
    "events": silver_sql.BUILD_SILVER_EVENTS,
    "mart": gold_sql.BUILD_ANALYTIC_MART,
}


@settings(max_examples=8, deadline=None)
@given(st.lists(row_st, min_size=1, max_size=25))
def test_generated_documents_match_reference(spark, rules, rows):
    bronze = spark.createDataFrame(rows, "raw_payload string, tribunal_origem string, ingestion_timestamp timestamp")
    layers = Layers(bronze, rules)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    frame = pd.DataFrame(rows, columns=["raw_payload", "tribunal_origem", "ingestion_timestamp"])
    frame["ingestion_timestamp"] = pd.to_datetime(frame["ingestion_timestamp"])
    con.register("bronze_frame", frame)
    con.execute("CREATE VIEW bronze_captures AS SELECT raw_payload::VARCHAR AS raw_payload, tribunal_origem, ingestion_timestamp FROM bronze_frame")
    for name, df in (("cases", layers.cases), ("events", layers.events), ("mart", layers.mart)):
        problems = compare(df, con, QUERIES[name])
        assert not problems, name + "\n" + "\n".join(problems)
    mart = layers.mart
    for name, df, sql in (
        ("time_to_grant", q.time_to_grant(mart), qs.TIME_TO_GRANT),
        ("court_rank_effect", q.court_rank_effect(mart), qs.COURT_RANK_EFFECT),
        ("relief_standalone", q.relief_standalone(mart), qs.RELIEF_STANDALONE),
        ("appeal_windows", q.appeal_windows(mart), qs.APPEAL_WINDOWS),
        ("incident_incidence", q.incident_incidence(mart), qs.INCIDENT_INCIDENCE),
    ):
        problems = compare(df, con, sql)
        assert not problems, name + "\n" + "\n".join(problems)
